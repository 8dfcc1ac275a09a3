"""Batch and streaming sources for Parquet tables and headerless CSV files."""
