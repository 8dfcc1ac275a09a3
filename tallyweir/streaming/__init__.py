"""Shared streaming infrastructure: job execution, recovery, watermarked windows and replays."""
