"""Reports and jobs, organised by feed: ``store``, ``comments``, ``phone``, and ``strict_load``.

In each package, plain functions transform DataFrames, job classes run on streams, and ``queries``
binds both to the tables in a data directory. The adjacent ``sql`` directory holds a DuckDB
reference query for each exact result, which the tests compare against.
"""
