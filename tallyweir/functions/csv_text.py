"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs stray quotes, reads empty fields as null and truncates values
at some Unicode characters. Quarantining records requires strict validation and exact values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted or unquoted RFC 4180 field. Possessive quantifiers avoid stack overflow on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def split_record(line: str) -> Column:
    """Split a line into fields, keeping quotes; return null unless it is one valid UTF-8 record."""
    is_plain = " AND ".join(
        f"NOT contains({line}, '{char}')" for char in ('"', r"\r", r"\n")
    )
    return F.expr(rf"""CASE WHEN NOT is_valid_utf8({line}) THEN NULL
                  WHEN {is_plain} THEN split({line}, ',')
                  WHEN {line} RLIKE r'^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z'
                  THEN regexp_extract_all({line} || ',', r'({FIELD_PATTERN}),') END""")


def unquote(field: str) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    return F.expr(f"""CASE WHEN startswith({field}, '"')
                 THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
                 ELSE {field} END""")


def parse_unsigned_int(value: str) -> Column:
    """Parse a string of ASCII digits as BIGINT; return null on any other input or on overflow."""
    return F.expr(rf"IF({value} RLIKE r'^\d+\z', try_cast({value} AS BIGINT), NULL)")
