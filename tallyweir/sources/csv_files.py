"""Headerless CSV source, parsed line by line so a malformed line cannot corrupt other records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallyweir.functions import evaluate_once, named_columns
from tallyweir.functions.csv_text import split_record, unquote, parse_unsigned_int
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.tables import file_stream_reader
from tallyweir.workspace import materialize

# A split is the part of a file that one task reads. Splits sort in arrival order.
FILE_SPLIT_EXPR = "struct(_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start)"

# Parsers assign each row a status. The "bad_" prefix marks rows to quarantine.
IS_BAD = "startswith(status, 'bad_')"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` as rows of ``line_id``, ``file_name`` and ``line_text``."""
    # Materialize because file splits depend on the core count, which can change between reads.
    return assign_line_ids(materialize(_with_file_metadata(spark.read.text(folder))))


def watch_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in ``folder``. Jobs assign line IDs per micro-batch."""
    return _with_file_metadata(file_stream_reader(spark, max_files).text(folder))


def assign_line_ids(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign consecutive IDs to raw lines, ordered by file modification time, path and position.

    ``lines`` is evaluated twice, so its partitioning must be stable, as it is for a micro-batch.
    Only one row per split is sorted.
    """
    indexed = lines.withColumn("_place", F.monotonically_increasing_id())
    running_count = F.sum("_lines").over(Window.orderBy("split"))
    offsets = (
        indexed.groupBy("split")
        .agg(*named_columns(_lines="count(*)", _last="max(_place)"))
        .select(
            "split", (running_count - F.col("_last") + (first_id - 1)).alias("_shift")
        )
    )
    return lookup_join(
        indexed, materialize(offsets), ["split"], spread_by="_place"
    ).selectExpr("_place + _shift AS line_id", "file_name", "line_text")


def parse_csv_fields(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line by position into the STRING and BIGINT columns of ``schema``.

    ``is_record`` indicates whether the line splits into the expected number of fields; if not, all
    fields are null. A numeric field is also null unless it contains only ASCII digits. Empty
    string fields are preserved as empty strings.
    """
    fields = StructType.fromDDL(schema).fields
    text_cols = {
        field.name: unquote(f"_fields[{index}]") for index, field in enumerate(fields)
    }
    int_cols = {
        f.name: parse_unsigned_int(f.name)
        for f in fields
        if isinstance(f.dataType, LongType)
    }
    return (
        lines.withColumn("_fields", evaluate_once(split_record("line_text")))
        .withColumn(
            "_fields", F.expr(f"IF(size(_fields) = {len(fields)}, _fields, NULL)")
        )
        .withColumns({"is_record": F.isnotnull("_fields"), **text_cols})
        .withColumns(int_cols)
        .drop("_fields")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    # Names in the file metadata are percent-encoded, but plus signs are literal.
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return df.select(
        *named_columns(split=FILE_SPLIT_EXPR, file_name=file_name, line_text="value")
    )
