"""Remove or mask byte ranges in text using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.corpus import ROW_KEY, let


def merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` ranges into sorted ``cuts`` per row key."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_range = F.col("covered").isNull() | (F.col("covered") < F.col("start"))
    range_starts = F.sort_array(
        F.collect_list(F.when(starts_new_range, F.struct("start", "covered")))
    )

    def build_range(range_start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("openings", index + 1).covered, "last")
        return F.struct(range_start.start.alias("start"), end.alias("end"))

    return (
        ranges_df.withColumn("covered", prev_max_end)
        .groupBy(*ROW_KEY)
        .agg(range_starts.alias("openings"), F.max("end").alias("last"))
        .select(*ROW_KEY, F.transform("openings", build_range).alias("cuts"))
    )


def mask_ranges(text: Column, ranges: Column, mask: str = "") -> Column:
    """Replace each byte range in ``text`` with ``mask``. Null ``ranges`` leave it unchanged."""

    def split_on_ranges(text_bytes: Column) -> Column:
        def get_segment_before(byte_range: Column, index: Column) -> Column:
            start = F.zeroifnull(F.get(ranges, index - 1).end)
            return F.substr(text_bytes, start + 1, byte_range.start - start)

        tail = F.substr(text_bytes, F.element_at(ranges, -1).end + 1)
        return F.array_append(F.transform(ranges, get_segment_before), tail).cast(
            "array<string>"
        )

    masked_text = F.array_join(let(text.cast("binary"), split_on_ranges), mask)
    return F.when(ranges.isNull(), text).otherwise(masked_text)
