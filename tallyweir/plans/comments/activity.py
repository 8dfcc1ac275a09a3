"""Comment activity reports by day part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import utc_date
from tallyweir.functions.day_parts import (
    DAY_PARTS,
    total_day_part_count,
    count_per_part,
    day_part,
    peak_count,
    peak_part,
)
from tallyweir.operators.ranking import top_k
from tallyweir.plans.comments.mentions import (
    POSTED_AT_SQL,
    hardware_mentions,
    is_hardware,
    mentions,
)


def hardware_labels(comments: DataFrame) -> DataFrame:
    """Label each Hardware mention with its day part on both the 24-hour and 12-hour clocks."""
    label_cols = ["day_part", "day_part_as_coded"]
    return hardware_mentions(comments).select("comment_id", "time_ms", *label_cols)


def hardware_by_part(comments: DataFrame) -> DataFrame:
    """Count Hardware mentions and distinct comments for all four day parts, and flag the peak."""
    part_structs = ", ".join(
        f"""struct('{part}' AS day_part,
                   zeroifnull(sum(count) FILTER (WHERE day_part = '{part}')) AS mentions,
                   count_if(day_part = '{part}' AND comment_id != '') AS comment_count)"""
        for part in DAY_PARTS
    )
    return (
        hardware_mentions(comments)
        .groupBy("day_part", "comment_id")
        .count()
        .agg(*named_columns(parts=f"array({part_structs})", total="sum(count)"))
        .selectExpr("inline(parts)", "total", "array_max(parts.mentions) AS most")
        .selectExpr(
            "day_part",
            "mentions",
            "comment_count",
            "mentions / total AS mention_share",
            "mentions = most AND most > 0 AS is_peak",
        )
    )


def hardware_label_agreement(comments: DataFrame) -> DataFrame:
    """Count Hardware mentions per label pair to show what the 12-hour clock misclassifies."""
    by_label_pair = hardware_mentions(comments).groupBy("day_part", "day_part_as_coded")
    return by_label_pair.agg(*named_columns(mentions="count(*)"))


def hardware_top_acronyms(comments: DataFrame) -> DataFrame:
    """Return the top three Hardware acronyms per day part, with their counts across all topics."""
    counts_df = (
        mentions(comments)
        .groupBy("day_part", "acronym")
        .agg(
            F.count_if(is_hardware()).alias("mentions"),
            *named_columns(all_mentions="count(*)"),
        )
        .filter("mentions > 0")
    )
    top_acronyms_df = top_k(counts_df, ["day_part"], "mentions", "acronym")
    return top_acronyms_df.select(
        "day_part", "place", "acronym", "mentions", "all_mentions"
    )


def topic_peaks(comments: DataFrame) -> DataFrame:
    """Return each topic's mention count per day part, and its peak day part."""
    counts_df = mentions(comments).groupBy("topic").agg(*count_per_part())
    mention_cols = named_columns(**{f"{part}_mentions": part for part in DAY_PARTS})
    return counts_df.select("topic", *mention_cols, peak_part().alias("peak_part"))


def hardware_daily_peaks(comments: DataFrame) -> DataFrame:
    """Return the Hardware topic's peak day part per date. Supports batch and streaming input."""
    counts_df = (
        hardware_mentions(comments).groupBy("comment_date").agg(*count_per_part())
    )
    return counts_df.select(
        "comment_date",
        peak_part().alias("peak_part"),
        peak_count().alias("peak_mentions"),
        total_day_part_count().alias("mentions"),
    )


def hardware_user_peaks(comments: DataFrame) -> DataFrame:
    """Return each user's peak day part in the Hardware topic.

    Comments are deduplicated, keeping the earliest timestamp.
    """
    deduplicated_df = (
        hardware_mentions(comments)
        .filter("user_name != '' AND comment_id != ''")
        .groupBy("user_name", "comment_id")
        .agg(*named_columns(time_ms="min(time_ms)"))
    )
    return (
        deduplicated_df.withColumn("day_part", day_part(POSTED_AT_SQL))
        .groupBy("user_name", utc_date(POSTED_AT_SQL).alias("comment_date"))
        .agg(*count_per_part())
        .groupBy("user_name")
        .agg(
            *named_columns(
                active_days="count(*)", **{part: f"sum({part})" for part in DAY_PARTS}
            )
        )
        .select(
            "user_name",
            total_day_part_count().alias("comment_count"),
            "active_days",
            peak_part().alias("peak_part"),
            peak_count().alias("peak_comments"),
        )
    )
