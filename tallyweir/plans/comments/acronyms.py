"""Acronym usage reports. All counts are pre-aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import utc_date, week_start
from tallyweir.functions.day_parts import day_part
from tallyweir.operators.ranking import top_k
from tallyweir.plans.comments.mentions import POSTED_AT_SQL, is_hardware, mentions
from tallyweir.workspace import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and uses at most 16 KB.
SKETCH_BITS = 14


def daily_counts(comments: DataFrame) -> DataFrame:
    """Count mentions per date and acronym."""
    return (
        mentions(comments)
        .groupBy("comment_date", "acronym")
        .agg(*named_columns(mentions="count(*)"))
    )


def counts_in_zone(comments: DataFrame, time_zone: str) -> DataFrame:
    """Count total and Hardware mentions per date, day part and acronym in local time."""
    return (
        mentions(comments)
        .withColumn(
            "local_time", F.from_utc_timestamp(F.expr(POSTED_AT_SQL), time_zone)
        )
        .groupBy(
            utc_date("local_time").alias("local_date"),
            day_part("local_time").alias("day_part"),
            "acronym",
        )
        .agg(
            *named_columns(mentions="count(*)"),
            F.count_if(is_hardware()).alias("hardware_mentions"),
        )
    )


def hour_profile(comments: DataFrame) -> DataFrame:
    """Return each acronym's mention count for all 24 hours, with each hour's share of its total."""
    return (
        mentions(comments)
        .groupBy("acronym", "hour_of_day")
        .count()
        .groupBy("acronym")
        .agg(
            *named_columns(
                per_hour="map_from_entries(collect_list(struct(hour_of_day, count)))",
                total="sum(count)",
            )
        )
        .withColumn("hour_of_day", F.expr("explode(sequence(0, 23))"))
        .selectExpr(
            "acronym",
            "hour_of_day",
            "zeroifnull(per_hour[hour_of_day]) AS mentions",
            "mentions / total AS mention_share",
        )
    )


def daily_top_three(comments: DataFrame) -> DataFrame:
    """Return the top three acronyms per date, with their share of that date's mentions."""
    daily_df = daily_counts(comments)
    totals_df = daily_df.groupBy("comment_date").agg(
        *named_columns(total="sum(mentions)")
    )
    return (
        top_k(daily_df, ["comment_date"], "mentions", "acronym")
        .join(totals_df, "comment_date")
        .selectExpr(
            "comment_date",
            "place",
            "acronym",
            "mentions",
            "mentions / total AS mention_share",
        )
    )


def chart_series(comments: DataFrame, num_series: int = 10) -> DataFrame:
    """Return the top acronyms' zero-filled daily counts, 7-day moving average and running total."""
    daily_df = materialize(daily_counts(comments))
    top_acronyms_df = (
        daily_df.groupBy("acronym")
        .agg(*named_columns(total="sum(mentions)"))
        .orderBy(F.desc("total"), "acronym")
        .limit(num_series)
        .agg(F.sort_array(F.collect_list("acronym")))
    )
    entry_sql = "IF(array_contains(charted, acronym), struct(acronym, mentions), NULL)"
    date_window = Window.partitionBy("acronym").orderBy(F.unix_date("comment_date"))
    return (
        daily_df.withColumn("charted", top_acronyms_df.scalar())
        .groupBy("comment_date", "charted")
        .agg(*named_columns(counts=f"map_from_entries(collect_list({entry_sql}))"))
        .withColumn("acronym", F.explode("charted"))
        .selectExpr(
            "acronym", "comment_date", "zeroifnull(counts[acronym]) AS mentions"
        )
        .withColumn(
            "mean_7d", F.sum("mentions").over(date_window.rangeBetween(-6, 0)) / 7
        )
        .withColumn("running_total", F.sum("mentions").over(date_window))
    )


def weekly_top_gainers(comments: DataFrame) -> DataFrame:
    """Return the three acronyms with the largest week-over-week increase in each calendar week."""
    week_window = Window.partitionBy("acronym").orderBy(F.unix_date("week_start"))
    previous_mentions = F.zeroifnull(
        F.sum("mentions").over(week_window.rangeBetween(-7, -7))
    )
    gainers_df = (
        mentions(comments)
        .groupBy(week_start(F.col("comment_date")).alias("week_start"), "acronym")
        .agg(*named_columns(mentions="count(*)"))
        .withColumn("previous_mentions", previous_mentions)
        .filter("mentions > previous_mentions")
    )
    return top_k(
        gainers_df, ["week_start"], "mentions - previous_mentions", "acronym"
    ).select("week_start", "place", "acronym", "mentions", "previous_mentions")


def daily_user_sketches(comments: DataFrame) -> DataFrame:
    """Return mention counts and an HLL sketch of non-empty user names per date and acronym."""
    sketch_sql = f"hll_sketch_agg(nullif(user_name, ''), {SKETCH_BITS})"
    by_date = mentions(comments).groupBy("comment_date", "acronym")
    return by_date.agg(*named_columns(mentions="count(*)", users=sketch_sql))


def weekly_users(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_user_sketches` to estimate distinct users per week and acronym."""
    by_week = sketches.groupBy(
        week_start(F.col("comment_date")).alias("week_start"), "acronym"
    )
    return by_week.agg(
        *named_columns(
            mentions="sum(mentions)",
            user_count="hll_sketch_estimate(hll_union_agg(users))",
        )
    )
