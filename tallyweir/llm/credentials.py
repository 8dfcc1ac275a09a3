"""Detect secrets, including credential components that are only sensitive in combination.

The three strong rules always produce a finding. The others are weak: a username, an address or a
random-looking token is reported only if a complementary match is in the same scope. A secret
complements an identifier or an endpoint, and vice versa. Scopes are delimited by blank lines and
``[section]`` headers. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.corpus import (
    ROW_KEY,
    wrap_with_row_key,
    let,
    row_key,
    text_or_empty,
    join_on_row_key,
)
from tallyweir.llm.cuts import mask_ranges, merge_ranges
from tallyweir.workspace import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class MatchRule(NamedTuple):
    """A regex detection rule. Matches are leftmost and disjoint, and must also match ``needs``.

    ``marks`` is a substring prefilter: every valid match contains one, so text with none is skipped.
    """

    kind: str
    role: str
    marks: Sequence[str]
    pattern: str
    needs: str = ""


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_ANY_VALUE = r"""[^\s"',;]"""
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

STRONG_RULES = (
    MatchRule(
        "assign",
        SECRET,
        _ASSIGNMENT_OPERATORS,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        rf"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{6}}",
    ),
    MatchRule("access", IDENTIFIER, ["AKIA"], r"AKIA[A-Z0-9]{16,}"),
    MatchRule("hex", SECRET, [""], r"[0-9a-f]{24,}"),
)
WEAK_RULES = (
    MatchRule(
        "login",
        IDENTIFIER,
        _ASSIGNMENT_OPERATORS,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT}{_ANY_VALUE}+",
    ),
    MatchRule(
        "passcode",
        SECRET,
        _ASSIGNMENT_OPERATORS,
        rf"(?i)(?<![a-z])(?:(?:pwd|pin|pass|passphrase){_ASSIGNMENT}|passw(?:or)?d{_ASSIGNMENT}(?!{_VALUE}{{6}}))"
        rf"{_ANY_VALUE}{{3,}}",
    ),
    MatchRule(
        "random",
        SECRET,
        tuple(string.digits),
        r"""(?<![^\s"'=:,])[A-Za-z0-9+][A-Za-z0-9+/_-]{19,}={0,2}""",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    MatchRule("userinfo", SECRET, ["://"], r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
    MatchRule("url", ENDPOINT, ["://"], r"""[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+"""),
    MatchRule(
        "host",
        ENDPOINT,
        _ASSIGNMENT_OPERATORS,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}{_ANY_VALUE}+",
    ),
    MatchRule(
        "address",
        ENDPOINT,
        tuple(string.digits),
        rf"(?=[0-9])\b{_OCTET}(?:\.{_OCTET}){{3}}(?::[0-9]{{1,5}})?\b",
    ),
)
SCOPE_END_RULE = MatchRule(
    "scope_end", "", ["\n"], r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n)"
)
MATCH_RULES = (*STRONG_RULES, *WEAK_RULES, SCOPE_END_RULE)


def scan_secrets(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Spans are sorted by start, then in ``MATCH_RULES`` order, and different kinds may overlap.
    Complementary matches link anywhere in their scope, unless ``reach`` sets a maximum distance
    in code points.

    Null or empty text has no spans. Duplicate rows and rows with null ids are preserved, and other
    columns are ignored.
    """
    span = F.struct("start", "part", "end")
    kinds = F.lit([rule.kind for rule in MATCH_RULES])
    spans = F.transform(
        F.sort_array(F.collect_list(span)),
        lambda s: F.struct(
            kinds[s.part].alias("kind"), s.start.alias("start"), s.end.alias("end")
        ),
    )
    spans_df = _select_findings(docs, reach).groupBy(*ROW_KEY).agg(spans.alias("spans"))
    return join_on_row_key(docs.select("doc_id", *row_key()), spans_df, "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, reach: int | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Return every row of ``docs``, with overlapping spans merged and each replaced by ``mask``.

    ``n_chars``, if present, is recomputed for redacted rows. Rows without spans, including those
    with null text, are unchanged.
    """
    ranges_df = _select_findings(docs, reach).select(
        *ROW_KEY, F.col("start_byte").alias("start"), F.col("end_byte").alias("end")
    )
    masked_df = join_on_row_key(
        wrap_with_row_key(docs), merge_ranges(ranges_df), "left"
    ).withColumn("text", mask_ranges(F.col("row.text"), F.col("cuts"), mask))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("cuts").isNull(), F.col("row.n_chars")).otherwise(
            F.length("text")
        )
        row = row.withField("n_chars", length)
    return masked_df.select(row.alias("row")).select("row.*")


def _match_lengths(text: Column, rule: MatchRule) -> Column:
    """Return the length of each match and of the gap before it, in code points and bytes."""

    def measure_match(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(MATCH_RULES.index(rule)).alias("part"),
            match.rlike(rule.needs).alias("accepted"),
            F.length(match).alias("chars"),
            F.length(gap).alias("gap_chars"),
            F.octet_length(match).alias("bytes"),
            F.octet_length(gap).alias("gap_bytes"),
        )

    def measure_all(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, measure_match)
        ).otherwise(F.array())

    passes_prefilter = reduce(or_, map(text.contains, rule.marks))
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return F.when(passes_prefilter, let(matches, measure_all)).otherwise(F.array())


def _locate_matches(docs: DataFrame) -> DataFrame:
    """Return one row per accepted match, with its scope and its code point and byte offsets."""
    text = text_or_empty()
    matches = let(
        F.concat(
            *(_match_lengths(text, rule) for rule in (*STRONG_RULES, *WEAK_RULES))
        ),
        lambda lengths: F.when(
            F.size(lengths) > 0, F.concat(lengths, _match_lengths(text, SCOPE_END_RULE))
        ),
    )
    exploded_df = docs.select(*row_key(), "text").select(
        *ROW_KEY, F.posexplode(matches)
    )
    rule_window = Window.partitionBy(*ROW_KEY, "part").orderBy("pos")
    is_scope_end = F.col("part") == MATCH_RULES.index(SCOPE_END_RULE)
    return (
        exploded_df.select(*ROW_KEY, "pos", "col.*")
        .distinct()
        .repartition(*ROW_KEY)
        .withColumn("end", F.sum(F.col("gap_chars") + F.col("chars")).over(rule_window))
        .withColumn(
            "end_byte", F.sum(F.col("gap_bytes") + F.col("bytes")).over(rule_window)
        )
        .filter("accepted")
        .withColumn("start", F.col("end") - F.col("chars"))
        .withColumn("start_byte", F.col("end_byte") - F.col("bytes"))
        .withColumn(
            "scope",
            F.count_if(is_scope_end).over(
                Window.partitionBy(*ROW_KEY).orderBy("start")
            ),
        )
        .filter(~is_scope_end)
        .select(*ROW_KEY, "scope", "part", "start", "end", "start_byte", "end_byte")
    )


def _select_findings(docs: DataFrame, reach: int | None) -> DataFrame:
    """Return all strong matches, plus weak matches linked to a complementary match."""
    is_secret = F.lit([rule.role == SECRET for rule in MATCH_RULES])[F.col("part")]
    is_strong = F.col("part") < len(STRONG_RULES)
    if reach is not None:
        return _select_findings_by_proximity(docs, reach, is_secret, is_strong)
    scope_window = Window.partitionBy(*ROW_KEY, "scope")
    has_complement = F.bool_or(is_secret).over(scope_window) & F.bool_or(
        ~is_secret
    ).over(scope_window)
    matches_df = _locate_matches(docs).withColumn("linked", has_complement)
    return materialize(matches_df.filter(is_strong | F.col("linked")).drop("linked"))


def _select_findings_by_proximity(
    docs: DataFrame, reach: int, is_secret: Column, is_strong: Column
) -> DataFrame:
    """Return all strong matches, plus weak matches with a complementary match within ``reach``.

    Uses a range join on bins of ``reach`` code points. Each bin's secret and non-secret matches are
    first aggregated into one bounding interval each, to avoid a pairwise join. The result is exact:
    a candidate's search range is wider than a bin, so it cannot fall between two matches in one.
    """
    if reach < 1:
        raise ValueError("reach must be at least one code point")

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    matches_df = materialize(_locate_matches(docs))
    join_keys = [*ROW_KEY, "scope", "cell", "secret_side"]
    bounds_df = (
        matches_df.withColumn("cell", explode_bins(F.col("start"), F.col("end")))
        .withColumn("secret_side", is_secret)
        .groupBy(*join_keys)
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    search_start = F.col("start") - reach
    search_end = F.col("end") + reach
    linked_df = (
        matches_df.filter(~is_strong)
        .withColumn("cell", explode_bins(search_start, search_end))
        .withColumn("secret_side", ~is_secret)
        .join(bounds_df, join_keys)
        .filter(
            (F.col("hull_start") <= search_end) & (F.col("hull_end") >= search_start)
        )
    )
    return matches_df.filter(is_strong).unionByName(
        linked_df.select(*matches_df.columns).distinct()
    )
