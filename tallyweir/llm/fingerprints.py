"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Each distinct paragraph is hashed to a 64-bit digest and inserted into three cells of a small table.
Subtracting two tables cancels their shared paragraphs, regardless of document length. The result
is decoded by repeatedly peeling pure cells, which hold a single digest (Goodrich and Mitzenmacher,
2011). If the difference is too large to decode, both tables are rebuilt with a larger width.

A paragraph is a line containing a word. Long lines are split at the first sentence boundary after
``PARAGRAPH_SPLIT_CHARS`` code points; otherwise one edit would mark the whole of a document
without line breaks as changed.

Everything is a column expression, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.corpus import WORD_PATTERN, let

PARAGRAPH_SPLIT_CHARS = 400
PARAGRAPH_PATTERN = rf"[^\n]{{{PARAGRAPH_SPLIT_CHARS},}}?[.!?]\x20|[^\n]+"

# Each hash function has its own subtable of ``width`` cells. Only non-zero cells are stored.
NUM_HASHES = 3
BASE_WIDTH = 16
WIDTH_GROWTH = 8
MAX_ATTEMPTS = 12
MAX_PEEL_ROUNDS = 24
ITEMS_TYPE = "ARRAY<STRUCT<digest: BIGINT, sign: BIGINT>>"
DIFFERENCE_TYPE = "STRUCT<removed: ARRAY<BIGINT>, added: ARRAY<BIGINT>, width: BIGINT, likeness: DOUBLE>"


def version(text: Column) -> Column:
    """Return a struct of paragraph ``digests`` and their ``sketch``. Null text counts as empty."""
    lines = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(PARAGRAPH_PATTERN), 0
    )
    paragraphs = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.array_distinct(
            F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
        ),
        lambda digests: F.struct(
            digests.alias("digests"),
            _merge_cells(_encode_digests(digests, 1, F.lit(BASE_WIDTH))).alias(
                "sketch"
            ),
        ),
    )


def fingerprint(doc_version: Column) -> Column:
    """Serialize the sketch in under 2 KB: the width, then ``/place:count:digests:checks`` per cell.

    Texts with the same set of paragraphs, in any order, have the same fingerprint.
    """
    cells = F.transform(
        doc_version.sketch,
        lambda c: F.concat_ws(
            ":", c.place, c.entries, F.hex(c.digests), F.hex(c.checks)
        ),
    )
    return F.concat_ws("/", F.lit(f"w{BASE_WIDTH}"), cells)


def difference(old: Column, new: Column) -> Column:
    """Compare two results of :func:`version`, retrying with wider sketches until decoding succeeds.

    Returns a struct of the sorted ``removed`` and ``added`` digests, the final ``width``, and
    ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def try_decode(acc: Column, _: Column) -> Column:
        width = F.greatest(acc.width * WIDTH_GROWTH, F.lit(BASE_WIDTH))
        resized_cells = F.concat(
            _encode_digests(old.digests, 1, width),
            _encode_digests(new.digests, -1, width),
        )
        cells = F.when(
            width == BASE_WIDTH, _subtract_cells(old.sketch, new.sketch)
        ).otherwise(resized_cells)
        result = F.struct(
            width.alias("width"), _decode_cells(cells, width).alias("found")
        )
        return F.when(acc.found.isNull(), result).otherwise(acc)

    initial_state = F.struct(F.lit(0), F.lit(None)).cast(
        f"STRUCT<width: BIGINT, found: {ITEMS_TYPE}>"
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_ATTEMPTS),
        initial_state,
        try_decode,
        lambda acc: _build_difference(acc.found, F.size(old.digests), acc.width),
    )


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Compute the same struct as :func:`difference` using only two stored fingerprints.

    Returns null if either input is null or decoding fails, as is usual beyond 30 changed paragraphs.
    """

    def compare(old_cells: Column) -> Column:
        total_entries = F.aggregate(
            old_cells.entries, F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        width = F.lit(BASE_WIDTH).cast("long")
        items = _decode_cells(
            _subtract_cells(old_cells, _parse_fingerprint(new)), width
        )
        return let(
            items,
            lambda decoded: _build_difference(
                decoded, total_entries / NUM_HASHES, width
            ),
        )

    return let(_parse_fingerprint(old), compare)


def compare_versions(
    pairs: DataFrame, old: str = "text", new: str = "new_text"
) -> DataFrame:
    """Return ``doc_id``, both fingerprints and the :func:`difference` fields for each input row.

    Null text counts as empty. Rows are processed independently, so duplicate rows and null ids are
    preserved. Other columns are ignored.
    """
    before, after = F.col("before"), F.col("after")
    versions = version(F.col(old)).alias("before"), version(F.col(new)).alias("after")
    return (
        pairs.select("doc_id", *versions)
        .select(
            "doc_id",
            fingerprint(before).alias("old_fingerprint"),
            fingerprint(after).alias("new_fingerprint"),
            difference(before, after).alias("change"),
        )
        .select("doc_id", "old_fingerprint", "new_fingerprint", "change.*")
    )


def _make_cell(
    cell_index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    fields = {
        "place": cell_index,
        "entries": count,
        "digests": digest_xor,
        "checks": checksum_xor,
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _checksum(digest: Column) -> Column:
    """Return a secondary hash, used to verify that a cell holds a single digest."""
    return F.shiftrightunsigned(F.xxhash64(digest), 16)


def _digest_to_cells(digest: Column, sign: Column, width: Column) -> Column:
    cell_indices = (
        F.pmod(F.xxhash64(digest, F.lit(k)), width) + k * width
        for k in range(NUM_HASHES)
    )
    return F.array(
        *(
            _make_cell(cell_index, sign, digest, _checksum(digest))
            for cell_index in cell_indices
        )
    )


def _merge_cells(cells: Column) -> Column:
    """Sort the cells, merge those with the same index (``place``), and drop all-zero results."""

    def add_cells(a: Column, b: Column) -> Column:
        digest_xor = a.digests.bitwiseXOR(b.digests)
        checksum_xor = a.checks.bitwiseXOR(b.checks)
        return _make_cell(a.place, a.entries + b.entries, digest_xor, checksum_xor)

    def merge_sorted(ordered: Column) -> Column:
        def sum_groups(group_ends: Column) -> Column:
            def sum_group(end: Column, group_index: Column) -> Column:
                start = F.coalesce(F.get(group_ends, group_index - 1), F.lit(0))
                rest = F.slice(ordered, start + 2, end - start - 1)
                single_cell_case = F.when(end - start == 1, ordered[start])
                return single_cell_case.otherwise(
                    F.aggregate(rest, ordered[start], add_cells)
                )

            return F.transform(group_ends, sum_group)

        def get_group_end(cell: Column, index: Column) -> Column:
            return F.when(
                ~cell.place.eqNullSafe(F.get(ordered, index + 1).place), index + 1
            )

        return let(
            F.filter(F.transform(ordered, get_group_end), lambda end: end.isNotNull()),
            sum_groups,
        )

    return F.filter(
        let(F.sort_array(cells), merge_sorted),
        lambda c: (c.entries != 0) | (c.digests != 0) | (c.checks != 0),
    )


def _encode_digests(digests: Column, sign: int, width: Column) -> Column:
    return F.flatten(
        F.transform(
            digests, lambda digest: _digest_to_cells(digest, F.lit(sign), width)
        )
    )


def _subtract_cells(a: Column, b: Column) -> Column:
    return F.concat(
        a,
        F.transform(b, lambda c: _make_cell(c.place, -c.entries, c.digests, c.checks)),
    )


def _decode_cells(cells: Column, width: Column) -> Column:
    """Merge the cells and decode them into signed digests. Return null if decoding fails."""

    def make_state(cells: Column, decoded: Column, is_done: Column) -> Column:
        return F.struct(
            cells.alias("cells"), decoded.alias("found"), is_done.alias("stuck")
        )

    def decode_pure_cells(merged: Column) -> Column:
        pure_cells = F.filter(
            merged,
            lambda c: (F.abs(c.entries) == 1) & (c.checks == _checksum(c.digests)),
        )
        items = F.transform(
            pure_cells,
            lambda c: F.struct(c.digests.alias("digest"), c.entries.alias("sign")),
        )
        return let(F.sort_array(items), _deduplicate_sorted)

    def peel_once(acc: Column, _: Column) -> Column:
        def remove_items(merged: Column, new_items: Column) -> Column:
            inverse_cells = F.flatten(
                F.transform(
                    new_items, lambda i: _digest_to_cells(i.digest, -i.sign, width)
                )
            )
            return make_state(
                F.concat(merged, inverse_cells),
                F.concat(acc.found, new_items),
                F.size(new_items) == 0,
            )

        next_state = let(
            _merge_cells(acc.cells),
            lambda merged: let(
                decode_pure_cells(merged), lambda new: remove_items(merged, new)
            ),
        )
        return F.when(acc.stuck, acc).otherwise(next_state)

    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_PEEL_ROUNDS),
        make_state(cells, F.array().cast(ITEMS_TYPE), F.lit(False)),
        peel_once,
        lambda acc: F.when(F.size(acc.cells) == 0, acc.found),
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate sorted items by digest in linear time, unlike ``array_distinct`` on structs."""
    return F.filter(
        ordered,
        lambda item, index: ~item.digest.eqNullSafe(F.get(ordered, index - 1).digest),
    )


def _build_difference(items: Column, old_count: Column, width: Column) -> Column:
    removed = F.filter(items, lambda item: item.sign > 0).digest
    added = F.filter(items, lambda item: item.sign < 0).digest
    similarity = F.try_divide(old_count - F.size(removed), old_count + F.size(added))
    fields = (
        F.sort_array(removed),
        F.sort_array(added),
        width,
        F.coalesce(similarity, F.lit(1.0)),
    )
    return F.when(items.isNotNull(), F.struct(*fields)).cast(DIFFERENCE_TYPE)


def _parse_fingerprint(text: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            fields[0], fields[1], F.conv(fields[2], 16, -10), F.conv(fields[3], 16, 10)
        )

    cells = F.regexp_extract_all(text, F.lit("/([^/]+)"), 1)
    return F.transform(
        cells, lambda serialized: let(F.split(serialized, ":"), parse_cell)
    )
