"""Run one corpus operator from Parquet to Parquet: ``python -m tallyweir.llm --help``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyweir.llm import (
    credentials,
    fingerprints,
    html_extraction,
    language,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
)
from tallyweir.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = vars(_build_parser().parse_args(argv))
    operator = options.pop("operator")
    input_path = options.pop("input")
    output_dir = options.pop("output")
    df = (spark or build_session()).read.parquet(input_path)
    if operator is sharding.write_shards:
        operator(df, output_dir, **options)
    else:
        operator(df, **options).write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyweir.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, operator: Callable, help_text: str, **options: Callable):
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--input", required=True, help="a Parquet file or folder"
        )
        subparser.add_argument("--output", required=True, help="a new folder")
        for option, convert in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", type=convert)
        return subparser

    add_command("extract", _run_extraction, "pages to their main text", max_pages=int)
    add_command(
        "language",
        _run_language_id,
        "learn from the column lang and label every text",
        order=int,
    )
    quality_parser = add_command(
        "quality", _run_quality_filter, "drop junk", threshold=float
    )
    quality_parser.add_argument(
        "--labels", required=True, help="Parquet with doc_id, quality and toxic"
    )
    add_command(
        "near-dedup", simhash.drop_near_duplicates, "keep one of each group", radius=int
    )
    add_command(
        "passages",
        suffix_dedup.remove_repeats,
        "remove repeated passages",
        min_bytes=int,
    )
    add_command(
        "compare",
        fingerprints.compare_versions,
        "compare two text columns",
        old=str,
        new=str,
    )
    add_command(
        "redact", credentials.redact_secrets, "mask secrets", reach=int, mask=str
    )
    add_command(
        "mix",
        _run_mixing,
        "mix sources by JSON weights",
        weights=json.loads,
        volume=float,
        seed=int,
    )
    add_command(
        "pack",
        _run_packing,
        "tokenise and pack into sequences",
        tokenizer_file=str,
        capacity=int,
    )
    add_command("shard", sharding.write_shards, "write balanced shards", shards=int)
    return parser


def _run_extraction(pages: DataFrame, **options) -> DataFrame:
    labeller = html_extraction.fit_block_labeller(pages, **options)
    return html_extraction.extract_main_text(pages, labeller)


def _run_language_id(docs: DataFrame, **options) -> DataFrame:
    return language.identify_languages(
        docs, language.fit_language_identifier(docs, **options)
    )


def _run_quality_filter(docs: DataFrame, labels: str, **options) -> DataFrame:
    trusted_ids = quality.select_trusted_ids(docs.sparkSession.read.parquet(labels))
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, trusted_ids, **options)
    )


def _run_mixing(docs: DataFrame, **options) -> DataFrame:
    return mixing.mix(docs, mixing.MixConfig(**options))


def _run_packing(docs: DataFrame, **options) -> DataFrame:
    return packing.assemble_sequences(packing.pack_documents(docs, **options))


if __name__ == "__main__":
    main()
