"""Tests for the corpus operator CLI. The password is fake."""

import pytest

from tallyweir.llm.__main__ import main
from tests.llm.support import make_documents_df, make_document_row


@pytest.mark.parametrize(
    ("words", "column", "expected"),
    [
        (["redact", "--mask", "***"], "text", ["my ***", "plain words"]),
        (["mix", "--weights", '{"books": 1}', "--volume", "1"], "doc_id", [2, 2]),
        (["shard", "--shards", "2"], "shard", [0, 1]),
    ],
    ids=["redact", "mix", "shard"],
)
def test_passes_cli_options_to_operator(spark, tmp_path, words, column, expected):
    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")
    rows = [
        make_document_row(1, "my password=madeup1"),
        make_document_row(2, "plain words", source="books"),
    ]
    make_documents_df(spark, rows).write.parquet(input_path)
    main([*words, "--input", input_path, "--output", output_path], spark)
    assert (
        sorted(row[column] for row in spark.read.parquet(output_path).collect())
        == expected
    )
