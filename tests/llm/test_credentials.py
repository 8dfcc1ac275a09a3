"""Tests for high-confidence secret matches, checked against ``re``, and weak match linking.

All keys, passwords and addresses in this file are fake.
"""

import hashlib
import re
from collections import Counter
from random import Random

from tallyweir.llm.credentials import redact_secrets, scan_secrets
from tallyweir.llm.queries import secret_spans
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    make_documents_df,
    numbered,
    make_document_row,
    with_conflicting_columns,
)
from tests.support import rows_of

ACCESS = "AKIA" + "TEST" * 4
RANDOM = "madeUp0" * 5
HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def certain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options):
    results = collect_by_id(scan_secrets(numbered(spark, texts), **options))
    return [
        [tuple(span.values()) for span in results[n]["spans"]]
        for n in range(len(texts))
    ]


def test_sample_document_spans_match_reference(spark, sample_dir, sample_docs):
    results = collect_by_id(secret_spans(spark, sample_dir))
    for doc in sample_docs:
        spans, result = certain_spans(doc["text"]), results[doc["doc_id"]]
        serialized = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(
            result[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind in RULES
        )
        assert set(serialized) <= set(result["spans"].split(","))
        assert bool(spans) == bool(result["spans"])


def test_high_confidence_spans_match_reference_on_random_input(spark):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "to\u212aen",
        "AKIA",
        ACCESS,
        HEX[:12],
    ]
    fragments += [*"==::\"'  \n😀é", "abcde", "f", "token="]
    rng = Random(8)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += ["token=token = abcdefgh", f"😀 {HEX}\n" * 20_000]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [span for span in spans if span[0] in RULES] == certain_spans(text)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        f"alone {RANDOM}": [],
        "user=ann on host=db.example at 192.0.2.1": [],
        f"{HEX} {RANDOM}": ["hex"],
        f"{ACCESS}\n{RANDOM}": ["access", "random"],
        f"{ACCESS}\n \n{RANDOM}": ["access"],
        f"[one]\n{ACCESS}\n[two]\n{RANDOM}": ["access"],
        "user=ann password=h!x 192.0.2.1:22": ["login", "passcode", "address"],
        "see db://ann:sesame@db.example/x": ["url", "userinfo"],
        "token=abcdefgh for https://api.example": ["assign", "url"],
    }
    results = collect_spans(spark, list(cases))
    assert [[span[0] for span in spans] for spans in results] == list(cases.values())


def test_links_distant_matches_only_within_same_scope(spark):
    key = f"aws_secret_access_key={RANDOM}"
    comments = "; a comment\n" * 1_000
    texts = [
        f"[one]\n{ACCESS}\n{comments}{key}",
        f"[one]\n{key}\n{comments}{ACCESS}",
        f"[one]\n{ACCESS}\n{comments}[two]\n{key}",
    ]
    kinds = [[span[0] for span in spans] for spans in collect_spans(spark, texts)]
    assert kinds == [["access", "random"], ["random", "access"], ["access"]]
    redacted = collect_by_id(redact_secrets(numbered(spark, texts)))
    assert [RANDOM in redacted[n]["text"] for n in range(3)] == [False, False, True]


def test_interval_join_matches_brute_force(spark):
    rng = Random(2)
    fragments = ["user=ann ", "pin=1234 ", *[" ", "x ", "and so "] * 4]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    for text, spans in zip(texts, collect_spans(spark, texts, reach=12)):
        matches = [(m[0], *m.span()) for m in re.finditer("user=ann|pin=1234", text)]
        assert [span[1:] for span in spans] == [
            (start, end)
            for name, start, end in matches
            if any(
                other != name and a - end <= 12 and start - b <= 12
                for other, a, b in matches
            )
        ]


def test_redaction_handles_edge_case_rows(spark):
    text = f'é token = "{HEX}" 😀 {ACCESS}'
    masked = 'é [REDACTED]" 😀 [REDACTED]'

    def build_corpus(mixed_text, bare_secret):
        extra_rows = [
            make_document_row(None, mixed_text),
            make_document_row(20, mixed_text),
            make_document_row(20, mixed_text),
            make_document_row(20, bare_secret),
        ]
        return with_conflicting_columns(
            make_documents_df(spark, [*edge_case_rows(), *extra_rows])
        )

    docs = build_corpus(text, HEX)
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    assert rows_of(redacted) == rows_of(build_corpus(masked, "[REDACTED]"))
    span_counts = Counter(len(row.spans) for row in scan_secrets(docs).collect())
    assert span_counts == {0: len(edge_case_rows()), 3: 3, 1: 1}


def test_empty_table(no_docs):
    assert scan_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []
