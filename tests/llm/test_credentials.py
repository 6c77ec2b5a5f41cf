"""Test that high-confidence secrets are always reported and weak matches need a related match."""

import hashlib
import re
from collections import Counter

from basketwood.llm import queries
from basketwood.llm.credentials import find_secrets, mask_spans
from basketwood.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "madeUp/Key0" * 4
HEX = "0123456789abcdef"

EXPECTED_FINDINGS = {
    f'é😀 Token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    f"ſecret={'z' * 12} {HEX[1:]} {ACCESS_ID[:17]}": [],
    f"token=secret: {'z' * 12}": [],
    f"only {FAKE_SECRET} here": [],
    f"{ACCESS_ID} and {FAKE_SECRET}": [("access", ACCESS_ID), ("opaque", FAKE_SECRET)],
    f"{ACCESS_ID}\n\n{FAKE_SECRET}": [("access", ACCESS_ID)],
    f"{FAKE_SECRET}{' ' * 200}{ACCESS_ID}": [
        ("opaque", FAKE_SECRET),
        ("access", ACCESS_ID),
    ],
    f"{FAKE_SECRET}{' ' * 201}{ACCESS_ID}": [("access", ACCESS_ID)],
    "pwd: tulip7, pwd: tulip8": [],
    f"user=ann at https://example.org {HEX[:9]}": [],
    f"https://example.org has commit {HEX}": [("hex", HEX)],
    "host=db.example.org\nuser=ann\npwd=tulip7!": [
        ("endpoint", "db.example.org"),
        ("identifier", "ann"),
        ("password", "tulip7!"),
    ],
    "see postgres://ann:tulip7@db.example.org:5432/shop": [
        ("identifier", "ann"),
        ("password", "tulip7"),
        ("endpoint", "db.example.org:5432"),
    ],
}


def high_confidence_spans(text):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = [
        (
            "assign",
            rf"""(?i)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_findings_match_reference_on_sample_documents(
    spark, medium_tables, given_texts
):
    result = queries.secret_findings(spark, medium_tables).collect()
    assert len(result) == len(given_texts) and any(row.n_assign for row in result)
    for row in result:
        spans = high_confidence_spans(given_texts[row.doc_id])
        kind_counts = Counter(span.partition(":")[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'é😀 Token = "{HEX}"',
        f"{HEX}api_key:{ACCESS_ID}",
        f"token={HEX} user=ann",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        table_path(str(tmp_path), "documents")
    )

    def make_row(doc_id, counts, base_spans, linked_spans=""):
        return (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + linked_spans,
        )

    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        make_row(0, (1, 0, 1), "assign:3:28,hex:12:28"),
        make_row(1, (1, 1, 1), "hex:0:17,assign:16:44,access:24:44"),
        make_row(2, (1, 0, 1), "assign:0:22,hex:6:22", ",identifier:28:31"),
        make_row(3, (0, 0, 0), ""),
    ]


def test_weak_matches_require_related_match_in_scope(spark, tiny_chunks):
    padded_texts = [
        " " * offset + text for text in EXPECTED_FINDINGS for offset in (0, 1, 150, 199)
    ]
    for row in find_secrets(
        make_documents_df(spark, enumerate(padded_texts))
    ).collect():
        findings = [(kind, row.text[start:end]) for kind, start, end in row.spans]
        assert findings == EXPECTED_FINDINGS[row.text.lstrip()]


def test_masks_secrets_and_handles_edge_cases(spark):
    login = "user=ann pwd=tulip7\n"
    masked_login = "user=* pwd=*\n"
    cases = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (20, f"😀 token: {HEX}xyz.", "😀 token: *"),
        (21, login * 20_000, masked_login * 20_000),
        *[(22, login, masked_login)] * 2,
        (22, "pwd=tulip7", "pwd=tulip7"),
        (None, login, masked_login),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    result_df = find_secrets(docs_df).select(
        "doc_id", "text", mask_spans("text", "spans", "*")
    )
    assert Counter(result_df.collect()) == Counter(cases)
    assert find_secrets(make_documents_df(spark, [])).collect() == []
