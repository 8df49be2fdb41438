"""Test secret detection against a Python regex reference, and incremental scanning. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortvalue.llm import queries
from cohortvalue.llm.secret_scan import BASE_RULES, BlobLedger
from tests.compare import executed_plans
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
)

HEX_DIGITS = "0123456789abcdef"
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_secret_spans(text, values=False):
    matches = [
        (match.start(group if values else 0), rank, kind, match.end())
        for rank, (kind, pattern, group, min_chars) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "ſecret",
        " : ",
        HEX_DIGITS,
        HEX_DIGITS[1:],
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:17],
        *'="😀 \n',
    ]
    random_docs = [(100 + i, "".join(rng.choices(fragments, k=12))) for i in range(300)]
    overlapping_match_doc = (20, "token=secret = abcdefghijklmnop")
    return [
        *EDGE_CASE_DOCS,
        *random_docs,
        overlapping_match_doc,
        (21, f"é {HEX_DIGITS}" * 20_000),
        (22, HEX_DIGITS),
        (22, HEX_DIGITS),
        (7, FAKE_AWS_ACCESS_KEY),
        (None, FAKE_AWS_ACCESS_KEY),
    ]


def test_scan_matches_reference_without_python_udfs(spark, rows, tmp_path):
    with executed_plans(spark) as plans:
        findings = (
            BlobLedger(spark, str(tmp_path))
            .scan(documents(spark, rows, clashing=True))
            .collect()
        )
    spans = [(row.doc_id, [span[:3] for span in row.spans]) for row in findings]
    assert sorted_rows(spans) == sorted_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )
    assert any("regexp_extract_all" in plan for plan in plans)
    assert not any(re.search("Python|Pandas|InArrow", plan) for plan in plans)


def test_redaction_removes_every_span_and_nothing_else(spark, rows, tmp_path):
    def reference_redact(text):
        masked_positions = {
            pos
            for _, start, end in reference_secret_spans(text, values=True)
            for pos in range(start, end)
        }
        return text and "".join(
            "#" * (pos - 1 not in masked_positions) if pos in masked_positions else c
            for pos, c in enumerate(text)
        )

    redacted_df = BlobLedger(spark, str(tmp_path)).redact(
        documents(spark, rows, clashing=True), marker="#"
    )
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted_rows(redacted_df.select("doc_id", "text")) == sorted_rows(
        (doc_id, reference_redact(text)) for doc_id, text in rows
    )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger = BlobLedger(spark, str(tmp_path))
    assign_rule, access_rule, hex_rule = BASE_RULES

    def scan(history, rules):
        versions_df = spark.createDataFrame(
            history, "path string, revision int, text string"
        )
        findings = ledger.scan(versions_df, ["path", "revision"], rules).collect()
        num_scanned = ledger.entries().agg(F.sum(F.size("rules"))).first()[0]
        return {
            (row.path, row.revision): [span.kind for span in row.spans]
            for row in findings
        }, num_scanned

    initial_history = [
        ("a", 1, HEX_DIGITS),
        ("a", 2, "removed"),
        ("copy of a", 1, HEX_DIGITS),
    ]
    expected = {("a", 1): ["hex"], ("a", 2): [], ("copy of a", 1): ["hex"]}
    assert scan(initial_history, BASE_RULES) == (expected, 2 * 3)
    assert scan(initial_history, BASE_RULES) == (expected, 2 * 3)

    (tmp_path / "unfinished").mkdir()
    updated_history = [
        *initial_history,
        ("a", 3, HEX_DIGITS),
        (None, None, FAKE_AWS_ACCESS_KEY),
    ]
    assert scan(updated_history, BASE_RULES) == (
        expected | {("a", 3): ["hex"], (None, None): ["access"]},
        3 * 3,
    )
    findings, num_scanned = scan(
        updated_history, [assign_rule, access_rule, replace(hex_rule, min_chars=17)]
    )
    assert (sum(findings.values(), []), num_scanned) == (["access"], 3 * 3 + 3)


def test_small_scan_filters_already_scanned_texts_before_shuffle(spark, tmp_path):
    with executed_plans(spark) as plans:
        BlobLedger(spark, str(tmp_path)).scan(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
        )
    (scan_plan,) = (
        plan.partition("\n\n")[0] for plan in plans if "regexp_extract_all" in plan
    )
    assert "BroadcastHashJoin LeftSemi" in scan_plan.rpartition("Aggregate")[2]


def test_detects_known_credential_formats(spark, tmp_path):
    fake_credentials = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nTk9UIEEgS0VZ\n-----END TEST PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-0-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 16,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    }
    text = " and ".join(fake_credentials.values())
    spans = (
        BlobLedger(spark, str(tmp_path))
        .scan(documents(spark, [(1, text)]))
        .first()
        .spans
    )
    assert {
        span.kind: text[span.start : span.end] for span in spans
    } == fake_credentials


def test_redact_handles_empty_input(spark, tmp_path):
    assert BlobLedger(spark, str(tmp_path)).redact(documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_base_rule_spans(spark, medium_dir):
    def summarize_spans(text):
        spans = reference_secret_spans(text)
        spans_str, value_spans_str = (
            ",".join(
                ":".join(map(str, span))
                for span in reference_secret_spans(text, values_only)
            )
            for values_only in (False, True)
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        return (
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
            hashlib.sha256(value_spans_str.encode()).hexdigest(),
        )

    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = [(doc["doc_id"], *summarize_spans(doc["text"])) for doc in docs]
    assert sorted_rows(queries.secret_spans(spark, medium_dir)) == sorted_rows(expected)
    assert any(row[-1] for row in expected)
