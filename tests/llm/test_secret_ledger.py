"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace

import pytest

from shelfmart.llm import queries
from shelfmart.llm.secret_ledger import SecretLedger
from shelfmart.llm.secret_rules import BASE_RULES, RULES, SecretRule
from tests.builders import list_parquet_files, make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows

HEX, ACCESS = "0a" * 12, "AKIA" + "X" * 16
SAMPLES = [
    'Api_Key\' : "made-up"',
    "token: token: abcdefgh",
    "secret=short",
    f"password={HEX}",
    HEX[1:],
    ACCESS,
    ACCESS[:-1],
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
    "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "ghp_" + "x" * 36,
    "xoxb-" + "x" * 12,
    "db://user:made-up@host.example",
    "Bearer " + "x" * 24,
]


def reference_find_secrets(text: str | None, rules=RULES) -> list[tuple]:
    findings = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


@pytest.fixture
def ledger(spark, tmp_path) -> SecretLedger:
    return SecretLedger(spark, str(tmp_path / "ledger"))


def test_corpus_findings_match_regex_reference(spark, shop_archive, corpus_texts):
    def build_expected_report(text: str) -> tuple:
        base_spans = reference_find_secrets(text, BASE_RULES)
        all_spans = reference_find_secrets(text)
        serialized = [
            ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
            for spans in (base_spans, all_spans)
        ]
        counts = [
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in BASE_RULES
        ]
        return (
            *counts,
            hashlib.sha256(serialized[0].encode()).hexdigest(),
            serialized[1],
        )

    expected = [
        (doc_id, *build_expected_report(text)) for doc_id, text in corpus_texts.items()
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_findings(spark, shop_archive), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_scan_returns_code_point_offsets_for_every_row(
    spark, ledger, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(0)
    texts = ["".join(rng.choices([*SAMPLES, *" \n😀éſ" * 4], k=12)) for _ in range(80)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, f"😀 {HEX} " * 20_000], start=100),
    ]
    expected = [(row[0], reference_find_secrets(row[1])) for row in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        rule.kind for rule in RULES
    }
    actual = (
        ledger.scan(documents(spark, rows))
        .select("version.doc_id", "findings")
        .collect()
    )
    assert_rows_equal(
        [(doc_id, list(map(tuple, spans))) for doc_id, spans in actual], expected
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def make_versions_df(*rows):
        return make_df(spark, rows, "path string, revision int, text string")

    initial_rows = [("a", 1, ACCESS), ("copy of a", 1, ACCESS), ("a", 2, "pin 1234")]
    assert ledger.update(make_versions_df(*initial_rows)) == 2
    files_before = list_parquet_files(ledger.folder)
    assert (
        ledger.update(make_versions_df(*initial_rows)) == 0
        and list_parquet_files(ledger.folder) == files_before
    )
    versions_df = make_versions_df(*initial_rows, ("a", 3, ACCESS), ("b", 3, HEX))
    assert ledger.update(versions_df) == 1

    pin_rule = SecretRule("pin", "pin [0-9]{4}")
    revised_ledger = replace(ledger, rules=[BASE_RULES[1], pin_rule])
    assert_rows_equal(
        revised_ledger.unseen(versions_df).select("rules"), [([pin_rule.version],)] * 3
    )
    actual_df = revised_ledger.scan(versions_df).select(
        "version.path", "version.revision", "findings.kind"
    )
    access_findings = [
        (*version, ["access"]) for version in [("a", 1), ("copy of a", 1), ("a", 3)]
    ]
    assert_rows_equal(actual_df, [*access_findings, ("a", 2, ["pin"]), ("b", 3, [])])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, ledger):
    cases = {
        f"😀 password={HEX}x\ufeffé {ACCESS}": "😀 #\ufeffé #",
        f"{ACCESS}{'ab' * 12} end": "# end",
        f"\ufeff{HEX}!": "\ufeff#!",
        "nothing here": "nothing here",
        None: None,
    }
    docs_df = make_df(
        spark, [(text, 99) for text in cases], "text string, n_chars long"
    )
    redacted_df = ledger.redact(docs_df, "#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        redacted_df,
        [(new, 99 if new == old else len(new)) for old, new in cases.items()],
    )


def test_redaction_preserves_non_numeric_n_chars_column(spark, ledger):
    docs_df = make_df(
        spark, [(ACCESS, "many"), ("clean", "few")], "text string, n_chars string"
    )
    assert_rows_equal(ledger.redact(docs_df, "#"), [("#", "many"), ("clean", "few")])


def test_redaction_masks_entire_private_key(spark, ledger):
    def make_pem_block(label: str, *lines: str, line_break: str = "\n") -> str:
        return line_break.join(
            [f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"]
        )

    body = ["madeUp+/" * 8] * 3
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00", ""]
    encrypted_key = make_pem_block("RSA PRIVATE KEY", *headers, *body)
    json_escaped_key = make_pem_block("PRIVATE KEY", *body, line_break="\\n")
    long_key = make_pem_block("PRIVATE KEY", *body * 9999)
    private_keys = [
        encrypted_key,
        json_escaped_key,
        make_pem_block("PGP PRIVATE KEY BLOCK", "Version: made-up", "", *body, "=AAAA"),
        make_pem_block("EC PRIVATE KEY", *body, line_break='\\n" +\n  "'),
        make_pem_block("PRIVATE KEY", *body * 20_000, line_break="\n- "),
        *(key.partition("\n-----END")[0] for key in (encrypted_key, long_key)),
        json_escaped_key.partition("\\n-----END")[0],
    ]
    public_key = make_pem_block("PUBLIC KEY", *body)
    docs_df = make_df(
        spark,
        [(f"see {key} and so on",) for key in [*private_keys, public_key]],
        "text string",
    )
    expected = [("see # and so on",)] * len(private_keys) + [
        (f"see {public_key} and so on",)
    ]
    assert_rows_equal(ledger.redact(docs_df, "#"), expected)
