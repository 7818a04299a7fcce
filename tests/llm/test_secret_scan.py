"""Tests for secret scanning against a plain regex reference implementation. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tapledger.llm.queries import document_secrets
from tapledger.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    mask_secrets,
    scan_secrets,
)
from tapledger.llm.trigrams import (
    find_candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm.corpus import table

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "Q7" * 8
FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "API_KEY",
        "apikey",
        "token",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        "abcde",
        "abcdef",
    ],
    *[
        " ",
        "\n",
        "😀",
        "İ",
        "é",
        HEX,
        HEX[:-1],
        ACCESS,
        ACCESS[:-1],
        "token=token: abcdefg",
        "paſſword=abcdefg",
    ],
    *[
        "ghp_" + "x" * 36,
        "xoxb-1234567890",
        "ftp://me:hunter2@host",
        "Authorization: Bearer " + "z" * 20,
    ],
    *[
        "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----",
        "eyJaaaaaaaaa.eyJbbbbbbbbb.cccccccccc",
    ],
]


def reference_scan(text: str | None, rules=BASE_RULES + FORMAT_RULES) -> list[tuple]:
    return sorted(
        (match.start(rule.group), rule_index, rule.kind, match.start(), match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def test_findings_and_masking_match_reference_scan(spark):
    rng = random.Random(3)
    texts = [None, "", "ab", f"é {HEX}" * 3_000, "x" * 500_000 + f" {ACCESS}"]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)]
    rows = [
        (rng.choice([None, i - 100, 5]), text, 1, 2) for i, text in enumerate(texts)
    ]
    docs_df = table(
        spark, rows + rows[-3:], "doc_id bigint, text string, secrets int, block int"
    )
    scanned_df = scan_secrets(docs_df)
    masked_rows = mask_secrets(
        scanned_df.withColumn("before", scanned_df.text)
    ).collect()
    assert len(masked_rows) == len(rows) + 3 and {row.block for row in masked_rows} == {
        2
    }
    assert len({finding.kind for row in masked_rows for finding in row.secrets}) == len(
        BASE_RULES + FORMAT_RULES
    )
    for row in masked_rows:
        assert list(map(tuple, row.secrets)) == reference_scan(row.before)
        characters = list(row.before or "")
        for finding in row.secrets:
            characters[finding.start : finding.end] = "\0" * (
                finding.end - finding.start
            )
        assert row.text == (
            row.before and re.sub("\0+", "[SECRET]", "".join(characters))
        )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|.", "(abc)?x", "ab.cd", r"\p{L}abc", "[^a]bc", "(abc)*"],
)
def test_trigram_query_is_none_without_required_trigram(pattern):
    assert build_trigram_query(pattern) is None


def test_postings_are_intersected_per_document(spark):
    docs_df = table(
        spark, enumerate(["AKI", "kia", "aKi and KIA", "api_key", "api key", "apikey"])
    )
    queries = [build_trigram_query("AKIA[A-Z]+"), build_trigram_query("(?i)api_?key")]
    assert find_candidate_blocks(build_trigram_index(docs_df), queries).collect() == [
        (0, [0b100, 0b101000])
    ]


def test_stored_index_supports_new_rules(spark, tmp_path):
    docs_df = table(spark, [(1, "pin 1234"), (2, "none")])
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    scanned_df = scan_secrets(
        docs_df,
        [SecretRule("pin", r"pin (\d+)", 1)],
        index=spark.read.parquet(f"{tmp_path}/index"),
    )
    assert {row.doc_id: row.secrets for row in scanned_df.collect()} == {
        1: [(4, 0, "pin", 0, 8)],
        2: [],
    }


def test_handles_empty_input(spark):
    assert mask_secrets(scan_secrets(table(spark, []), BASE_RULES)).collect() == []


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    spans_by_text = {
        f'😀 Token = "{HEX}"': "assign:2:35,hex:11:35",
        f"api_key:{ACCESS} secret=abcde": "assign:0:28,access:8:28",
        f"{HEX}apikey=abcdef": "hex:0:25,assign:24:37",
        None: "",
    }
    table(spark, enumerate(spans_by_text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row, expected_spans in zip(
        sorted(document_secrets(spark, str(tmp_path)).collect()),
        spans_by_text.values(),
        strict=True,
    ):
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            expected_spans.count(rule.kind) for rule in BASE_RULES
        )


def test_full_corpus_matches_reference_scan_without_python_udfs(spark, medium_data):
    report_df = document_secrets(spark, medium_data)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
    for row in report_df.join(
        spark.read.parquet(f"{medium_data}/documents.parquet"), "doc_id"
    ).collect():
        secret_spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, _, kind, _, end in reference_scan(row.text, BASE_RULES)
        )
        assert row.secret_sha256 == hashlib.sha256(secret_spans.encode()).hexdigest()
        matches = sorted(
            (start, kind, end)
            for _, _, kind, start, end in reference_scan(row.text, BASE_RULES)
        )
        match_spans = ",".join(f"{kind}:{start}:{end}" for start, kind, end in matches)
        assert (
            row.base_sha256
            == row.match_sha256
            == hashlib.sha256(match_spans.encode()).hexdigest()
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            secret_spans.count(rule.kind) for rule in BASE_RULES
        )
