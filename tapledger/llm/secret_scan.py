"""Detect and mask credentials using only built-in Spark functions.

A trigram index prefilters the candidate documents for each rule, and the rule's regular expression then verifies
them. A rule with no required trigrams is run on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tapledger.llm.frames import bind_once, temp_column_name, with_struct_fields
from tapledger.llm.trigrams import (
    doc_id_bit,
    doc_id_block,
    find_candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from tapledger.plans.joins import LookupTable

_SUM_BLOCK_SIZE = 128


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule whose regex must behave the same in Java and Python.

    ``group`` is the capture group containing the secret and must end where the match ends. Non-overlapping matches
    are found left to right, and those whose secret has fewer than ``min_length`` characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github_token", r"(?<!\w)gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/-]{16,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    *,
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan the full ``text`` of each row and add the findings as ``secrets``. Requires an integer ``doc_id`` column.

    Each finding has the secret's ``start`` and exclusive ``end`` in code points, the ``rule`` index, its ``kind``,
    and ``match_start``, the start of the full match including any leading keywords. Findings are sorted by start,
    then by rule; findings from different rules may overlap. Null or empty text has no findings. All rows are
    preserved, including those with duplicate or null ids, and an existing ``secrets`` column is overwritten.
    ``index`` may be a materialized ``build_trigram_index`` result for the same documents.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    block_col = temp_column_name("block")
    bitmaps_col = temp_column_name("bitmaps")
    queries = {
        rule_index: query
        for rule_index, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    findings = [
        _find_rule_matches(text, rule, rule_index)
        for rule_index, rule in enumerate(rules)
    ]
    if queries:
        candidates = find_candidate_blocks(
            build_trigram_index(docs) if index is None else index,
            list(queries.values()),
        )
        docs = LookupTable(candidates.toDF(block_col, bitmaps_col), block_col).join(
            docs.withColumn(block_col, doc_id_block()), "left"
        )
    for query_index, rule_index in enumerate(queries):
        is_candidate = col(bitmaps_col)[query_index].bitwiseAND(doc_id_bit()) != 0
        findings[rule_index] = when(is_candidate, findings[rule_index]).otherwise(
            F.array()
        )
    return with_struct_fields(
        docs, struct(sort_array(concat(*findings)).alias("secrets"))
    ).drop(block_col, bitmaps_col)


def mask_secrets(scanned_docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Mask the secrets that ``scan_secrets`` found in ``text``. Overlapping or adjacent secrets share one mask."""
    secrets = col("secrets")

    def redact(parts: Column) -> Column:
        # With starts and ends sorted independently, the text between an end and the next start is outside every secret.
        def text_after_secret(end: Column, i: Column) -> Column:
            next_start = get(parts["starts"], i + 1)
            gap = array_join(
                F.slice(parts["characters"], end + 1, next_start - end), ""
            )
            suffix = substring("text", end + 1, size(parts["characters"]))
            return when(next_start.isNull(), suffix).when(next_start > end, gap)

        prefix = substring("text", 1, parts["starts"][0])
        return array_join(
            concat(F.array(prefix), transform(parts["ends"], text_after_secret)), mask
        )

    parts = struct(
        split("text", "").alias("characters"),
        sort_array(secrets["start"]).alias("starts"),
        sort_array(secrets["end"]).alias("ends"),
    )
    return scanned_docs.withColumn(
        "text", when(size(secrets) > 0, bind_once(parts, redact)).otherwise(col("text"))
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the findings for one rule, deriving offsets from the lengths of the matches and the gaps between them."""

    def group_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all(text, lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    def to_finding(match: Column) -> Column:
        return struct(
            (match["end"] - match["secret"]).alias("start"),
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            (match["end"] - match["size"]).alias("match_start"),
            match["end"].alias("end"),
        )

    def build_findings(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(match_lengths))
        ends = bind_once(
            zip_with(gaps, match_lengths, lambda gap, length: F.length(gap) + length),
            _running_totals,
        )
        secret_lengths = group_lengths(rule.group) if rule.group else match_lengths
        matches = arrays_zip(ends, match_lengths, secret_lengths).cast(
            "array<struct<end: int, size: int, secret: int>>"
        )
        findings = transform(
            F.filter(matches, lambda match: match["secret"] >= rule.min_length),
            to_finding,
        )
        return when(size(match_lengths) > 0, findings).otherwise(F.array())

    return bind_once(group_lengths(0), build_findings)


def _running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array, using block totals to avoid re-summing every prefix."""

    def sum_slice(array: Column, start: Column, length: Column | int) -> Column:
        return aggregate(
            F.slice(array, start + 1, length), lit(0), lambda acc, x: acc + x
        )

    def prefix_sum_at(totals: Column, i: Column) -> Column:
        offset = i % _SUM_BLOCK_SIZE
        return sum_slice(totals, lit(0), (i / _SUM_BLOCK_SIZE).cast("int")) + sum_slice(
            values, i - offset, offset + 1
        )

    block_starts = sequence(lit(0), size(values) - 1, lit(_SUM_BLOCK_SIZE))
    block_totals = transform(
        block_starts, lambda start: sum_slice(values, start, _SUM_BLOCK_SIZE)
    )
    return bind_once(
        block_totals,
        lambda totals: transform(values, lambda _, i: prefix_sum_at(totals, i)),
    )
