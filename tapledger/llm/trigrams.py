"""Trigram inverted index and translation of regular expressions into Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is case-insensitive, and
postings are bitmaps over blocks of 64 document ids, so frequent trigrams do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser
from re import error as PatternError

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
)

_BLOCK_BITS = 6

# Subpatterns that expand to more strings than this contribute no trigrams, which only enlarges the candidate set.
_MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over ``parts`` (trigrams or subqueries): AND if ``every`` is true, otherwise OR."""

    every: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of matching documents in a block, given a map from trigram to bitmap."""
        bitmaps = (
            (
                coalesce(postings[part], lit(0).cast("long"))
                if isinstance(part, str)
                else part.bitmap(postings)
            )
            for part in self.parts
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.every else a.bitwiseOR(b), bitmaps
        )


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query satisfied by every text matching ``pattern``, or return ``None`` if no trigram is required.

    Also returns ``None`` for Java-only regex syntax, such as Unicode properties.
    """
    try:
        return _build_sequence_query(parser.parse(pattern))
    except PatternError:
        return None


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Index the full text of each document, producing one document ``bitmap`` per ``trigram`` and ``block``.

    A trigram is three bytes of the lowercased text. The index can be persisted for reuse with later rules. When it is
    queried directly, Spark pushes the trigram filter below the aggregation and builds only the required postings.
    """
    # Cast to binary: substring is O(1) on bytes, but scans from the start on strings.
    lowercased = docs.select(
        doc_id_block(),
        doc_id_bit(),
        explode(array(lower("text").cast("binary"))).alias("bytes"),
    )
    positions = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    return (
        lowercased.withColumn("place", explode(positions))
        .groupBy(
            substring("bytes", col("place"), 3).cast("string").alias("trigram"), "block"
        )
        .agg(bit_or("bit").alias("bitmap"))
    )


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each ``block`` that contains candidates, with one candidate bitmap per query in ``bitmaps``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(postings)
    )
    bitmaps = array(*(query.bitmap(col("postings")) for query in queries)).alias(
        "bitmaps"
    )
    return blocks.select("block", bitmaps).filter(
        exists("bitmaps", lambda bitmap: bitmap != 0)
    )


def doc_id_block() -> Column:
    """Return the block for a row's ``doc_id``. Duplicate or null ids share postings, with no false negatives."""
    return shiftright(_doc_id_or_zero(), _BLOCK_BITS).alias("block")


def doc_id_bit() -> Column:
    """Return the bitmask for a row's ``doc_id`` within its block."""
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        pmod(_doc_id_or_zero(), 2**_BLOCK_BITS).cast("int"),
    ).alias("bit")


def _doc_id_or_zero() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(0))


def _build_sequence_query(items: Iterable) -> TrigramQuery | None:
    """Group regex items into runs with few expansions, and require the trigrams of one expansion per run."""
    clauses, run_expansions = [], {""}
    for opcode, operand in items:
        expansions = _expand_item(opcode, operand)
        if expansions and len(run_expansions) * len(expansions) <= _MAX_EXPANSIONS:
            run_expansions = {
                prefix + suffix for prefix in run_expansions for suffix in expansions
            }
            continue
        clauses.append(_build_expansions_query(run_expansions))
        run_expansions = expansions or {""}
        if not expansions:
            clauses.append(_build_item_query(opcode, operand))
    return _all_of([*clauses, _build_expansions_query(run_expansions)])


def _build_item_query(opcode: int, operand: tuple) -> TrigramQuery | None:
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _any_of([_build_sequence_query(branch) for branch in operand[-1]])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        return _build_sequence_query([*operand[-1]] * min(operand[0], 3))
    return None


def _expand_item(opcode: int, operand: tuple | int) -> set[str] | None:
    """Return all lowercase ASCII strings a regex item can match, or ``None`` if unknown or over the limit."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if chr(operand).isascii() else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.RANGE and operand[1] - operand[0] < _MAX_EXPANSIONS:
        return _union_expansions(
            _expand_item(syntax.LITERAL, code_point)
            for code_point in range(operand[0], operand[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_item(*member) for member in operand)
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(_expand_sequence(branch) for branch in operand[-1])
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and operand[1] <= _MAX_EXPANSIONS
    ):
        return _union_expansions(
            _expand_sequence([*operand[-1]] * repeats)
            for repeats in range(operand[0], operand[1] + 1)
        )
    return None


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return (
        union
        if None not in alternatives
        and len(union := set().union(*alternatives)) <= _MAX_EXPANSIONS
        else None
    )


def _expand_sequence(items: Iterable) -> set[str] | None:
    prefixes = {""}
    for item in items:
        expansions = _expand_item(*item)
        if not expansions or len(prefixes) * len(expansions) > _MAX_EXPANSIONS:
            return None
        prefixes = {prefix + suffix for prefix in prefixes for suffix in expansions}
    return prefixes


def _build_expansions_query(expansions: set[str]) -> TrigramQuery | None:
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(expansions)
        ]
    )


def _all_of(parts: Sequence[TrigramQuery | str | None]) -> TrigramQuery | None:
    return (
        TrigramQuery(True, clauses)
        if (clauses := tuple(dict.fromkeys(filter(None, parts))))
        else None
    )


def _any_of(parts: Sequence[TrigramQuery | None]) -> TrigramQuery | None:
    return None if None in parts else TrigramQuery(False, tuple(parts))
