"""URL filtering with site rules and association rules mined from labelled URLs, using only Spark built-ins.

Both rule types share one inverted index: site rules are keyed by host, and mined rules by their rarest token.
Each URL is joined to the index on its host suffixes and tokens, and only those candidate rules are fully evaluated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tapledger.llm.frames import bind_once, stored
from tapledger.plans.joins import LookupTable

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RULES_SCHEMA = "array<struct<key: string, tokens: array<string>, support: bigint, confidence: double>>"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?`` or ``#``; empty if missing."""
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Extract the path, up to a ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize the host, path and query into distinct lowercase words, each prefixed with its URL component."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}{2,}"), 0
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host:"),
            tokenize_part(2, "path:"),
            tokenize_part(3, "query:"),
        )
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 3,
    min_confidence: float = 0.9,
    basket_size: int = 12,
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict a ``url`` is ``blocked``, using FP-growth.

    A rule's ``support`` is the number of blocked URLs containing its tokens. It must reach both ``min_count`` and
    the fraction ``min_support`` of all URLs. Its ``confidence`` is the fraction of matching URLs that are blocked.
    Rows with a null URL or label are dropped, and duplicates count once. The search is exhaustive over all tokens
    and URLs; ``basket_size`` only selects the strategy. FP-growth would enumerate all ``2**n`` subsets of ``n``
    frequent tokens, so itemsets from larger baskets are extended only while each token excludes an unblocked URL.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = stored(examples.withColumn("held", url_tokens(col("url"))), "examples")
    total_count, blocked_count = examples.agg(count("*"), count_if("blocked")).first()
    min_support_count = max(min_count, min_support * total_count)
    if blocked_count < min_support_count:
        return labelled_urls.sparkSession.range(0).select(
            inline(array().cast(_RULES_SCHEMA))
        )

    baskets = _Baskets(examples, min_support_count)
    is_small = size("held") <= basket_size
    itemset_dfs = [
        baskets.frequent_combinations(is_small),
        *baskets.narrowing_combinations(~is_small, min_confidence),
    ]
    confident_itemsets = reduce(DataFrame.unionByName, itemset_dfs).filter(
        col("confidence") >= min_confidence
    )
    rule_index = LookupTable(
        confident_itemsets.select("key", "tokens", "support", "confidence").distinct(),
        "key",
    )

    # A rule is redundant if a proper subset of its tokens is also a rule.
    rule_baskets = rule_index.table.select(
        col("tokens").alias("held"), explode("tokens").alias("key")
    )
    redundant_rules = rule_index.join(rule_baskets).filter(
        _contains_all_tokens() & (size("tokens") < size("held"))
    )
    minimal_rules = rule_index.table.join(
        redundant_rules.select(col("held").alias("tokens")), "tokens", "anti"
    )
    return minimal_rules.select(*rule_index.table.columns)


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, block_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each page.

    ``site_rules`` has ``host``, ``path`` and ``verdict`` columns. A site rule matches by path prefix on its host and
    all subdomains. The longest match sets the verdict, with block winning ties, and is reported in ``rule``.
    If no site rule matches, a URL is blocked when it contains all tokens of any of the mined ``block_rules``;
    ``mined_rule`` reports the highest-confidence match. All other URLs are allowed, including null URLs and those
    without ``://``, which get an empty host and path. Rows are deduplicated, and a null id is treated like any
    other id. Site rules containing nulls are ignored, as are extra columns.
    """
    sites = site_rules.select(
        translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict"
    ).dropna()
    max_host_labels = sites.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    rule_name = concat("host", "path")
    site_rule = struct(
        length(rule_name), "verdict", rule_name.alias("name"), "path"
    ).alias("site")
    site_entries = sites.select(concat(lit("site:"), "host").alias("key"), site_rule)
    rule_index = LookupTable(
        site_entries.unionByName(block_rules, allowMissingColumns=True), "key"
    )

    def build_suffix_keys(labels: Column) -> Column:
        lengths = sequence(lit(1), least(size(labels), lit(max_host_labels)))
        return transform(
            lengths,
            lambda n: concat(lit("site:"), array_join(F.slice(labels, -n, n), ".")),
        )

    url = col("url")
    parsed = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    join_keys = concat(bind_once(split("host", r"\."), build_suffix_keys), "held")
    keyed_urls = parsed.withColumn("held", url_tokens(url)).withColumn(
        "key", explode(join_keys)
    )
    best_matches = (
        rule_index.join(keyed_urls, "left")
        .groupBy(*parsed.columns)
        .agg(
            F.max(when(col("path").startswith(col("site.path")), col("site"))).alias(
                "site"
            ),
            F.max(
                when(_contains_all_tokens(), struct("confidence", "support", "tokens"))
            ).alias("mined"),
        )
    )
    verdict = coalesce(
        "site.verdict", when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
    )
    mined_rule = array_join("mined.tokens", " ").alias("mined_rule")
    return best_matches.select(
        *parsed.columns,
        col("site.name").alias("rule"),
        verdict.alias("verdict"),
        mined_rule,
    )


class _Baskets:
    """Token baskets of labelled URLs, limited to tokens found in at least ``min_support_count`` blocked URLs."""

    def __init__(self, examples: DataFrame, min_support_count: float) -> None:
        self._least = min_support_count
        occurrences = examples.select("url", "blocked", explode("held").alias("key"))
        label_counts = count_if("blocked").alias("support"), count_if(
            ~col("blocked")
        ).alias("clean")
        frequent = (
            occurrences.groupBy("key")
            .agg(*label_counts)
            .filter(col("support") >= min_support_count)
        )
        self._tokens = LookupTable(
            frequent.select("key", (col("support") + col("clean")).alias("urls")), "key"
        )
        by_url = self._tokens.join(occurrences).groupBy("url", "blocked")
        self._each = stored(
            by_url.agg(sort_array(collect_list("key")).alias("held")).drop("url"),
            "baskets",
        )
        self._distinct = stored(
            self._each.groupBy("held").agg(*label_counts), "baskets"
        )

    def frequent_combinations(self, basket_filter: Column) -> DataFrame:
        """Run FP-growth on the blocked URLs matching ``basket_filter``, then score the itemsets against all URLs."""
        baskets = self._each.filter(basket_filter & col("blocked")).select("held")
        # Subtract 0.5 so that rounding cannot drop an itemset exactly at the support threshold.
        min_support = min(1.0, (self._least - 0.5) / max(baskets.count(), 1))
        itemsets = (
            FPGrowth(itemsCol="held", minSupport=min_support).fit(baskets).freqItemsets
        )
        return self._measured(itemsets.select(sort_array("items").alias("tokens")))

    def narrowing_combinations(
        self, basket_filter: Column, min_confidence: float
    ) -> Iterator[DataFrame]:
        """Yield candidate itemsets for minimal rules, level by level, from blocked URLs matching ``basket_filter``.

        Every token in a minimal rule excludes at least one unblocked URL; otherwise removing it would not lower
        the confidence. This also holds for every subset of the rule, so itemsets that fail the check are pruned.
        """
        baskets = self._distinct.filter(basket_filter & (col("support") > 0)).select(
            "held"
        )
        tokens = baskets.select(explode("held").alias("token")).distinct()
        candidates = tokens.select(
            array("token").alias("tokens"), lit(2**63 - 1).alias("clean_before")
        )
        while not candidates.isEmpty():
            level = stored(
                self._measured(candidates)
                .filter("clean < clean_before")
                .drop("clean_before"),
                "level",
            )
            yield level
            frontier = LookupTable(
                level.filter(col("confidence") < min_confidence).select(
                    "key", "tokens", "clean"
                ),
                "key",
            )
            next_token = explode(array_except("held", "tokens")).alias("token")
            extensions = (
                _match_itemsets(frontier, baskets)
                .select("tokens", "clean", next_token)
                .distinct()
            )
            by_superset = extensions.groupBy(
                sort_array(concat("tokens", array("token"))).alias("tokens")
            )
            supersets = by_superset.agg(
                count("*").alias("weak_parts"), F.min("clean").alias("clean_before")
            )
            candidates = stored(
                supersets.filter(col("weak_parts") == size("tokens")).drop(
                    "weak_parts"
                ),
                "candidates",
            )

    def _measured(self, itemsets: DataFrame) -> DataFrame:
        """Return the frequent ``itemsets``, keyed by rarest token, with counts and confidence over all URLs."""
        itemset_tokens = self._tokens.join(
            itemsets.withColumn("key", explode("tokens"))
        )
        rarest_token = F.min(struct("urls", "key"))["key"].alias("key")
        index = LookupTable(
            itemset_tokens.groupBy(*itemsets.columns).agg(rarest_token), "key"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("support", "clean"))
        itemset_counts = (
            _match_itemsets(index, self._distinct)
            .groupBy(*index.table.columns)
            .agg(*sum_exprs)
        )
        confidence = col("support") / (col("support") + col("clean"))
        return itemset_counts.filter(col("support") >= self._least).withColumn(
            "confidence", confidence
        )


def _match_itemsets(index: LookupTable, baskets: DataFrame) -> DataFrame:
    """Join each basket to every indexed itemset it contains."""
    return index.join(baskets.withColumn("key", explode("held"))).filter(
        _contains_all_tokens()
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _contains_all_tokens() -> Column:
    return size(array_except("tokens", "held")) == 0
