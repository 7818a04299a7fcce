"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    length,
    lit,
    mode,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tapledger.llm.decontamination import find_benchmark_matches
from tapledger.llm.frames import stored
from tapledger.llm.hamming_search import find_nearest_codes, sign_code
from tapledger.llm.language import fit_language_model, identify_languages
from tapledger.llm.main_text import extract_main_text, fit_content_model
from tapledger.llm.near_duplicates import near_duplicate_classes
from tapledger.llm.pieces import encode_pieces
from tapledger.llm.secret_scan import BASE_RULES, scan_secrets
from tapledger.llm.tables import (
    TOXICITY_THRESHOLD,
    fit_corpus_toxicity_model,
    load_default_piece_model,
    is_held_out,
    read_corpus_table,
)
from tapledger.llm.toxicity import score_toxicity
from tapledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_block_rules,
    url_host,
)
from tapledger.llm.warc import RESPONSE, read_archive, write_archive
from tapledger.plans.joins import LookupTable
from tapledger.plans.lineage import new_scratch_dir

# Site policy rules as (host, path, verdict).
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Hostname keywords that label pages as unwanted: gambling, adult content, drugs, advertising and spam.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

QUERY_ID_STEP = 50

# DuckDB SQL for each page's verdict under the site policy alone.
SITE_RULE_VERDICTS_SQL = f"""
WITH policy(site, prefix, verdict) AS (VALUES {", ".join(map(str, SITE_RULES))}),
parsed AS (
    SELECT page_id,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path AS path
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages)
)
SELECT page_id, host, path, site || prefix AS rule, verdict
FROM parsed LEFT JOIN policy ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# DuckDB SQL for each page's expected WARC record.
PAYLOAD_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS other
    FROM payloads
)
SELECT * EXCLUDE other, if(other IS NULL, 'response', 'revisit') AS record_type, other AS refers_to FROM linked
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, using a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), load_default_piece_model()
    )
    return encoded.select(
        "doc_id",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base-rule findings, plus the spans of all its findings.

    For base rules, the span covers the full match including the keyword; for other rules, only the secret.
    ``match_sha256`` is an alias of ``base_sha256``, and ``secret_sha256`` is the digest with keywords excluded.
    """

    def is_base_rule(finding: Column) -> Column:
        return finding["rule"] < len(BASE_RULES)

    def format_spans(findings: Column, base_start_field: str = "match_start") -> Column:
        def to_span(f: Column) -> Column:
            return struct(
                when(is_base_rule(f), f[base_start_field]).otherwise(f["start"]),
                f["rule"],
                f["kind"],
                f["end"],
            )

        spans = transform(findings, to_span)
        sorted_spans = sort_array(
            spans.cast("array<struct<start: int, rule: int, kind: string, end: int>>")
        )
        return array_join(
            transform(
                sorted_spans, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_findings = F.filter("secrets", is_base_rule)
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        sha2(format_spans(base_findings), 256).alias("match_sha256"),
        sha2(format_spans(base_findings, "start"), 256).alias("secret_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by sign-bit Hamming distance, of each vector whose id is divisible by 50.

    Null vectors and vectors that do not have the table's most common dimension are excluded.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    n_bits = (
        vectors.agg(mode(array_size("embedding"), deterministic=True)).first()[0] or 1
    )
    codes = vectors.select(
        col("vec_id").alias("id"), sign_code(col("embedding"), n_bits).alias("code")
    )
    codes = stored(codes, "codes")
    return find_nearest_codes(
        codes, codes.filter(col("id") % QUERY_ID_STEP == 0), n_bits
    ).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(pages))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.75."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the site policy, falling back to rules mined from weakly labelled URLs.

    The tables have no URL labels, so a page is labelled as unwanted if its host contains an unwanted keyword.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    is_unwanted = url_host(col("url")).rlike(rf"\b({'|'.join(UNWANTED_HOST_WORDS)})\b")
    mined_rules = mine_block_rules(pages.select("url", is_unwanted.alias("blocked")))
    policy = inline(array(*(struct(*map(lit, rule)) for rule in SITE_RULES)))
    return classify_urls(
        pages,
        spark.range(1).select(policy).toDF("host", "path", "verdict"),
        mined_rules,
    ).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of matching benchmark items, and the highest-coverage item with its tiles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles")).alias(
        "best"
    )
    summary = matches.groupBy("doc_id").agg(count("*").alias("n_items"), best_match)
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.tiles",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting labelled examples. Training excludes held-out labels."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_corpus_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's resolved payload size and digest."""
    archive_dir = new_scratch_dir(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = stored(
        read_archive(spark, archive_dir)
        .withColumns(payload_stats)
        .drop("payload", "url"),
        "records",
    )
    responses = records.filter(col("record_type") == RESPONSE)
    revisits = records.filter(col("record_type") != RESPONSE)
    revisits = revisits.select(
        "page_id", "record_type", col("refers_to").alias("record_id")
    )
    originals = responses.join(revisits.select("record_id").distinct(), "record_id")
    originals = originals.select(
        "record_id", col("page_id").alias("refers_to"), *payload_stats
    ).distinct()
    resolved = LookupTable(originals, "record_id").join(revisits)
    columns = "page_id", *payload_stats, "record_type", "refers_to"
    return (
        responses.withColumn("refers_to", lit(None).cast("long"))
        .select(*columns)
        .union(resolved.select(*columns))
    )
