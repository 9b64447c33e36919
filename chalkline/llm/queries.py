"""Named queries that take ``(spark, data_dir)`` and run a single operator over a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from chalkline.llm import (
    backoff,
    decontamination,
    jaccard_join,
    packing,
    pii,
    quality,
    style_tree,
    tokens,
    urls,
)
from chalkline.llm.tables import read_table
from chalkline.llm.tasks import to_valid_utf8
from chalkline.sources.results import create_small_table

TOKEN_LIMIT = 1024
CORE_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    {"verdict": urls.ALLOW, "host": "org", "path": "/"},
    {"verdict": urls.BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": urls.BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": urls.ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": urls.BLOCK, "host": "com", "path": "/de/"},
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents."""
    return backoff.compute_backoff_scores(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 1,024 tokens, and how many characters fit."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "n_bytes", octet_length(to_valid_utf8("text")).cast("bigint")
    )
    prefix_tokens = col("prefix_tokens")
    return tokens.with_prefix_tokens(docs).select(
        "doc_id",
        "n_bytes",
        tokens.token_count(prefix_tokens).alias("n_tokens"),
        (tokens.token_count(prefix_tokens) > TOKEN_LIMIT).alias("over_limit"),
        tokens.max_prefix_length(prefix_tokens, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching URL rule, falling back to its aliases."""
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"),
        create_small_table(spark, URL_RULES, urls.RULE_SCHEMA),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    classified = quality.classify_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    statistic_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select(
        "doc_id", *statistic_cols, "base_failed", "kept", "anomaly_score"
    )
