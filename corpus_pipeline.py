"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the output of the previous one, and all but the last preserve the document columns.
Null text is treated as empty, so the quality filter drops it. Deduplication keeps one row per set of duplicates
and every row with a null id. Extra columns pass through regardless of name, and empty input gives empty output.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from chalkline.llm import decontamination, jaccard_join, packing, pii, quality
from chalkline.llm.tables import read_table
from chalkline.scratch import materialize_and_clean_up
from chalkline.session import build_session
from chalkline.sources.results import ResultFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by an isolation forest with a threshold tuned on the labels."""
    return quality.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return pii.redact_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(input_dir: str, output_dir: str) -> None:
    """Run the pipeline and write ``sequences``, one row per training sequence."""
    ResultFolder(output_dir).parquet(
        "sequences", packing.assemble_sequences(run(build_session(), input_dir))
    )


if __name__ == "__main__":
    main(*sys.argv[1:])
