"""Tests that packing shards stay balanced when document IDs are duplicated or null."""

import pytest
from pyspark.sql.functions import lit

from chalkline.llm import packing


def assert_balanced_and_contiguous(packed_df, n_chunks, n_shards):
    plan = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = plan.groupby("sequence_id").length.cumsum()
    assert len(plan) == n_chunks
    assert (
        end_offsets == plan.offset + plan.length
    ).all() and end_offsets.max() <= packing.SEQUENCE_TOKENS
    assert (
        plan.sequence_id % n_shards
    ).value_counts().max() < 1.2 * n_chunks / n_shards


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_chunks_are_balanced_across_shards(spark, doc_id):
    columns = {
        "doc_id": lit(doc_id).cast("bigint"),
        "piece": lit(0),
        "length": lit(300),
    }
    chunks_df = spark.range(10_000).withColumns(columns).drop("id")
    assert_balanced_and_contiguous(
        packing.pack(chunks_df, pieces_per_shard=1000), 10_000, 10
    )


def test_duplicate_documents_are_balanced_across_shards(spark):
    n_docs = 3 * packing.PIECES_PER_SHARD
    docs_df = spark.range(n_docs).select(
        lit(7).alias("doc_id"), lit("the same few words").alias("text")
    )
    assert_balanced_and_contiguous(packing.pack_documents(docs_df), n_docs, 3)
