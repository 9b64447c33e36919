"""Samples and splits are exact in size, uniform, and independent of input partitioning and row order."""

import math

import pytest
from pyspark.sql.functions import col, desc, when

from chalkline.operators import sampling
from chalkline.operators.sampling import group_split, sample_rows, stratified_split
from tests.helpers import assert_same_rows, create_df


def make_labelled_df(spark, n_rows):
    return spark.range(n_rows).withColumn("label", (col("id") % 7 < 2).cast("int"))


def assert_proportion_close(actual, expected, n_rows):
    assert abs(actual - expected) < 5 * math.sqrt(expected * (1 - expected) / n_rows)


def test_samples_have_exact_size_and_are_unbiased(spark):
    samples = sample_rows(
        make_labelled_df(spark, 20_000), "id", [1, 3000, 50_000]
    ).toPandas()
    assert samples.groupby("sample_size")["id"].agg(
        ["size", "nunique"]
    ).values.tolist() == [
        [1, 1],
        [3000, 3000],
        [20_000, 20_000],
    ]
    sample = samples[samples.sample_size == 3000]
    assert_proportion_close((sample["id"] < 10_000).mean(), 0.5, 3000)
    assert_proportion_close(sample.label.mean(), 2 / 7, 3000)


def test_sample_depends_on_seed_but_not_partitioning_or_order(spark):
    df = make_labelled_df(spark, 5000)
    sample = sample_rows(df, "id", [100])
    assert_same_rows(
        sample_rows(df.repartition(7).sortWithinPartitions(desc("id")), "id", [100]),
        sample,
    )
    assert sample_rows(df, "id", [100], seed=1).intersect(sample).count() < 20


def test_multiple_counting_passes_produce_same_sample(spark, monkeypatch):
    df = make_labelled_df(spark, 2000)
    expected = sample_rows(df, "id", [10, 700])
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 2)
    monkeypatch.setattr(sampling, "_FEW_ROWS", 8)
    assert_same_rows(sample_rows(df, "id", [10, 700]), expected)


def test_stratified_split_preserves_class_proportions(spark):
    split_pdf = (
        stratified_split(make_labelled_df(spark, 10_001), "id", "label")
        .toPandas()
        .assign(test=lambda pdf: pdf.split == "test")
    )
    assert split_pdf.test.sum() == 2501
    for _, class_pdf in split_pdf.groupby("label"):
        assert abs(class_pdf.test.sum() - 2501 * len(class_pdf) / 10_001) < 1
    assert_proportion_close(split_pdf[split_pdf["id"] < 5000].test.mean(), 0.25, 5000)


def test_group_split_holds_out_quarter_of_groups_without_overlap(spark):
    df = spark.range(9000).withColumn(
        "student", when(col("id") < 3000, -1).otherwise(col("id") % 1000)
    )
    assignments = (
        group_split(df, "student").select("student", "split").distinct().toPandas()
    )
    assert assignments.student.is_unique and (assignments.split == "test").sum() == 251
    assert_proportion_close(
        (assignments[assignments.student < 500].split == "test").mean(), 0.25, 500
    )
    assert_same_rows(
        group_split(df.repartition(5), "student"), group_split(df, "student")
    )
    assert group_split(df.limit(0), "student").isEmpty()


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0, 0, 0], [0, 1, 1]])
def test_stratified_split_handles_tiny_and_single_class_inputs(spark, labels):
    df = create_df(spark, list(enumerate(labels)), "id bigint, label int")
    splits = [row.split for row in stratified_split(df, "id", "label").collect()]
    assert (len(splits), splits.count("test")) == (
        len(labels),
        math.ceil(len(labels) / 4),
    )
