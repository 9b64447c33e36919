"""Skew-safe joins and windows match their native Spark equivalents and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnull,
    lag,
    lit,
    nullif,
    octet_length,
    pmod,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from chalkline.operators.bloom import BloomFilter
from chalkline.operators.lookup import lookup
from chalkline.operators.ordered import Sample, build_ordered_groups
from chalkline.session import BROADCAST_BYTES_KEY, SLICE_ROWS_KEY, changed_settings
from tests.helpers import assert_same_rows, get_physical_plan

NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, n_rows):
    """Build a DataFrame with a hot key in 50% of rows, null keys in 10%, tied times, and some null times and values."""
    row_id = col("id")
    return spark.range(n_rows, numPartitions=3).select(
        "id",
        when(row_id % 2 == 0, "heavy")
        .when(row_id % 10 != 1, concat(lit("key "), row_id % 97))
        .alias("key"),
        when(row_id % 11 != 0, pmod(xxhash64(row_id), lit(7))).alias("time"),
        when(row_id % 5 != 0, pmod(xxhash64(-row_id), lit(100))).alias("value"),
    )


def largest_partition_fraction(df):
    sizes = (
        df.withColumn("partition", spark_partition_id())
        .toPandas()["partition"]
        .value_counts()
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize(
    "keys, n_rows, slice_rows",
    [(["key"], 3000, 20), ([], 3000, 20), (["key"], 60, 1), ([], 9, 25), ([], 0, 25)],
)
def test_sliced_windows_match_native_windows(spark, keys, n_rows, slice_rows):
    df = make_skewed_df(spark, n_rows)
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "number": F.row_number().over(window),
            "total": coalesce(F.sum(value).over(preceding_window), lit(0)),
            "most": F.max(value).over(preceding_window),
            **{f"back_{n}": lag(value, n).over(window) for n in (1, 2, 3)},
        }
    )
    with changed_settings(
        spark, {SLICE_ROWS_KEY: str(slice_rows), "spark.sql.shuffle.partitions": "16"}
    ):
        groups = (
            build_ordered_groups(df, keys, ["time", "id"])
            .numbered("number")
            .totals_before(total=value)
        )
        actual = (
            groups.maxima_before(most=value)
            .previous(value, ["back_1", "back_2", "back_3"])
            .rows()
        )
        assert sorted(actual.columns) == sorted(expected.columns)
        assert_same_rows(actual, expected)


@pytest.mark.usefixtures("as_if_huge")
def test_ordered_groups_distribute_hot_key_across_partitions(spark):
    with changed_settings(spark, NO_COALESCE_CONF):
        numbered_df = (
            build_ordered_groups(make_skewed_df(spark, 20_000), ["key"], ["time", "id"])
            .numbered("number")
            .rows()
        )
        assert largest_partition_fraction(numbered_df) < 0.2


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, how):
    fact_df = make_skewed_df(spark, 2000)
    lookup_df = (
        fact_df.where(col("id") < 40).groupBy("key").agg(F.max("id").alias("found"))
    )
    assert_same_rows(
        lookup(fact_df, lookup_df, "key", how, spread_by="id"),
        fact_df.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_distributes_hot_key_across_partitions(spark):
    fact_df = make_skewed_df(spark, 50_000)
    with changed_settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_fraction(
                lookup(fact_df, fact_df.groupBy("key").count(), "key", spread_by="id")
            )
            < 0.2
        )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_lookup_as_set_deduplicates_fact_rows(spark):
    fact_df = make_skewed_df(spark, 2000).select("key", "time")
    lookup_df = spark.sql("SELECT 'heavy' AS key")
    assert_same_rows(
        lookup(fact_df, lookup_df, "key", spread_by="time", as_set=True),
        fact_df.distinct(),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_distributes_null_keys_across_partitions(spark):
    fact_df = make_skewed_df(spark, 50_000).withColumn(
        "key", nullif("key", lit("heavy"))
    )
    with changed_settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_fraction(
                lookup(fact_df, fact_df.groupBy("key").count(), "key", spread_by="id")
            )
            < 0.2
        )


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_with_frequency_column_salts_hot_key_without_scanning_facts(spark):
    fact_df = make_skewed_df(spark, 50_000)
    lookup_df = fact_df.groupBy("key").count()
    fail_on_scan_df = fact_df.where(isnull(assert_true(col("id") < 0)))
    with changed_settings(spark, NO_COALESCE_CONF):
        assert "_salt" in get_physical_plan(
            lookup(fail_on_scan_df, lookup_df, "key", spread_by="id", frequency="count")
        )
        actual = lookup(fact_df, lookup_df, "key", spread_by="id", frequency="count")
        assert largest_partition_fraction(actual) < 0.2
        assert_same_rows(actual, fact_df.join(lookup_df, "key", "left"))


@pytest.mark.usefixtures("as_if_huge")
def test_partitioning_sample_is_reusable_across_orderings(spark):
    df = make_skewed_df(spark, 5000)
    with changed_settings(spark, NO_COALESCE_CONF):
        sample = Sample.of(df).stored()
        for key, order_cols in [("key", ["time", "id"]), ("time", ["value", "id"])]:
            actual = (
                build_ordered_groups(df, [key], order_cols, sample=sample)
                .numbered("number")
                .rows()
            )
            row_number = F.row_number().over(
                Window.partitionBy(key).orderBy(*order_cols)
            )
            assert_same_rows(actual, df.withColumn("number", row_number))
            assert largest_partition_fraction(actual) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_lookup_matches_native_join_with_mixed_key_types(spark, how):
    fact_df = make_skewed_df(spark, 6000).withColumn("id", col("id").cast("int"))
    lookup_df = (
        make_skewed_df(spark, 9000)
        .where(col("id") % 7 == 0)
        .select("id", "key", col("value").alias("found"))
    )
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_KEY: "8k"}
    ):
        actual = lookup(
            fact_df, lookup_df, ["id", "key"], how, spread_by="id", few_match=True
        )
        expected = fact_df.join(lookup_df, ["id", "key"], how)
        assert (
            "_bitmap" in get_physical_plan(actual) and actual.dtypes == expected.dtypes
        )
        assert_same_rows(actual, expected)


def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(spark):
    members_df = spark.range(0, 200_000, 10)
    key = col("id")
    for max_bytes, max_false_positive_rate in [(1 << 20, 0.01), (3 << 12, 0.12)]:
        bloom = BloomFilter.of(members_df, key, max_bytes)
        candidate_df, rejected_df = bloom.split(spark.range(200_000), key)
        assert bloom.blocks.agg(F.sum(octet_length("_bitmap"))).first()[0] <= max_bytes
        assert rejected_df.where(key % 10 == 0).isEmpty()
        assert (
            candidate_df.count()
            == 200_000 - rejected_df.count()
            <= 20_000 + max_false_positive_rate * 180_000
        )
    assert BloomFilter.of(members_df, key, 4096) is None


def test_lookup_broadcast_threshold_accounts_for_string_size(spark):
    fact_df = spark.range(100).withColumn("key", col("id") % 10)

    def get_plan_for_string_length(length):
        lookup_df = spark.range(10).select(
            col("id").alias("key"), repeat(lit("x"), length).alias("text")
        )
        return get_physical_plan(lookup(fact_df, lookup_df, "key", spread_by="id"))

    with changed_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_KEY: "10k"},
    ):
        assert "_salt" not in get_plan_for_string_length(10)
        assert "_salt" in get_plan_for_string_length(5000)


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full", spread_by="id")
