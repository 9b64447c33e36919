"""Tests that the Chosen Path similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from chalkline.llm import jaccard_join
from chalkline.llm.chosen_path import N_DRAWS, ChosenPathConfig
from chalkline.llm.components import connected_components
from chalkline.llm.tasks import map_groups
from chalkline.session import BROADCAST_BYTES_KEY, changed_settings
from tests.helpers import create_df, get_physical_plan, to_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
)


def brute_force_similar_pairs(texts, n=5, threshold=0.8):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        for words in tokenized_texts
    ]
    pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    return [pair for pair in pairs if pair[2] >= threshold]


def connected_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def expected_classes(texts):
    edges = brute_force_similar_pairs(texts)
    class_ids = connected_component_ids(range(len(texts)), edges)
    degrees = Counter(node for edge in edges for node in edge[:2])
    return [(i, class_ids[i], degrees[i]) for i in range(len(texts))]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    words = [f"w{index}" for index in range(400)]
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    at_threshold = [" ".join(words[310 : 314 + n_grams]) for n_grams in (39, 40, 50)]
    dense_cluster = [
        apply_random_edits(generate_prose(1, 150), seed, seed % 5)
        for seed in range(150)
    ]
    shared_passage = [
        f"{generate_prose(2, 60)} {generate_prose(seed, 60)}"
        for seed in range(100, 220)
    ]
    long_texts = [
        generate_prose(3, 30_000),
        apply_random_edits(generate_prose(3, 30_000), 1, 20).upper(),
    ]
    return [
        *chain,
        *at_threshold,
        *dense_cluster,
        *shared_passage,
        *long_texts,
        *EDGE_CASE_TEXTS,
        "ONE",
    ]


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    assert to_sorted_tuples(
        jaccard_join.cluster_near_duplicates(create_documents_df(spark, texts))
    ) == expected_classes(texts)


def test_cliques_in_dense_cluster_preserve_class_ids_and_link_counts(spark, texts):
    dense_texts = [
        *texts,
        *(
            apply_random_edits(generate_prose(1, 150), seed, 1)
            for seed in range(1000, 1150)
        ),
    ]
    clusters_df = jaccard_join.cluster_near_duplicates(
        create_documents_df(spark, dense_texts),
        search=ChosenPathConfig(bucket_size=100),
    )
    assert to_sorted_tuples(clusters_df) == expected_classes(dense_texts)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(generate_prose(1, 60)), "id")
    )
    clusters_df = jaccard_join.cluster_near_duplicates(docs_df.toDF("doc_id", "text"))
    assert to_sorted_tuples(clusters_df.groupBy("class_id", "n_links").count()) == [
        (0, 19_999, 20_000)
    ]


def test_similar_pairs_with_split_and_tiled_buckets(spark, texts):
    distinct_texts = [
        *dict.fromkeys(text.lower() for text in texts if text and text.strip())
    ]
    pairs_df = jaccard_join.find_similar_pairs(
        create_documents_df(spark, distinct_texts),
        search=ChosenPathConfig(bucket_size=24),
    )
    assert to_sorted_tuples(pairs_df) == brute_force_similar_pairs(distinct_texts)


@pytest.mark.usefixtures("as_if_huge")
def test_similar_pairs_with_custom_ngram_size_threshold_and_salted_joins(spark, texts):
    pairs_df = jaccard_join.find_similar_pairs(
        create_documents_df(spark, texts[:28]),
        n=2,
        search=ChosenPathConfig(threshold=0.45),
    )
    assert to_sorted_tuples(pairs_df) == brute_force_similar_pairs(
        texts[:28], n=2, threshold=0.45
    )


def test_long_texts_are_verified_in_multiple_groups(spark):
    body = " ".join(map(str, range(280_000)))
    pairs_df = jaccard_join.find_similar_pairs(
        create_documents_df(spark, [f"{body} end{n}" for n in range(4)])
    )
    assert to_sorted_tuples(pairs_df, ["left_id", "right_id"]) == list(
        combinations(range(4), 2)
    )


def test_bucketing_meets_target_recall_at_threshold(spark):
    def simulate_minhash(index):
        is_shared = pmod(xxhash64("pair", index), lit(5)) > 0
        return F.hash("pair", index, when(is_shared, -1).otherwise(col("set_id")))

    pairs_df = (
        spark.range(4000).toDF("set_id").withColumn("pair", shiftright("set_id", 1))
    )
    signatures_df = pairs_df.withColumn(
        "draws", transform(sequence(lit(1), lit(N_DRAWS)), simulate_minhash)
    )
    bucket_counts_df = (
        ChosenPathConfig(recall=0.95)
        .buckets(signatures_df)
        .groupBy("bucket", shiftright("set_id", 1).alias("pair"))
        .count()
    )
    assert (
        bucket_counts_df.where("count = 2").select("pair").distinct().count()
        >= 0.95 * 2000
    )
    assert (
        ChosenPathConfig(recall=0.95).runs_needed(3)
        < ChosenPathConfig().runs_needed(3)
        < ChosenPathConfig().runs_needed(9)
    )


def test_keeps_one_row_per_cluster_with_duplicates_nulls_and_column_name_collisions(
    spark,
):
    a, b, c = (generate_prose(seed, 200) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (7, apply_random_edits(a, 1, 1)),
        (8, b),
        (8, b),
        (9, c),
        (None, c),
        (1, None),
        (2, ""),
    ]
    docs_df = create_df(spark, rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(["class_id", "set_id", "a.b"], lit("mine"))
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert to_sorted_tuples(deduplicated_df) == [
        (*row, "mine", "mine", "mine")
        for row in [(None, c), (1, None), (5, a), (8, b), (9, c)]
    ]


def test_duplicate_rows_do_not_skew_group_sizes(spark, monkeypatch):
    group_sizes = []

    def map_groups_spy(df, keys, *args):
        group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return map_groups(df, keys, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    text = generate_prose(0, 200)
    docs_df = create_df(
        spark,
        [
            *[(1, text)] * 3000,
            (2, apply_random_edits(text, 1, 1)),
            (3, generate_prose(1, 200)),
        ],
        DOCS_SCHEMA,
    )
    counts_df = (
        jaccard_join.cluster_near_duplicates(docs_df)
        .groupBy("doc_id", "class_id", "n_links")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        (1, 1, 3000, 3000),
        (2, 1, 3000, 1),
        (3, 3, 0, 1),
    ]
    assert max(group_sizes) == 2


def test_bloom_filter_prunes_shuffle_above_broadcast_limit(spark):
    originals = [generate_prose(seed, 80) for seed in range(900)]
    docs_df = create_documents_df(
        spark, [*originals, *(f"{text} more" for text in originals[:300])]
    )
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_KEY: "4k"}
    ):
        deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
        assert "_bitmap" in get_physical_plan(deduplicated_df)
        assert to_sorted_tuples(deduplicated_df) == list(enumerate(originals))


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, leaf) for leaf in range(100, 400)]
        + [(700, 600), (600, 700)]
    )
    components_df = connected_components(
        create_df(spark, [*edges, (900, 900), (901, None)], "a bigint, b bigint")
    )
    assert dict(to_sorted_tuples(components_df)) == connected_component_ids(
        {node for edge in edges for node in edge}, edges
    )
