"""Test quality filtering, decontamination and the corpus pipeline. All texts, items and addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from chalkline.llm import decontamination, quality
from chalkline.llm.isolation_forest import IsolationForest
from chalkline.llm.packing import tokenize_and_chunk
from chalkline.llm.tables import SCHEMAS, read_table
from tests.helpers import create_df, to_sorted_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
)

BENCHMARK_ITEM = (
    "Which planet is known for its bright rings and has dozens of icy moons?"
)
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
]


def test_isolation_forest_scores_outliers_highest():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(1000, 3)), [[8, 0, 0], [0, -6, 6]]]
    )
    scores = IsolationForest.fit(points, 100, 256, seed=1).scores(points)
    assert scores[-2:].min() > np.quantile(scores, 0.97) and np.median(scores) < 0.5
    assert set(IsolationForest.fit(points[:1], 3, 256, seed=1).scores(points)) == {0.5}


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    classified_df = quality.classify_documents(
        read_table(spark, medium_dir, "documents"), labels_df.where("doc_id % 2 = 0")
    )
    held_out_pdf = (
        classified_df.where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    keep_rate_by_label = held_out_pdf.groupby("quality").kept.mean()
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1
    assert classified_df.where("base_failed AND kept").isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0)]])
def test_only_heuristic_rules_apply_without_negative_labels(spark, labels):
    passing_rows = [
        (None, generate_prose(2, 10)),
        (0, generate_prose(0, 50)),
        (0, generate_prose(0, 50)),
        (1, TEXT_CORRUPTIONS[0](generate_prose(1, 50))),
    ]
    failing_rows = [(2, text) for text in (*EDGE_CASE_TEXTS, generate_prose(2, 9))]
    docs = create_df(spark, passing_rows + failing_rows, DOCS_SCHEMA).withColumn(
        "kept", lit("mine")
    )
    filtered_df = quality.keep_good_documents(
        docs, create_df(spark, labels, SCHEMAS["labels"])
    )
    assert to_sorted_tuples(filtered_df) == [(*row, "mine") for row in passing_rows]


def test_duplicate_rows_do_not_affect_forest_or_threshold(spark):
    texts = [
        *(generate_prose(seed, 80) for seed in range(60)),
        *(TEXT_CORRUPTIONS[seed % 3](generate_prose(seed, 80)) for seed in range(12)),
    ]
    labels_df = create_df(
        spark, [(n, int(n <= 60)) for n in range(len(texts))], SCHEMAS["labels"]
    )
    baseline_model, model_with_duplicates = (
        quality.QualityModel.fit(
            quality.add_rule_statistics(
                create_df(spark, [*enumerate(texts), *duplicates], DOCS_SCHEMA)
            ),
            labels_df,
        )
        for duplicates in ([], [(60, texts[60])] * 2000)
    )
    assert baseline_model.threshold == model_with_duplicates.threshold < 1
    assert np.array_equal(baseline_model.forest.cuts, model_with_duplicates.forest.cuts)


@pytest.fixture
def benchmark(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, f"Say: {BENCHMARK_ITEM}"),
        (3, "Größe"),
        (None, "no id"),
        (4, None),
        (5, "..."),
    ]
    return create_df(spark, rows, SCHEMAS["benchmark"])


def test_sharded_index_finds_same_spans_and_items(spark, benchmark):
    nine_word_prefix = " ".join(BENCHMARK_ITEM.split()[:9])
    texts = [
        f"é😀 {BENCHMARK_ITEM.upper().replace(' ', ', ')} End",
        nine_word_prefix,
        "no-ID größe GRÖSSE größe",
        None,
    ]
    for max_bytes in (decontamination.MAX_INDEX_BYTES, 400):
        matches_df = decontamination.find_contamination(
            create_documents_df(spark, texts), benchmark, max_index_bytes=max_bytes
        )
        assert [
            tuple(row)
            for row in matches_df.orderBy("doc_id")
            .select("hit_words", "item_ids", "spans")
            .collect()
        ] == [
            ([*range(1, 15)], [1, 2], [(3, len(texts[0]) - 5)]),
            ([], [], []),
            ([0, 1, 2, 4], [3], [(0, 11), (19, 24)]),
            ([], [], []),
        ]


def test_masks_contaminated_spans_or_drops_documents(spark, benchmark):
    texts = [
        f"{generate_prose(1, 30_000)} {BENCHMARK_ITEM} Then größe.",
        *EDGE_CASE_TEXTS,
    ]
    docs = create_documents_df(spark, texts).withColumn("spans", lit("mine"))
    masked_df = decontamination.mask_contaminated_spans(docs, benchmark)
    assert collect_sorted_by_id(masked_df, "text") == [
        f"{generate_prose(1, 30_000)} [removed]? Then [removed].",
        *EDGE_CASE_TEXTS,
    ]
    assert masked_df.columns == docs.columns
    assert (
        to_sorted_tuples(decontamination.drop_contaminated(docs, benchmark))
        == to_sorted_tuples(docs)[1:]
    )
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(
        texts
    )


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_prose(seed, 40 + 5 * seed) for seed in range(60)] + [
        generate_prose(60, 3000)
    ]
    corrupted_texts = [
        TEXT_CORRUPTIONS[seed % 3](generate_prose(100 + seed, 80)) for seed in range(12)
    ]
    texts_to_drop = [
        clean_texts[0],
        f"{clean_texts[50]} more",
        f"{generate_prose(200, 90)} {BENCHMARK_ITEM}",
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *clean_texts,
        f"{generate_prose(201, 90)} kim@mail.example.org",
        *corrupted_texts,
        *texts_to_drop,
    ]
    labels = [(n, int(n < 62)) for n in range(62 + len(corrupted_texts)) if n % 4]
    write_tables(
        spark,
        tmp_path,
        documents=list(enumerate(texts)),
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    expected_df = tokenize_and_chunk(
        create_documents_df(spark, [*clean_texts, f"{generate_prose(201, 90)} [EMAIL]"])
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), expected_df.columns
    ) == to_sorted_tuples(expected_df)


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    docs = read_table(spark, str(tmp_path), "documents").withColumns(
        dict.fromkeys(["spans", "n_words"], lit(1))
    )
    *filtered_dfs, packed_df = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
        and packed_df.isEmpty()
    )
