"""Tests that named corpus queries match their reference SQL and schemas, including on edge-case and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from chalkline.llm import queries, statements
from chalkline.llm.tables import SCHEMAS
from tests.helpers import to_arrow_table, assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS

EXPECTED_SCHEMAS = {
    queries.near_duplicate_classes: "doc_id bigint, class_id bigint, n_links bigint",
    queries.language_model_scores: (
        "doc_id bigint, n_words bigint, n_backed_off bigint, n_unknown bigint, log10_score double, perplexity double"
    ),
    queries.token_counts: (
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, chars_within_limit bigint"
    ),
    queries.packing_plan: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string, blocked_alias string",
    queries.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, anomaly_score double"
    ),
}


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small tables with synthetic edge-case rows appended."""
    urls = [
        None,
        "",
        "example.org/es/",
        "HTTP://A.Example.ORG/es/x?y#z",
        "x://org",
        "x://notorg/",
        "x://com/de/",
    ]
    edge_case_rows = {
        "documents": [(-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        "benchmark": [
            (100, "TWO, three!"),
            (100, "two three"),
            (9, "three"),
            (None, "la la"),
            (7, None),
            (8, "?"),
        ],
        "pages": [(-1 - n, url) for n, url in enumerate(urls)],
    }
    output_dir = tmp_path_factory.mktemp("odd")
    for name, schema in SCHEMAS.items():
        edge_case_table = to_arrow_table(
            edge_case_rows.get(name, []), StructType.fromDDL(schema)
        )
        base_table = pq.read_table(f"{small_dir}/{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_classes, statements.LINK_COUNTS_SQL),
        (queries.language_model_scores, statements.BACKOFF_SCORES_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.quality_verdicts, statements.RULE_STATISTICS_SQL),
        (queries.url_verdicts, statements.WINNING_RULES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, odd_dir, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{odd_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, odd_dir), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table([], StructType.fromDDL(schema)), tmp_path / f"{name}.parquet"
        )
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query", [queries.token_counts, queries.personal_data, queries.benchmark_overlap]
)
def test_scan_queries_avoid_shuffles_and_prune_columns(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
    assert ("Python" in plan) == (query is not queries.personal_data)
