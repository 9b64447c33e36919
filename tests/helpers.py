"""Helpers for building small test tables and comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.sources.tables import TABLE_SCHEMAS

_DECLARED_COLUMNS = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_table(data_dir, name, rows):
    pq.write_table(
        to_arrow_table(rows, TABLE_SCHEMAS[name]),
        os.path.join(data_dir, f"{name}.parquet"),
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                file_glob = (
                    os.path.join(path, "*.parquet") if os.path.isdir(path) else path
                )
                connection.read_parquet(file_glob).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result, columns=None):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match on the columns of ``expected``, ignoring row order, with a float tolerance of 1e-9."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = to_sorted_tuples(actual, columns)
    expected_rows = to_sorted_tuples(expected, columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def check_declared_columns(query_name, df):
    """Assert that column names, types and order match the query's public schema, then return ``df``."""
    assert (
        f"{query_name}: {', '.join(map(' '.join, df.dtypes))}" in _DECLARED_COLUMNS
    ), df.dtypes
    return df


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def get_physical_plan(df):
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df):
    """Run the query and return the number of rows output by its Parquet scans, after data skipping."""

    def sum_scan_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def count_shuffled_rows(df):
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_rows(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            sum_shuffle_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def auc(labels, scores):
    """Compute ROC AUC from two pandas Series using the rank-sum formula."""
    n_positive = int(labels.sum())
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )
