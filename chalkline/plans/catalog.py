"""Registry of named queries."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans import features, models, profile, tutor, updates
from chalkline.scratch import scratch_scope
from chalkline.sources.results import ResultFolder

NAMED_QUERIES = {
    name: query
    for module in (profile, tutor, updates, features, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


@scratch_scope()
def export_query(
    spark: SparkSession, query: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Run a named query and write its result as Parquet to ``output_dir``, under the query name."""
    return ResultFolder(output_dir).parquet(
        query, NAMED_QUERIES[query](spark, input_dir)
    )
