"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources.schemas import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(records, schema):
    columns = [[row[index] for row in records] for index in range(len(schema))]
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_df(spark, records, schema):
    """Create a DataFrame from tuples via Arrow, which avoids starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(df):
    return Counter(rows(df))


def _run_duckdb(folder, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        connection.execute(f"CREATE TABLE result AS {query}")
        return (
            connection.sql("DESCRIBE result").fetchall(),
            connection.sql("FROM result").fetchall(),
        )


def sql_rows(folder, query):
    return _run_duckdb(folder, query)[1]


def assert_matches_sql(df, folder, query):
    """Assert that column names, types and rows match the DuckDB result. Return the row count."""
    columns, expected_rows = _run_duckdb(folder, query)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in columns
    ]
    assert df.dtypes == expected_dtypes
    actual = row_multiset(df)
    expected = Counter(expected_rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"
    return len(expected_rows)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def files_scanned(df):
    """Return the number of files read by each scan. ``df`` must be collected first."""
    return _collect_scan_metric(df, "numFiles")


def rows_scanned(df):
    """Return the number of rows read by each scan before filtering. ``df`` must be collected first."""
    return _collect_scan_metric(df, "numOutputRows")


def _collect_scan_metric(df, metric):
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.metrics().contains("numFiles"):
            counts.append(node.metrics().apply(metric).value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts
