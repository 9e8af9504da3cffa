"""Helpers for building small test DataFrames and comparing results."""

import math
import random
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.sources.tables import SCHEMAS

INF, NAN = math.inf, math.nan
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_df(spark, table, rows):
    """Build a DataFrame with the schema of ``table`` from dicts. Omitted columns are null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    assert all(set(row) <= set(schema.names) for row in rows)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_dicts(df):
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def sort_rows(rows):
    """Sort rows by their non-float values first, so floating-point error does not reorder them."""
    return sorted(
        rows,
        key=lambda row: (
            [_sort_key(v) for v in row if not isinstance(v, float)],
            repr(row),
        ),
    )


def evaluate(spark, expression, schema, inputs):
    """Evaluate ``expression(*columns)`` on each input tuple, preserving input order."""
    df = spark.createDataFrame(inputs, schema).coalesce(1)
    return [
        row["out"]
        for row in collect_dicts(
            df.select(expression(*(df[c] for c in df.columns)).alias("out"))
        )
    ]


def evaluate_on_texts(spark, expression, texts):
    """Evaluate ``expression(column)`` on each text."""
    return evaluate(spark, expression, "text string", [(text,) for text in texts])


def random_texts(fragments, n, max_fragments, seed=0):
    """Generate ``n`` reproducible random strings, each made of up to ``max_fragments`` fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n)
    ]


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got!r} is not {wanted!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's result on the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(
        collect_tuples(df), [tuple(row.values()) for row in expected.to_pylist()]
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_key(value):
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC)
    return (value is not None, value if isinstance(value, int) else 0, str(value))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
