"""Helpers for comparing results. Test data builders are in ``tests.builders``."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shoalmark.cli import discover_jobs


def get_reference_sql(job):
    """Return the reference SQL for a job, or None if it has none."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


def run_sql(sql, data_dir):
    """Run a query in DuckDB against the Parquet tables in a directory.

    Tables are materialised first: on a view, DuckDB relies on Parquet statistics, which omit NaN.
    """
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE TABLE {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def _normalise_column(column):
    is_timestamp = pa.types.is_timestamp(column.type)
    return column.cast(pa.timestamp("us")) if is_timestamp else column


def _sorted_rows(table):
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    def to_list(column):
        is_timestamp = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_timestamp else column).to_pylist()

    rows = zip(*map(to_list, table.columns))
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _alike(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert two Spark or Arrow tables have equal columns, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_types, expected_types = (
        [_normalise_column(c).type for c in t] for t in (actual, expected)
    )
    assert actual_types == expected_types
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row and not all(
            map(_alike, actual_row, expected_row)
        ):
            assert dict(zip(actual.column_names, actual_row)) == dict(
                zip(actual.column_names, expected_row)
            )
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(spark, name, data_dir, **options):
    """Assert that a job returns the same result as its reference SQL."""
    job = JOBS[name]
    assert_same_rows(
        job(spark, str(data_dir), **options), run_sql(get_reference_sql(job), data_dir)
    )


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df):
    """Return the physical plan as text; this is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute a DataFrame and return the number of rows read by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def watching_plans(examine):
    """Call ``examine`` with the plan of each DataFrame staged, saved, checkpointed or collected."""

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            examine(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        yield


@contextmanager
def executed_plans():
    """Yield a list that accumulates the plans captured by ``watching_plans``."""
    plans = []
    with watching_plans(plans.append):
        yield plans


@contextmanager
def settings(spark, changes):
    """Override Spark session config for the duration of a block."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
