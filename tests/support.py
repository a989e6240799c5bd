"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
import re
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.plans.catalog import get_all_queries
from staylens.sources.schemas import ENVELOPE_SCHEMA, SAMPLE_SCHEMA, TABLE_SCHEMAS

MIDNIGHT = datetime(2024, 6, 15, tzinfo=UTC)
UUID = re.compile(
    "[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def _find_reference_sql(name, query):
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in get_all_queries().items()
    if (statement := _find_reference_sql(name, query))
}


def parametrize_query(query, *datasets):
    """Parametrize a test over the named dataset fixtures, exposing the query result as the ``outcome`` fixture."""
    return pytest.mark.parametrize(
        "outcome",
        [(query, dataset) for dataset in datasets],
        ids=datasets,
        indirect=True,
    )


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder, **tables):
    """Write the given rows as Parquet tables in ``folder`` and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_envelope(offset, payload, seconds=0, partition=0):
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return (offset, partition, "topic", None, value, at(seconds), 0)


def make_envelope_df(spark, payloads):
    return make_df(
        spark,
        [make_envelope(offset, payload) for offset, payload in enumerate(payloads)],
        ENVELOPE_SCHEMA,
    )


def rated(offset, seconds, review="fine", rating=4.0, latency_ms=100, partition=0):
    sensor_time = at(seconds) - timedelta(milliseconds=latency_ms)
    payload = {
        "review": review,
        "rating": rating,
        "sensor_time": sensor_time.isoformat(),
    }
    return make_envelope(offset, payload, seconds, partition)


def sample(seconds, value, metric="load", instance="a", labels=None):
    return (
        metric,
        "node",
        instance,
        labels,
        at(seconds),
        None if value is None else float(value),
    )


def samples(spark, rows):
    return make_df(spark, rows, SAMPLE_SCHEMA)


def run_sql(data_dir, statement):
    """Run a DuckDB query against a dataset directory and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def read_table_rows(data_dir, name):
    """Read a dataset table as a list of dictionaries."""
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def records(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries, with timestamps in UTC."""
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(result)), key=_nulls_first_key
    )


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    columns_floats_last = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual.select(columns_floats_last)),
        to_sorted_tuples(expected.select(columns_floats_last)),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns_floats_last}: {actual_row} != {expected_row}"


def _to_arrow(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            [
                (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
                for f in table.schema
            ]
        )
    )


def _get_column_types(table):
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
