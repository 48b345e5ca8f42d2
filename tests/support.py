"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
import random
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.sources.tables import TABLE_SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: Iterable[Sequence[object]], schema: str) -> pa.Table:
    """Build an Arrow table from Python rows and a Spark DDL schema. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows. ``schema`` is a DDL string or the name of a known table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def loan(
    customer_id: str | None = "1", **overrides: str | None
) -> dict[str, str | None]:
    """Build a raw JSON loan record from valid defaults and optional field overrides."""
    defaults = {
        "loan_date": "01/02/2020",
        "amount": "500",
        "fee": "25",
        "loan_status": "0",
        "term": "short",
    }
    return {
        "customer_ID": customer_id,
        **defaults,
        "annual_income": "40000",
        **overrides,
    }


def document(*entries: Sequence[dict]) -> str:
    """Build a multi-line JSON document with one entry per list of loans."""
    return json.dumps(
        {"data": [{"customer_ID": "outer", "loans": list(loans)} for loans in entries]},
        indent=1,
    )


def make_skewed_loans(count: int, seed: int = 0) -> list[tuple]:
    """Generate loans with nulls in all non-key columns and a hot customer, date and amount, each in about a third of rows."""
    rng = random.Random(seed)

    def sample_skewed(hot_value: object, other_value: object) -> object:
        return rng.choices([hot_value, other_value, None], weights=[35, 58, 7])[0]

    return [
        (
            loan_id,
            sample_skewed("pool", str(rng.randrange(count // 6))),
            sample_skewed(
                date(2021, 3, 14), date(2019, 12, 1) + timedelta(rng.randrange(900))
            ),
            sample_skewed(
                1000,
                rng.choice(
                    [rng.randrange(-50, 5000), rng.randrange(5000), 3_000_000_001]
                ),
            ),
            sample_skewed(0, rng.randrange(-5, 200)),
            sample_skewed(1, rng.choice([0, 0, 0, 1, 9])),
            sample_skewed("long", rng.choice(["short", "short", "Long", "", "lång"])),
            sample_skewed(50_000, rng.randrange(90_000)),
        )
        for loan_id in rng.sample(range(3 * count), count)
    ]


def read_json_lines(directory: Path) -> list[dict]:
    """Read the records from a directory of JSON Lines part files, in file name order."""
    return [
        json.loads(line)
        for path in sorted(directory.glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"create view {path.stem} as select * from '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        column_types = [
            (column[0], str(column[1]).lower()) for column in connection.description
        ]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(data_type, data_type))
        for name, data_type in column_types
    ]
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a relative or absolute ``tolerance``."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            matches = [
                _is_close(left, right, tolerance)
                for left, right in zip(actual_row, expected_row, strict=True)
            ]
            assert all(
                matches
            ), f"column {matches.index(False)} differs:\n  got    {actual_row}\n  wanted {expected_row}"


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if (
        left is None
        or right is None
        or not (isinstance(left, float) or isinstance(right, float))
    ):
        return left == right
    return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
