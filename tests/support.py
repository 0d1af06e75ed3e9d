"""Helpers for building small test exports and comparing Spark results with reference SQL."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.types import DecimalType, IntegerType, StringType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from pledgemart import crosscheck
from pledgemart.sources.schemas import TABLES_BY_NAME
from pledgemart.sources.stored import StoredTable

Record = Mapping[str, object]

_LINES_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
)
_DEFAULTS_BY_TYPE = {
    StringType: "x",
    TimestampType: "2020-01-01",
    DecimalType: 10,
    IntegerType: 1,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_records(table: str) -> list[Record]:
    """Parse a pipe-delimited text table with a header row. Empty cells become null."""
    lines = table.strip().splitlines()
    header, *rows = (
        [cell.strip() or None for cell in line.split("|")] for line in lines
    )
    return [dict(zip(header, row, strict=True)) for row in rows]


def add_file(
    data_dir: Path, name: str, records: Iterable[Record], part: int | None = None
) -> None:
    """Append a Parquet file to an export table, or overwrite the file numbered `part`.

    Any value may be passed as a string. Missing required columns are filled with defaults.
    """
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part = len(list(table_dir.iterdir())) if part is None else part
    if name == "csv_lines":
        arrow_table = pa.Table.from_pylist(list(records), _LINES_SCHEMA)
    else:
        rows = [
            _fill_defaults(name, record, f"{part}_{index}")
            for index, record in enumerate(records)
        ]
        arrow_table = pa.Table.from_pylist(
            rows, to_arrow_schema(TABLES_BY_NAME[name].schema)
        )
    pq.write_table(arrow_table, table_dir / f"part-{part:03d}.parquet")


def write_export(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write an export with the given records and return its path. Unspecified tables are empty."""
    for name in (*TABLES_BY_NAME, "csv_lines"):
        add_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each export table registered as a view."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def values(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_sql(
    result: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that the columns and rows match the named reference query, ignoring `updated_at`."""
    result = result.drop("updated_at")
    expected = connect_duckdb(data_dir).sql(crosscheck.get_reference_sql(name))
    assert result.columns == expected.columns, f"{result.columns} != {expected.columns}"
    assert_same_rows(values(result), expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def stop_before_publishing(table: str, step: str = "publish") -> Iterator[None]:
    """Inject a failure when the job inside the block reaches the given write `step` for `table`."""
    original_method = getattr(StoredTable, step)
    failed_paths = []

    def inject_failure(self: StoredTable, *args: object) -> None:
        if self.path.endswith(table):
            failed_paths.append(self.path)
            raise RuntimeError("The job was stopped")
        original_method(self, *args)

    with patch.object(StoredTable, step, inject_failure):
        with pytest.raises((RuntimeError, StreamingQueryException)):
            yield
    assert failed_paths, f"The job failed before it reached {table}"


def _fill_defaults(name: str, record: Record, id_suffix: str) -> dict[str, object]:
    table = TABLES_BY_NAME[name]
    unknown_columns = set(record) - set(table.schema.names)
    assert not unknown_columns, f"{name} has no column {unknown_columns}"
    row = {
        field.name: _DEFAULTS_BY_TYPE.get(type(field.type))
        for field in table.fields
        if field.required
    }
    row |= {table.key: f"id_{id_suffix}", **record}
    for field in table.schema:
        value = row.get(field.name)
        if isinstance(field.dataType, TimestampType) and isinstance(value, str):
            row[field.name] = at(value)
        elif isinstance(field.dataType, DecimalType) and value is not None:
            row[field.name] = Decimal(value)
        elif isinstance(value, str) and not isinstance(field.dataType, StringType):
            row[field.name] = json.loads(value)
    return row


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def normalize_timestamp(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted((tuple(map(normalize_timestamp, row)) for row in rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
