"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Requires at least one condition."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Requires at least one condition."""
    return reduce(operator.and_, conditions)


def first_match(cases: Mapping[Any, Column], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression that returns the first key whose condition is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_lookup(key: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up a key in a small mapping, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, as_column(key))


def explode_rows(*rows: Mapping[str, Any]) -> Column:
    """Build a generator that explodes each input row into the given rows of columns or literals."""
    field_names = {name: F.lit(name) for name in rows[0]}
    structs = [
        F.named_struct(
            *(
                arg
                for name in field_names
                for arg in (field_names[name], F.lit(row[name]))
            )
        )
        for row in rows
    ]
    return F.inline(F.array(*structs))


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over rows matching the condition, returning 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(condition, as_column(value))))


def fingerprint(columns: Iterable[str]) -> Column:
    """Build an order-independent aggregate checksum for comparing datasets."""
    row_hash = F.xxhash64(*(arg for name in columns for arg in (name, F.isnull(name))))
    # Duplicate rows cancel out under XOR, so also sum the hashes, right-shifted to avoid overflow.
    return F.concat_ws(
        ":", F.count("*"), F.bit_xor(row_hash), F.sum(F.shiftright(row_hash, 42))
    )
