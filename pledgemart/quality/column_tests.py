"""Declarative column-level data quality tests.

Only the values a test needs are extracted from each row, then counted per test and value. The
high-cardinality `unique` tests share one aggregation with bounded task sizes. All other tests
share one scan of each table and one shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.business import PLAN_FEE_RATES
from pledgemart.functions.columns import any_of, explode_rows
from pledgemart.models.activity import MeasureGroup
from pledgemart.models.mart import MART_NAME, load_mart, get_mart_table
from pledgemart.models.staging import STAGING_VIEWS, load_staged_tables
from pledgemart.operators.counting import count_by_key
from pledgemart.operators.joins import union_all
from pledgemart.sources.local import create_local_df
from pledgemart.sources.raw import LazyTables, Tables
from pledgemart.sources.schemas import CREATORS, PATRONS, RAW_TABLES, RawTable
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import AUDIT, Output, Warehouse

UNIQUE, NOT_NULL = "unique", "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
MART_MODEL = "mart"

# Maps build model names to the model names used in test declarations.
_BUILD_NAMES = {
    MART_NAME: MART_MODEL,
    **{view.name: view.source.name for view in STAGING_VIEWS},
}


@dataclass(frozen=True)
class ColumnTest:
    """A data quality test on one column. Nulls fail only the `not_null` test."""

    model: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()
    parent: RawTable | None = None

    def is_suspect(self) -> Column:
        """Return a predicate for candidate violations; key tests also depend on other rows."""
        value = F.col(self.column)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == ACCEPTED_VALUES:
            return ~value.isin(*self.accepted)
        return value.isNotNull()


_KEYS = [
    *((table.name, table.key) for table in RAW_TABLES),
    (MART_MODEL, "creator_month_key"),
]
_REQUIRED_COLUMNS = [
    ("tiers", "creator_id"),
    ("tiers", "price_usd"),
    ("pledges", "patron_id"),
    ("pledges", "creator_id"),
    ("payment_transactions", "pledge_id"),
    ("posts", "creator_id"),
    (MART_MODEL, "creator_id"),
    (MART_MODEL, "month_start_date"),
]
_PARENT_TABLES = {
    ("tiers", "creator_id"): CREATORS,
    ("pledges", "patron_id"): PATRONS,
    ("pledges", "creator_id"): CREATORS,
    ("posts", "creator_id"): CREATORS,
}
# Accepted values for each categorical column.
_ACCEPTED_VALUES = {
    ("creators", "plan_type"): tuple(PLAN_FEE_RATES),
    ("creators", "status"): ("active", "paused", "suspended", "deleted"),
    ("patrons", "patron_value_tier"): ("whale", "high_value", "regular", "casual"),
    ("pledges", "pledge_status"): ("active", "paused", "churned", "declined"),
    ("payment_transactions", "transaction_status"): (
        "pending",
        "succeeded",
        "failed",
        "refunded",
    ),
    ("payment_transactions", "transaction_type"): (
        "pledge_payment",
        "refund",
        "chargeback",
    ),
    ("engagement_events", "event_type"): ("view", "like", "unlike", "comment", "share"),
    (MART_MODEL, "plan_type"): tuple(PLAN_FEE_RATES),
}

DECLARED_TESTS = (
    *(ColumnTest(*target, UNIQUE) for target in _KEYS),
    *(ColumnTest(*target, NOT_NULL) for target in _KEYS + _REQUIRED_COLUMNS),
    *(
        ColumnTest(*target, RELATIONSHIPS, parent=parent)
        for target, parent in _PARENT_TABLES.items()
    ),
    *(
        ColumnTest(*target, ACCEPTED_VALUES, values)
        for target, values in _ACCEPTED_VALUES.items()
    ),
)


def get_declared_tests(model: str | None) -> list[ColumnTest]:
    """Return a model's tests by build name or raw table name, or all tests if `model` is None."""
    model = _BUILD_NAMES.get(model, model)
    tests = [test for test in DECLARED_TESTS if model in (None, test.model)]
    if not tests:
        raise ValueError(f"No tests are declared for {model!r}")
    return tests


def count_values(tables: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    """Count the rows for each test and candidate value.

    Returns `test_no` (an index into `tests`), `value`, `row_count` and `has_parent`. Parent table
    keys are included in the same aggregation, so foreign key checks need no join.
    """
    unique_tests = {
        test_no: test for test_no, test in enumerate(tests) if test.kind == UNIQUE
    }
    other_tests = {
        test_no: test for test_no, test in enumerate(tests) if test.kind != UNIQUE
    }
    groups = ((_count_keys, unique_tests), (_count_suspects, other_tests))
    return union_all(count_fn(tables, group) for count_fn, group in groups if group)


def find_failures(tables: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test and `failing_value`, with that value's row count."""
    violations = _find_violations(tables, tests).withColumnRenamed(
        "value", "failing_value"
    )
    joined = violations.join(
        F.broadcast(_test_metadata(violations.sparkSession, tests)), "test_no"
    )
    return joined.select("model", "column_name", "test", "failing_value", "row_count")


def run_tests(tables: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    """Run the tests and return one result row per test.

    `failures` counts distinct values for `unique` and `accepted_values`, and rows otherwise.
    """
    totals = (
        _find_violations(tables, tests)
        .groupBy("test_no")
        .agg(F.count("*").alias("bad_values"), F.sum("row_count").alias("bad_rows"))
    )
    counts_values = F.col("test").isin(UNIQUE, ACCEPTED_VALUES)
    failures = F.zeroifnull(
        F.when(counts_values, F.col("bad_values")).otherwise(F.col("bad_rows"))
    )
    results = _test_metadata(totals.sparkSession, tests).join(totals, "test_no", "left")
    return results.select(
        "model",
        "column_name",
        "test",
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )


def all_passed(results: DataFrame) -> bool:
    """Return whether every test in the output of `run_tests` passed."""
    return results.filter(~F.col("passed")).isEmpty()


def failures_table(warehouse: Warehouse) -> StoredTable:
    """Return the audit table that stores the failures from the latest test run."""
    return warehouse.table(
        AUDIT, "test_failures", comment="Values that break a staging test"
    )


def data_test_suite(
    spark: SparkSession, data_dir: str, model: str | None = None, output: Output = None
) -> DataFrame:
    """Run the declared tests on the staged tables and the mart, or on a single `model`.

    Failures are reported as rows rather than raised, so one failing test never hides the others;
    use `all_passed` for the overall status. The published mart is read from `output` or
    `data_dir`, and is computed from the raw tables only if neither contains one.
    """
    staged = load_staged_tables(spark, data_dir)

    def load_model(name: str) -> DataFrame:
        if name != MART_MODEL:
            return staged[name]
        if (
            output
            and (published := get_mart_table(Warehouse.at(spark, output))).exists()
        ):
            return published.read()
        return load_mart(spark, data_dir, MeasureGroup(0))

    return run_tests(LazyTables(load_model), get_declared_tests(model))


def stored_test_failures(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Overwrite the audit table with the staging test failures and return the failing values.

    `not_null` failures are stored but not returned, since they have no value to look up.
    """
    tests = [test for test in DECLARED_TESTS if test.model != MART_MODEL]
    table = failures_table(Warehouse.at(spark, output))
    table.replace(find_failures(load_staged_tables(spark, data_dir), tests))
    return table.read().filter(F.isnotnull("failing_value"))


def _count_keys(tables: Tables, tests: Mapping[int, ColumnTest]) -> DataFrame:
    keys = union_all(
        tables[test.model].select(
            F.lit(test_no).alias("test_no"),
            F.col(test.column).cast("string").alias("value"),
        )
        for test_no, test in tests.items()
    )
    # Filter nulls last so table sizes can be determined without reading the key columns.
    counts = count_by_key(keys, "value", "test_no").filter(F.isnotnull("value"))
    return counts.withColumnRenamed("count", "row_count").withColumn(
        "has_parent", F.lit(False)
    )


def _count_suspects(tables: Tables, tests: Mapping[int, ColumnTest]) -> DataFrame:
    specs_by_model = defaultdict(list)

    def add_spec(
        model: str, test_no: int, column: str, condition: Column, is_parent: bool
    ) -> None:
        value = F.col(column).cast("string")
        specs_by_model[model].append(
            {
                "test_no": test_no,
                "value": value,
                "is_parent": is_parent,
                "counts": condition,
            }
        )

    for test_no, test in tests.items():
        add_spec(test.model, test_no, test.column, test.is_suspect(), is_parent=False)
        if test.parent:
            add_spec(
                test.parent.name, test_no, test.parent.key, F.lit(True), is_parent=True
            )

    # The first filter is pushed down to the scan, so files with no candidate rows can be skipped.
    values = union_all(
        tables[model]
        .filter(any_of(spec["counts"] for spec in specs))
        .select(explode_rows(*specs))
        for model, specs in specs_by_model.items()
    ).filter("counts")
    return values.groupBy("test_no", "value").agg(
        F.count_if(~F.col("is_parent")).alias("row_count"),
        F.bool_or("is_parent").alias("has_parent"),
    )


def _find_violations(tables: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    unique_test_numbers = [
        test_no for test_no, test in enumerate(tests) if test.kind == UNIQUE
    ]
    max_allowed_rows = F.col("test_no").isin(unique_test_numbers).cast("int")
    counts = count_values(tables, tests)
    return counts.filter(~F.col("has_parent") & (F.col("row_count") > max_allowed_rows))


def _test_metadata(spark: SparkSession, tests: Sequence[ColumnTest]) -> DataFrame:
    rows = [
        (test_no, test.model, test.column, test.kind)
        for test_no, test in enumerate(tests)
    ]
    return create_local_df(spark, rows, "test_no", "model", "column_name", "test")
