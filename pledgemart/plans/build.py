"""The daily build of the staging views, the time spine and the mart, and first-time setup."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.models.calendar import DIM_DATE, TIME_SPINE, dim_date, time_spine
from pledgemart.models.mart import MART_NAME, build_mart, get_mart_table
from pledgemart.models.staging import (
    PATRONS,
    STAGING_VIEWS,
    StagingView,
    load_staged_tables,
)
from pledgemart.operators.joins import union_all
from pledgemart.periods import AS_OF
from pledgemart.plans.csv_load import load_csv_files
from pledgemart.plans.runs import Run
from pledgemart.quality.column_tests import data_test_suite
from pledgemart.sources.raw import register_raw
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import AUDIT, MARTS, RAW, STAGING, Output, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A table or view that the build publishes to the catalog as `layer.name`."""

    name: str
    layer: str
    materialization: str
    publish: Callable[[Warehouse, str, Run], None]
    needs: frozenset[str] = frozenset()
    tags: tuple[str, ...] = ()


class BuildError(RuntimeError):
    """Raised when models fail. Models that don't depend on them are still built."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]) -> None:
        super().__init__(
            f"Failed: {', '.join(failed)}. Skipped: {', '.join(skipped) or 'none'}."
        )
        self.failed = failed
        self.skipped = skipped


def _publish_view(
    view: StagingView, warehouse: Warehouse, data_dir: str, run: Run
) -> None:
    register_raw(warehouse, data_dir, view.source)
    query = view.query(warehouse.qualified(RAW, view.source.name), run.as_of)
    warehouse.create_view(STAGING, view.name, query)


def _publish_time_spine(warehouse: Warehouse, data_dir: str, run: Run) -> None:
    table = warehouse.table(MARTS, TIME_SPINE, comment="One row per day")
    run.write_once(table, time_spine(warehouse.spark))


def _publish_mart(warehouse: Warehouse, data_dir: str, run: Run) -> None:
    staged = load_staged_tables(warehouse.spark, data_dir, run.as_of)
    table = get_mart_table(warehouse)
    run.write_once(table, build_mart(staged, laid_out_for=table), is_laid_out=True)


# Topologically sorted: each model is listed after its dependencies.
MODELS = (
    *(
        Model(view.name, STAGING, "view", partial(_publish_view, view))
        for view in STAGING_VIEWS
    ),
    Model(TIME_SPINE, MARTS, "table", _publish_time_spine, tags=("utilities",)),
    Model(
        MART_NAME,
        MARTS,
        "table",
        _publish_mart,
        needs=frozenset(view.name for view in STAGING_VIEWS if view is not PATRONS),
        tags=("marts", "core", "revenue", "daily"),
    ),
)


def select_models(selectors: Iterable[str] = ()) -> list[Model]:
    """Return the models matching any selector in dependency order, or all if none is given.

    A selector is a model name, `layer:<layer>` or `tag:<tag>`. A leading `+` includes upstream
    dependencies, and a trailing `+` includes downstream models.
    """
    selected: set[str] = set()
    for selector in selectors:
        matched = {
            model.name
            for model in MODELS
            if selector.strip("+") in _model_selectors(model)
        }
        if not matched:
            raise ValueError(f"No model matches {selector!r}")
        upstream, downstream = set(matched), set(matched)
        for forward_model, reverse_model in zip(MODELS, reversed(MODELS), strict=True):
            if selector.startswith("+") and reverse_model.name in upstream:
                upstream |= reverse_model.needs
            if selector.endswith("+") and forward_model.needs & downstream:
                downstream.add(forward_model.name)
        selected |= upstream | downstream
    return [model for model in MODELS if model.name in selected or not selected]


def build_models(
    warehouse: Warehouse, data_dir: str, models: Iterable[Model], run: Run
) -> None:
    """Publish models in the given order. If one fails, only its downstream models are skipped."""
    warehouse.record_input(data_dir)
    failed: dict[str, Exception] = {}
    skipped: list[str] = []
    for model in models:
        if model.needs & {*failed, *skipped}:
            log.warning(
                "Skipping %s, since a model that it needs was not built", model.name
            )
            skipped.append(model.name)
            continue
        try:
            model.publish(warehouse, data_dir, run)
        except Exception as error:
            log.exception("Building %s failed", model.name)
            failed[model.name] = error
    if failed:
        raise BuildError(failed, skipped) from next(iter(failed.values()))


def daily_build(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    as_of: datetime = AS_OF,
    select: Iterable[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Build the staging views, time spine and mart, or a selection, and return their row counts.

    See `select_models` for selectors. If a model fails, only its downstream models are skipped.
    Pass an interrupted build's `run_id` to resume it; without one, everything is rebuilt.
    """
    warehouse = Warehouse.at(spark, output, needs_catalog=True)
    models = select_models(select)
    build_models(warehouse, data_dir, models, Run(as_of, run_id))
    return union_all(
        spark.table(warehouse.qualified(model.layer, model.name)).select(
            F.lit(model.name).alias("model"),
            F.lit(model.materialization).alias("materialization"),
            F.count("*").alias("row_count"),
        )
        for model in models
    )


def results_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of data test results from first-time setup or the latest sign-off."""
    return warehouse.table(
        AUDIT, "test_results", comment="Result of each declared column test"
    )


def csv_to_mart_run(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    as_of: datetime = AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """First-time setup: load the CSV files, build all models, and run and store the data tests.

    Failing tests are logged but don't fail the setup. Returns the mart's main columns.
    """
    warehouse = Warehouse.at(spark, output, needs_catalog=True)
    run = Run(as_of, run_id)
    load_csv_files(warehouse, data_dir, run, one_row_per_key=True)
    run.write_once(
        warehouse.table(RAW, DIM_DATE, comment="One row per day"), dim_date(spark)
    )
    build_models(warehouse, warehouse.root, MODELS, run)

    results = results_table(warehouse)
    run.write_once(results, data_test_suite(spark, warehouse.root))
    for model, column, test, failures, _ in (
        results.read().filter(~F.col("passed")).collect()
    ):
        log.warning("Test %s on %s.%s has %d failures", test, model, column, failures)

    mart = get_mart_table(warehouse).read()
    return mart.select(
        "creator_id",
        "month_start_date",
        "creator_name",
        "plan_type",
        "active_patrons",
        "gross_mrr_usd",
        "gross_revenue_usd",
        "posts_published",
        "engaged_patrons",
    )


def _model_selectors(model: Model) -> set[str]:
    return {model.name, f"layer:{model.layer}", *(f"tag:{tag}" for tag in model.tags)}
