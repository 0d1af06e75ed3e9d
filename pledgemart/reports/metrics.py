"""The semantic layer: metrics and dimensions that are defined once and queried by name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import ColumnOrName, explode_rows
from pledgemart.functions.money import sum_usd
from pledgemart.functions.ratios import exact_mean, percent
from pledgemart.models.activity import MeasureGroup
from pledgemart.models.calendar import time_spine
from pledgemart.models.mart import load_mart
from pledgemart.models.mart_columns import get_column_metadata
from pledgemart.operators.joins import join_null_safe
from pledgemart.operators.spine import expand_by_month
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import CREATORS

Filters = Mapping[str, Collection[object]]


@dataclass(frozen=True)
class Metric:
    """A summed measure or, with `percent_of`, its percentage of another measure's sum."""

    description: str
    measure: str
    percent_of: str | None = None

    def value(self) -> Column:
        """Return the expression that computes this metric from summed measures."""
        return (
            percent(self.measure, self.percent_of)
            if self.percent_of
            else F.col(self.measure)
        )


# Maps each measure to its mart column. All measures are additive, so they can be re-aggregated.
# `one` is a literal column used to count rows.
MONEY_MEASURES = {
    "mrr": "gross_mrr_usd",
    "revenue": "gross_revenue_usd",
    "earnings": "net_creator_earnings_usd",
    "platform_fees": "platform_fees_usd",
}
COUNT_MEASURES = {"patrons": "active_patrons", "creator_months": "one"}

METRICS = {
    "platform_total_mrr": Metric(
        "Gross MRR; over several months a sum, not a balance", "mrr"
    ),
    "patrons": Metric("Active patrons, once per creator and month", "patrons"),
    "total_revenue": Metric("Collected payments", "revenue"),
    "total_platform_fees": Metric(
        "The platform's share of the revenue", "platform_fees"
    ),
    "earnings": Metric("The creators' share of the revenue", "earnings"),
    "platform_take_rate": Metric(
        "Fees in percent of revenue", "platform_fees", "revenue"
    ),
    "creator_count": Metric("Creators, once per month", "creator_months"),
}

# Maps each dimension to its mart column. Each supported grain also has a time dimension.
DIMENSIONS = {
    "creator": "creator_id",
    "category": "creator_category",
    "plan": "plan_type",
    "country": "creator_country",
}
GRAINS = ("month", "quarter", "year")
TIME_DIMENSIONS = {f"report_{grain}": grain for grain in GRAINS}


def query_metrics(
    mart: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Compute metrics grouped by dimensions.

    `where` maps each dimension to the values to keep, with None matching nulls. Undeclared names
    raise ValueError. Ratios are computed from each group's totals.
    """
    for name, values in (where or {}).items():
        is_match = _dimension_column(name).isin(*values)
        mart = mart.filter(
            is_match | _dimension_column(name).isNull() if None in values else is_match
        )
    return _aggregate_measures(mart, by).select(*by, *_metric_columns(metrics))


def load_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart with the measure groups required by the declared metrics."""
    return load_mart(spark, data_dir, MeasureGroup.MRR | MeasureGroup.PAYMENTS)


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by month, category, plan and country.

    Includes MRR, patrons, revenue, fees, earnings and take rate.
    """
    return query_metrics(
        load_metrics_mart(spark, data_dir),
        metrics=[name for name in METRICS if name != "creator_count"],
        by=["report_month", "category", "plan", "country"],
    )


def metrics_by_time_grain(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute headline metrics per time grain, both overall and by category, plan and country.

    Supports month, quarter and year; finer grains are rejected because the mart is monthly. The
    mart is pre-aggregated once by month and all three dimensions, and only those totals are
    exploded for each grain and dimension.
    """
    dimensions = ["category", "plan", "country"]
    metrics = [
        "platform_total_mrr",
        "total_revenue",
        "total_platform_fees",
        "platform_take_rate",
    ]
    slices = {"all": None} | {name: F.col(name) for name in dimensions}
    grouping_sets = [
        {
            "grain": grain,
            "period_start": F.trunc(
                "report_month", _validate_name("grain", grain, GRAINS)
            ),
            "dimension": dimension,
            "dimension_value": value,
        }
        for grain in grains
        for dimension, value in slices.items()
    ]
    monthly = _aggregate_measures(
        load_metrics_mart(spark, data_dir), ["report_month", *dimensions]
    )
    totals = _sum_measures(
        monthly.select("*", explode_rows(*grouping_sets)), by=list(grouping_sets[0])
    )
    return totals.select(*grouping_sets[0], *_metric_columns(metrics))


def metrics_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue metrics per category for every time spine month, so charts have no gaps."""
    by = ["report_month", "category"]
    metrics = [
        "creator_count",
        "total_revenue",
        "total_platform_fees",
        "platform_take_rate",
    ]
    categories = read_raw(spark, data_dir, CREATORS).select("category").distinct()
    spine = expand_by_month(categories, time_spine(spark), "report_month")
    totals = _aggregate_measures(load_mart(spark, data_dir, MeasureGroup.PAYMENTS), by)
    return (
        join_null_safe(spine, totals, by, "left")
        .fillna(0)
        .select(*by, *_metric_columns(metrics))
    )


def mart_rollup_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all mart measures by category and quarter using their declared aggregations.

    Rates are unweighted means over creator-months, and patron counts are summed across months.
    """
    quarter = F.trunc("month_start_date", "quarter").alias("quarter_start_date")
    return roll_up(load_mart(spark, data_dir), "creator_category", quarter)


def roll_up(mart: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Sum or average every measure per group, as specified by its column metadata."""
    units = get_column_metadata(mart, "unit")
    aggregates = [F.count("*").alias("creator_months")]
    for name, aggregation in get_column_metadata(mart, "aggregation").items():
        agg_fns: dict[str, Callable[[str], Column]] = {
            "sum": sum_usd if units.get(name) == "usd" else F.sum,
            "average": exact_mean,
        }
        aggregates.append(
            agg_fns[_validate_name("aggregation", aggregation, agg_fns)](name).alias(
                name
            )
        )
    return mart.groupBy(*group_cols).agg(*aggregates)


def _aggregate_measures(mart: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the measures present in the mart, grouped by the given dimensions."""
    df = mart.withColumns(
        {"one": F.lit(1)} | {name: _dimension_column(name) for name in by}
    )
    renames = {
        column: name for name, column in (MONEY_MEASURES | COUNT_MEASURES).items()
    }
    return _sum_measures(df.withColumnsRenamed(renames), by)


def _sum_measures(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        *(sum_usd(name).alias(name) for name in MONEY_MEASURES if name in df.columns),
        *(F.sum(name).alias(name) for name in COUNT_MEASURES if name in df.columns),
    )


def _metric_columns(metrics: Sequence[str]) -> list[Column]:
    return [
        METRICS[_validate_name("metric", name, METRICS)].value().alias(name)
        for name in metrics
    ]


def _dimension_column(name: str) -> Column:
    if _validate_name("dimension", name, DIMENSIONS | TIME_DIMENSIONS) in DIMENSIONS:
        return F.col(DIMENSIONS[name])
    return F.trunc("month_start_date", TIME_DIMENSIONS[name])


def _validate_name(kind: str, name: str, valid_names: Collection[str]) -> str:
    if name not in valid_names:
        raise ValueError(
            f"Unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
        )
    return name
