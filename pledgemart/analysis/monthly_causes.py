"""Monthly root-cause analysis: creator segments that deviate most from MRR and churn trends."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.columns import all_of, explode_rows, sum_columns
from pledgemart.functions.dates import month_date
from pledgemart.functions.money import to_dollars
from pledgemart.models.staging import load_staged_tables
from pledgemart.operators.balances import monthly_balances, monthly_flows
from pledgemart.operators.joins import union_all
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.sources.raw import Tables
from pledgemart.sources.scratch import ScratchSpace

_KPI_MONTH_KEYS = ["kpi", "month"]
_CREATOR_ATTRIBUTES = ["category", "plan", "country"]
_ATTRIBUTES = ["creator", *_CREATOR_ATTRIBUTES]


def mrr_churn_root_causes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, causes: int = 5
) -> DataFrame:
    """Return the disjoint segments whose change deviates most from the rest, per KPI and month.

    MRR is compared between month start and month end, and ended pledges month over month. A segment
    is a single creator, or all creators matching on some combination of category, plan and country,
    and must be smaller than its complement. Its score is the chi-squared statistic of its before
    and after values against the complement's. Selection is greedy: each selected segment's creators
    are removed before the next iteration. Each iteration processes all months at once.
    """
    ranked_segments = []
    with ScratchSpace(spark) as scratch:
        creator_kpis = scratch.materialize(
            _moves(load_staged_tables(spark, data_dir), MonthRange.before(as_of))
        )
        for rank in range(1, causes + 1):
            best_segments = spark.createDataFrame(_find_best_segments(creator_kpis))
            ranked_segments.append(best_segments.withColumn("cause_rank", F.lit(rank)))
            selected = best_segments.select(
                *_KPI_MONTH_KEYS, F.struct(*_ATTRIBUTES).alias("pick")
            )
            in_segment = all_of(
                F.coalesce(f"pick.{attr}", attr) == F.col(attr) for attr in _ATTRIBUTES
            )
            creator_kpis = (
                creator_kpis.join(F.broadcast(selected), _KPI_MONTH_KEYS)
                .filter(~in_segment)
                .drop("pick")
            )
    return union_all(ranked_segments).select(
        "kpi",
        month_date("month").alias("month_start_date"),
        "cause_rank",
        "segment",
        to_dollars("before").alias("before_value"),
        to_dollars("after").alias("after_value"),
    )


def _moves(staged: Tables, months: MonthRange) -> DataFrame:
    """Return `before` and `after` values, scaled by 100, per known creator, KPI and month."""
    extended_months = MonthRange(months.first - 1, months.last)
    keys = ["creator_id"]
    month = F.col("month")
    ended = 100 * F.col("ended_pledges")
    mrr = {"before": F.col("opening_cents"), "after": F.col("closing_cents")}
    kpi_rows = explode_rows(
        {"kpi": "mrr", "month": month, **mrr},
        {"kpi": "churn", "month": month, "before": 0, "after": ended},
        {"kpi": "churn", "month": month + 1, "before": ended, "after": 0},
    )
    column_renames = {
        "creator_id": "creator",
        "plan_type": "plan",
        "country_code": "country",
    }
    return (
        monthly_balances(
            monthly_flows(staged["pledges"], keys, extended_months),
            keys,
            extended_months,
        )
        .select("creator_id", kpi_rows)
        .filter(month.between(months.first, months.last))
        .groupBy("creator_id", *_KPI_MONTH_KEYS)
        .agg(*sum_columns("before", "after"))
        .join(staged["creators"], "creator_id")
        .withColumnsRenamed(column_renames)
        .select(*_KPI_MONTH_KEYS, *_ATTRIBUTES, "before", "after")
        .fillna("")
    )


def _find_best_segments(creator_kpis: DataFrame) -> pa.Table:
    """Return the highest-scoring segment per KPI and month.

    Spark shortlists candidates by approximate score; the driver ranks them with exact fractions.
    """
    attribute_totals = creator_kpis.groupBy(*_KPI_MONTH_KEYS, *_CREATOR_ATTRIBUTES).agg(
        *sum_columns("before", "after")
    )
    grouping_sets = [
        (*_KPI_MONTH_KEYS, *attrs)
        for size in (1, 2, 3)
        for attrs in combinations(_CREATOR_ATTRIBUTES, size)
    ]
    segment_totals = attribute_totals.groupingSets(
        grouping_sets, *_KPI_MONTH_KEYS, *_CREATOR_ATTRIBUTES
    ).agg(*sum_columns("before", "after"))
    overall_totals = attribute_totals.groupBy(*_KPI_MONTH_KEYS).agg(
        F.sum("before").alias("all_before"), F.sum("after").alias("all_after")
    )

    before = F.col("before").cast("decimal(19)")
    after = F.col("after").cast("decimal(19)")
    segment_size = F.col("own")
    complement_size = F.col("rest")
    deviation = F.col("gap")
    label = F.concat_ws(
        ";", *(F.concat(F.lit(f"{attr}="), attr) for attr in _ATTRIBUTES)
    )
    segment_columns = (
        F.length(label).alias("length"),
        label.alias("segment"),
        *_ATTRIBUTES,
    )
    approx_score = (
        deviation.cast("double") ** 2 / segment_size / complement_size
    ).cast("float")
    score_window = Window.partitionBy(*_KPI_MONTH_KEYS).orderBy(F.desc("rough"))
    candidates = (
        union_all([creator_kpis.drop(*_CREATOR_ATTRIBUTES), segment_totals])
        .join(F.broadcast(overall_totals), _KPI_MONTH_KEYS)
        .withColumn(
            "gap", F.abs(before * F.col("all_after") - after * F.col("all_before"))
        )
        .withColumn("own", F.col("before") + F.col("after"))
        .withColumn("rest", F.col("all_before") + F.col("all_after") - segment_size)
        .filter((deviation > 0) & (segment_size > 0) & (segment_size < complement_size))
        .groupBy(*_KPI_MONTH_KEYS, "gap", "own", "rest")
        .agg(F.min(F.struct(*segment_columns, "before", "after")).alias("first"))
        .withColumn("rough", approx_score)
        .withColumn("place", F.dense_rank().over(score_window))
        .filter(F.col("place") <= 2)
        .select(*_KPI_MONTH_KEYS, "gap", "own", "rest", "first.*")
        .toArrow()
    )
    rows = candidates.to_pylist()

    def sort_key(index: int) -> tuple:
        row = rows[index]
        score = Fraction(int(row["gap"]) ** 2, row["own"] * row["rest"])
        return -score, row["length"], row["segment"]

    indices_worst_first = sorted(range(len(rows)), key=sort_key, reverse=True)
    best_indices = {
        (rows[index]["kpi"], rows[index]["month"]): index
        for index in indices_worst_first
    }
    return candidates.take(pa.array(best_indices.values(), pa.int64()))
