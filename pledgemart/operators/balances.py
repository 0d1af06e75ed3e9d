"""Active pledge counts and monthly recurring revenue (MRR), in cents, at month boundaries.

A pledge is active at a point in time if it started before that time and did not end before it. The
status column is ignored because it reflects only the current state. A month opens at its first
instant and closes at the first instant of the next month.

Rather than being exploded to one row per active month, each pledge emits two flows, one for its
start and one for its end. Flows are pre-aggregated by group and month before any shuffle, and
balances are their running totals. A window therefore processes at most one row per group and
month, regardless of how many pledges the group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgemart.functions.columns import explode_rows, sum_columns
from pledgemart.functions.dates import month_number
from pledgemart.functions.money import to_cents
from pledgemart.periods import MonthRange

FLOW_COLUMNS = ("started_pledges", "ended_pledges", "change_cents")


def month_spans(pledges: DataFrame, months: MonthRange) -> DataFrame:
    """Return pledges active at any boundary in `months`, with `start_month` and `end_month`.

    A pledge is active at each month's close from `start_month` (inclusive) to `end_month`
    (exclusive). Earlier starts are clamped to the month before the range, and later or missing
    ends to the month after it.
    """
    start = F.greatest(month_number("started_at"), F.lit(months.first - 1))
    end = F.least(month_number("ended_at"), F.lit(months.last + 1))
    return pledges.filter(start < end).withColumns(
        {"start_month": start, "end_month": end}
    )


def monthly_flows(
    pledges: DataFrame, group_keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Aggregate `FLOW_COLUMNS` by group and `month` number.

    The month before the range holds the opening balance. A pledge that starts and ends in the same
    month is never active at a boundary and emits no flows.
    """
    start = F.col("start_month")
    end = F.col("end_month")
    amount = to_cents("pledge_amount_usd")
    flow_rows = explode_rows(
        {
            "month": start,
            "started_pledges": 1,
            "ended_pledges": 0,
            "change_cents": amount,
        },
        {
            "month": end,
            "started_pledges": 0,
            "ended_pledges": 1,
            "change_cents": -amount,
        },
    )
    flows = month_spans(pledges, months).select(*group_keys, flow_rows)
    return sum_flows(flows.filter(F.col("month") <= months.last), group_keys)


def sum_flows(
    flows: DataFrame, group_keys: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Roll up `FLOW_COLUMNS` and any extra flow columns in `also` by group and month."""
    return flows.groupBy(*group_keys, "month").agg(*sum_columns(*FLOW_COLUMNS, *also))


def running_balances(flows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add `opening_pledges`, `closing_pledges`, `opening_cents` and `closing_cents` to flows."""
    return _with_opening_balances(_with_closing_balances(flows, group_keys))


def monthly_balances(
    flows: DataFrame, group_keys: Sequence[str], months: MonthRange
) -> DataFrame:
    """Return `running_balances` for every month a group has active pledges at opening or close.

    Months without flows are gap-filled, with all flow columns set to 0.
    """
    group_window = Window.partitionBy(*group_keys).orderBy("month")
    month = F.col("month")
    flow_month = F.col("_moved_in")
    flow_columns = [
        name for name in flows.columns if name not in (*group_keys, "month")
    ]
    zero_fill_exprs = {
        name: F.when(month == flow_month, F.col(name)).otherwise(0)
        for name in flow_columns
    }
    gap_filled = (
        _with_closing_balances(flows, group_keys)
        .withColumn(
            "_quiet_until",
            F.lead(month, default=months.last + 1).over(group_window) - 1,
        )
        .withColumnRenamed("month", "_moved_in")
        .withColumn("month", F.explode(F.sequence(flow_month, "_quiet_until")))
        .withColumns(zero_fill_exprs)
        .drop("_moved_in", "_quiet_until")
    )
    has_active_pledges = (F.col("opening_pledges") > 0) | (F.col("closing_pledges") > 0)
    return _with_opening_balances(gap_filled).filter(
        (month >= months.first) & has_active_pledges
    )


def platform_balances(pledges: DataFrame, months: MonthRange) -> DataFrame:
    """Return platform-wide balances for every month in the range, including empty months."""
    month_spine = pledges.sparkSession.range(
        months.first, months.last + 1, numPartitions=1
    )
    zero_flows = month_spine.select(F.col("id").cast("int").alias("month"))
    zero_flows = zero_flows.withColumns(dict.fromkeys(FLOW_COLUMNS, F.lit(0)))
    flows = sum_flows(monthly_flows(pledges, [], months).unionByName(zero_flows), [])
    return running_balances(flows, []).filter(F.col("month") >= months.first)


def _with_closing_balances(flows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    net_pledges = F.col("started_pledges") - F.col("ended_pledges")
    return flows.withColumns(
        {
            "closing_pledges": F.sum(net_pledges).over(cumulative_window),
            "closing_cents": F.sum("change_cents").over(cumulative_window),
        }
    )


def _with_opening_balances(closing_balances: DataFrame) -> DataFrame:
    net_pledges = F.col("started_pledges") - F.col("ended_pledges")
    return closing_balances.withColumns(
        {
            "opening_pledges": F.col("closing_pledges") - net_pledges,
            "opening_cents": F.col("closing_cents") - F.col("change_cents"),
        }
    )
