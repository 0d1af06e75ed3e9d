"""The creator performance mart, at creator-month grain.

The mart covers every month with at least one transaction. Each creator has a row for all such
months from their first pledge onward, with or without activity. See `models.activity` for the
measure definitions and `models.mart_columns` for the column descriptions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.business import is_payment
from pledgemart.functions.dates import in_month_range, month_number, month_start
from pledgemart.functions.money import to_dollars
from pledgemart.functions.ratios import positive_or_null, rounded_percent
from pledgemart.models.activity import (
    ACTIVITY_TIMESTAMP_COLUMNS,
    CREATOR_MONTH_KEYS,
    TIER_COUNT_COLUMNS,
    MeasureGroup,
    aggregate_activity_by_group,
    average_pledge,
    aggregate_transactions,
    with_previous_billings,
)
from pledgemart.models.mart_columns import MART_COLUMNS
from pledgemart.models.staging import load_staged_tables
from pledgemart.operators.spine import expand_by_month
from pledgemart.periods import MonthRange
from pledgemart.sources.raw import LazyTables, Tables
from pledgemart.sources.scratch import materialize
from pledgemart.sources.stored import MonthPartitioning, StoredTable
from pledgemart.sources.warehouse import MARTS, Output, Warehouse

MART_NAME = "creator_monthly_performance"
MART_PARTITIONING = MonthPartitioning("month_start_date", column="month_start_date")

# Config key for a JSON object of labels, such as the owning team, on the mart's catalog entry.
MART_LABELS_SETTING = "spark.pledgemart.mart.labels"


def creator_monthly_performance(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Rebuild the mart from the raw tables, overwrite the stored table and return its rows."""
    table = get_mart_table(Warehouse.at(spark, output))
    table.replace(
        build_mart(load_staged_tables(spark, data_dir), laid_out_for=table),
        is_laid_out=True,
    )
    return table.read()


def get_mart_table(warehouse: Warehouse) -> StoredTable:
    """Return the stored mart table, partitioned by month."""
    comment = (
        "Patrons, revenue, payment health, content and engagement per creator and month"
    )
    labels = json.loads(warehouse.spark.conf.get(MART_LABELS_SETTING, "{}"))
    return warehouse.table(MARTS, MART_NAME, MART_PARTITIONING, comment, labels)


def load_mart(
    spark: SparkSession, data_dir: str, measure_groups: MeasureGroup = MeasureGroup.ALL
) -> DataFrame:
    """Read the mart stored in `data_dir`, or compute `measure_groups` if it does not exist."""
    table = get_mart_table(Warehouse(spark, data_dir))
    if table.exists():
        return table.read()
    return build_mart(load_staged_tables(spark, data_dir), measure_groups)


def load_latest_month(
    spark: SparkSession, data_dir: str, measure_groups: MeasureGroup
) -> DataFrame:
    """Load the mart's latest month, for measure groups that don't depend on earlier months.

    The month is resolved first so that it is pushed down to every scan as a literal, which prunes
    the files of other months.
    """
    if MeasureGroup.PLEDGES in measure_groups:
        raise ValueError("Changes and churn need the earlier months too; use load_mart")
    table = get_mart_table(Warehouse(spark, data_dir))
    if table.exists():
        return table.read(table.months()[-1:])

    staged = load_staged_tables(spark, data_dir)
    (latest_month,) = (
        staged["payment_transactions"]
        .select(month_number(F.max("transaction_at")))
        .first()
    )

    def filter_to_latest_month(name: str) -> DataFrame:
        if name not in ACTIVITY_TIMESTAMP_COLUMNS or latest_month is None:
            return staged[name]
        return staged[name].filter(
            in_month_range(
                ACTIVITY_TIMESTAMP_COLUMNS[name], MonthRange(latest_month, latest_month)
            )
        )

    return build_mart(LazyTables(filter_to_latest_month), measure_groups)


def build_mart(
    staged: Tables,
    measure_groups: MeasureGroup = MeasureGroup.ALL,
    laid_out_for: StoredTable | None = None,
) -> DataFrame:
    """Build the mart from staged tables, with the columns available for `measure_groups`.

    Billings and payments each scan the transactions. When both are requested, the payment totals
    are materialized and reused for the month spine to avoid a third scan.
    """
    transactions = staged["payment_transactions"]
    if (MeasureGroup.MRR | MeasureGroup.PAYMENTS) in measure_groups:
        totals = materialize(
            aggregate_transactions(transactions, is_payment().alias("is_payment"))
        )
        payments = totals.filter("is_payment").drop("is_payment")
        aggregates = [
            *aggregate_activity_by_group(
                staged, measure_groups & ~MeasureGroup.PAYMENTS
            ),
            payments,
        ]
        timestamps = totals.select("month_start_date")
    else:
        aggregates = aggregate_activity_by_group(staged, measure_groups)
        timestamps = transactions.select("transaction_at")
    return build_mart_rows(
        expand_creator_months(staged["creators"], timestamps),
        aggregates,
        measure_groups,
        laid_out_for,
    )


def expand_creator_months(creators: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Expand staged creators to one row per month in `timestamps`, from their first pledge on."""
    return expand_by_month(creators, timestamps, "month_start_date").filter(
        has_received_first_pledge()
    )


def has_received_first_pledge() -> Column:
    """Check whether the first pledge was in or before the row's month; null if none is recorded."""
    return F.col("month_start_date") >= month_start("first_pledge_received_at")


def build_mart_rows(
    creator_months: DataFrame,
    aggregates: Iterable[DataFrame],
    measure_groups: MeasureGroup = MeasureGroup.ALL,
    laid_out_for: StoredTable | None = None,
) -> DataFrame:
    """Build mart rows by joining activity aggregates to rows from `expand_creator_months`.

    `aggregates` must cover all months for those creators. `updated_at` is fixed at call time, so it
    is the same in every row even after recomputation. If `laid_out_for` is set, rows are
    repartitioned to that table's file layout before deriving the key, decimal amounts and rates,
    which double the row size.
    """
    for aggregate in aggregates:
        if (
            MeasureGroup.PLEDGES in measure_groups
            and "gross_mrr_cents" in aggregate.columns
        ):
            aggregate = with_previous_billings(aggregate)
        creator_months = creator_months.join(aggregate, CREATOR_MONTH_KEYS, "left")
    if laid_out_for is not None:
        # Sort by month now so the writer skips its own sort, which would buffer the wider rows.
        creator_months = laid_out_for.lay_out(creator_months).sortWithinPartitions(
            "month_start_date"
        )
    column_exprs = {
        "creator_month_key": F.md5(F.concat_ws("-", *CREATOR_MONTH_KEYS)),
        **{
            name: F.col(name)
            for name in (*CREATOR_MONTH_KEYS, "creator_name", "plan_type")
        },
        "creator_category": F.col("category"),
        "creator_country": F.col("country_code"),
        **_measures(measure_groups),
        "updated_at": F.lit(datetime.now(UTC)),
    }
    columns = [
        column_exprs[name].alias(name, metadata=metadata)
        for name, metadata in MART_COLUMNS.items()
        if name in column_exprs
    ]
    return creator_months.select(*columns)


def payment_measures() -> dict[str, Column]:
    """Derive the mart's revenue and payment health columns from `aggregate_monthly_payments`."""
    failed_count = F.col("failed_transactions")
    decline_rate = rounded_percent(
        failed_count, F.col("successful_transactions") + failed_count
    )
    return {
        **_amount_measures(
            "gross_revenue", "platform_fees", "processing_fees", "net_creator_earnings"
        ),
        **_count_measures("successful_transactions", "failed_transactions"),
        **_amount_measures("declined_amount"),
        "decline_rate_pct": F.zeroifnull(decline_rate),
    }


def _billing_measures() -> dict[str, Column]:
    patron_change = F.col("active_patrons") - F.zeroifnull("prev_patrons")
    mrr_change = F.col("gross_mrr_cents") - F.zeroifnull("prev_mrr_cents")
    return {
        **_count_measures("total_patrons", "new_patrons", "churned_patrons"),
        "net_patron_change": F.zeroifnull(patron_change),
        "patron_churn_rate_pct": F.zeroifnull(
            rounded_percent("churned_patrons", "prev_patrons")
        ),
        **_amount_measures("new_mrr", "churned_mrr"),
        "mrr_change_usd": to_dollars(mrr_change),
        "mrr_growth_rate_pct": rounded_percent(
            mrr_change, positive_or_null("prev_mrr_cents")
        ),
        "avg_pledge_amount_usd": F.zeroifnull(average_pledge()),
    }


def _measures(measure_groups: MeasureGroup) -> dict[str, Column]:
    """Build the measure expressions for the selected groups.

    Missing counts and amounts default to 0, as do undefined churn and decline rates. Other
    undefined rates are null.
    """
    measures = {}
    if MeasureGroup.MRR in measure_groups:
        measures |= _count_measures("active_patrons") | _amount_measures("gross_mrr")
    if MeasureGroup.PLEDGES in measure_groups:
        measures |= _billing_measures()
    if MeasureGroup.PAYMENTS in measure_groups:
        measures |= payment_measures()
    if MeasureGroup.CONTENT in measure_groups:
        measures |= _count_measures("posts_published", "paywalled_posts", "free_posts")
    if MeasureGroup.ENGAGEMENT in measure_groups:
        measures |= _count_measures("total_views", "total_likes", "total_comments")
        measures |= _count_measures("engaged_patrons", "total_engagement_score")
    if (MeasureGroup.PLEDGES | MeasureGroup.TIERS) in measure_groups:
        measures |= _count_measures(*TIER_COUNT_COLUMNS)
    if (MeasureGroup.MRR | MeasureGroup.PAYMENTS) in measure_groups:
        collection_rate = rounded_percent(
            "gross_revenue_cents", positive_or_null("gross_mrr_cents")
        )
        measures["collection_rate_pct"] = collection_rate
    if (MeasureGroup.MRR | MeasureGroup.ENGAGEMENT) in measure_groups:
        engagement_rate = rounded_percent("engaged_patrons", "active_patrons")
        measures["patron_engagement_rate_pct"] = engagement_rate
    return measures


def _count_measures(*names: str) -> dict[str, Column]:
    return {name: F.zeroifnull(name) for name in names}


def _amount_measures(*names: str) -> dict[str, Column]:
    return {f"{name}_usd": to_dollars(f"{name}_cents") for name in names}
