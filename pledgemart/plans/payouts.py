"""Month-end close of the creator payout ledger. Closed months are immutable."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.analysis.payments import REVERSED_STATUSES
from pledgemart.functions.business import is_revenue
from pledgemart.functions.columns import any_of, explode_rows, sum_columns
from pledgemart.functions.dates import month_date, month_number
from pledgemart.functions.money import to_cents, to_dollars
from pledgemart.models.mart import MART_PARTITIONING
from pledgemart.operators.joins import HotKeys, union_all
from pledgemart.operators.ranking import latest_per_key
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import LOADED_AT, TRANSACTIONS
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import MARTS, Output, Warehouse

_NEXT_MONTH = "next_month"
_BOOKING_COLUMNS = ("earned", "reversed", "change", "old_debt")


def creator_payout_close(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    as_of: datetime = AS_OF,
    months_per_run: int = 12,
) -> DataFrame:
    """Close all complete months missing from the ledger and return the full ledger.

    Each close counts a transaction once, using the latest version loaded by that time. Late-arriving
    and corrected transactions from earlier months go to `adjustment_usd`. If reversals exceed
    earnings, the creator gets no payout and the debt carries forward in `carried_usd` until repaid.
    Each batch is committed with its checkpoint, so rerunning or resuming a close is idempotent.
    """
    ledger = ledger_table(Warehouse.at(spark, output))
    complete_months = MonthRange.before(as_of)
    transactions = read_raw(spark, data_dir, TRANSACTIONS)
    pending_months = MonthRange(
        ledger.notes().get(_NEXT_MONTH, complete_months.first), complete_months.last
    )
    if pending_months.first > pending_months.last:
        return ledger.read()
    with ScratchSpace(spark) as scratch:
        monthly_bookings = scratch.materialize(
            _compute_bookings(transactions, pending_months)
        )
        for batch_start in range(
            pending_months.first, pending_months.last + 1, months_per_run
        ):
            months = MonthRange(
                batch_start, min(batch_start + months_per_run - 1, pending_months.last)
            )
            bookings = [_clamp_bookings_to_range(monthly_bookings, months)]
            if ledger.exists():
                bookings.append(_opening_adjustments(ledger.read(), batch_start))
            ledger_rows = _build_ledger_rows(union_all(bookings), months)
            ledger.replace_months(ledger_rows, [], {_NEXT_MONTH: months.last + 1})
    return ledger.read()


def ledger_table(warehouse: Warehouse) -> StoredTable:
    """Return the payout ledger table, partitioned by month."""
    comment = "Earnings, reversals, adjustments and payout per creator and closed month"
    return warehouse.table(MARTS, "creator_payouts", MART_PARTITIONING, comment)


def _compute_bookings(transactions: DataFrame, months: MonthRange) -> DataFrame:
    """Aggregate `earned`, `reversed` and the net balance `change` by creator and month.

    Each transaction version is booked at the first close where it is visible and offsets the
    previous version. Anything visible before the range is booked in the first month.
    """
    net_cents = F.zeroifnull(to_cents("net_amount_usd"))
    transaction_month = month_number("transaction_at")
    has_reversed_status = F.col("transaction_status").isin(*REVERSED_STATUSES)
    is_reversal = (
        F.col("transaction_type").isin("refund", "chargeback") & has_reversed_status
    )
    # The cutoff is inclusive: a row loaded exactly at close time belongs to that close.
    load_month = month_number(F.timestamp_micros(F.unix_micros(LOADED_AT) - 1))
    booking_month = F.greatest(transaction_month, load_month, F.lit(months.first))
    eligible = transactions.withColumns(
        {"dated": transaction_month, "month": booking_month}
    )
    eligible = eligible.filter(
        (F.col("transaction_at") < months.close) & (F.col("month") <= months.last)
    )

    # The final tiebreaker is the transaction time, but only its month can affect a booking.
    recency_columns = [LOADED_AT, *TRANSACTIONS.columns[1:-1], "dated"]
    state = F.struct(
        *recency_columns,
        F.when(is_revenue(), net_cents).otherwise(0).alias("earned"),
        F.when(is_reversal, F.abs(net_cents)).otherwise(0).alias("reversed"),
    )
    transaction_window = Window.partitionBy("transaction_id").orderBy("month")
    states = (
        _latest_per_close(
            eligible, recency_columns, HotKeys(transactions, ["transaction_id"])
        )
        .withColumn("now", F.max(state).over(transaction_window))
        .withColumn("then", F.lag("now").over(transaction_window))
    )
    current, previous = F.col("now"), F.col("then")
    is_on_time = (current.dated == F.col("month")).cast("int")
    on_time_amounts = {
        "earned": current.earned * is_on_time,
        "reversed": current.reversed * is_on_time,
    }
    entries = explode_rows(
        {"creator_id": current.creator_id, "change": current.earned - current.reversed}
        | on_time_amounts,
        {
            "creator_id": previous.creator_id,
            "change": previous.reversed - previous.earned,
        }
        | dict.fromkeys(on_time_amounts, 0),
    )
    bookings = states.select("month", entries).filter(F.isnotnull("creator_id"))
    return bookings.groupBy("creator_id", "month").agg(
        *sum_columns("earned", "reversed", "change")
    )


def _latest_per_close(
    transactions: DataFrame, recency_columns: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Return the latest row per transaction and `month`, partitioned by transaction id.

    Duplicate ids are rare, so rows are shuffled without pre-aggregation. Partitioning by id alone
    avoids a second shuffle when comparing months. Only hot keys are deduplicated first, to avoid skew.
    """
    keys = ["transaction_id", "month"]
    is_hot_key = hot_keys.key_hash.isin(list(hot_keys.salts))
    partially_deduplicated = transactions.filter(~is_hot_key).unionByName(
        latest_per_key(transactions.filter(is_hot_key), keys, recency_columns)
    )
    return latest_per_key(
        partially_deduplicated.repartition("transaction_id"), keys, recency_columns
    )


def _clamp_bookings_to_range(bookings: DataFrame, months: MonthRange) -> DataFrame:
    """Drop bookings after the range and roll only the `change` of earlier ones into its first month."""
    month = F.col("month")
    is_open = (month >= months.first).cast("int")
    return bookings.filter(month <= months.last).select(
        "creator_id",
        F.greatest(month, F.lit(months.first)).alias("month"),
        *((F.col(name) * is_open).alias(name) for name in ("earned", "reversed")),
        "change",
        F.lit(0).alias("old_debt"),
    )


def _opening_adjustments(ledger: DataFrame, month: int) -> DataFrame:
    """Offset already booked amounts in the first open month and carry forward outstanding debt."""
    booked_usd = F.col("earned_usd") - F.col("reversed_usd") + F.col("adjustment_usd")
    return ledger.groupBy("creator_id").agg(
        F.lit(month).alias("month"),
        (F.sum(booked_usd) * -100).cast("long").alias("change"),
        (F.sum(F.col("payout_usd") - booked_usd) * 100).cast("long").alias("old_debt"),
    )


def _build_ledger_rows(bookings: DataFrame, months: MonthRange) -> DataFrame:
    """Build ledger rows. Cumulative payouts equal the peak running total less opening debt."""
    creator_window = Window.partitionBy("creator_id").orderBy("month")
    month = F.col("month")
    zero_filled_amounts = {
        name: F.zeroifnull(F.when(month == F.col("booked_in"), F.col(name)))
        for name in _BOOKING_COLUMNS
    }
    balances = (
        bookings.groupBy("creator_id", "month")
        .agg(*sum_columns(*_BOOKING_COLUMNS))
        .withColumn(
            "quiet_until",
            F.lead(month, default=months.last + 1).over(creator_window) - 1,
        )
        .withColumnRenamed("month", "booked_in")
        .withColumn("month", F.explode(F.sequence("booked_in", "quiet_until")))
        .withColumns(zero_filled_amounts)
        .withColumn("total", F.sum("change").over(creator_window))
        .withColumn("old_debt", F.sum("old_debt").over(creator_window))
        .withColumn("paid", F.greatest(F.max("total").over(creator_window), "old_debt"))
    )
    amounts = {
        "earned_usd": F.col("earned"),
        "reversed_usd": F.col("reversed"),
        "adjustment_usd": F.col("change") - F.col("earned") + F.col("reversed"),
        "payout_usd": F.col("paid")
        - F.coalesce(F.lag("paid").over(creator_window), "old_debt"),
        "carried_usd": F.col("total") - F.col("paid"),
    }
    ledger_rows = balances.select(
        "creator_id",
        month_date(month).alias("month_start_date"),
        *(to_dollars(amount).alias(name) for name, amount in amounts.items()),
    )
    return ledger_rows.filter(any_of(F.col(name) != 0 for name in amounts))
