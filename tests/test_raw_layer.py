"""Tests for loading CSV files and exports into the raw layer, using synthetic data."""

import csv
import io
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pledgemart.plans.csv_load import (
    csv_raw_load,
    csv_transactions_load,
    quarantine_table,
)
from pledgemart.plans.raw_layer import raw_layout_optimize, recluster, store_raw_tables
from pledgemart.session import changed_settings
from pledgemart.sources.csv import parse_lines
from pledgemart.sources.local import create_local_df
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import (
    CREATORS,
    EVENTS,
    PATRONS,
    PLEDGES,
    TIERS,
    TRANSACTIONS,
)
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import RAW
from tests.support import assert_same_rows, at, connect_duckdb, values, write_export

TIMESTAMP = "2024-02-29 10:00:00"
TIER_CSV_CASES = {
    f"t,c,Fan,1,5,,,{TIMESTAMP},": "loaded",
    f't,c,"Fan, ""big"" ",-1,"-99999999.99","",TRUE,{TIMESTAMP},': "loaded",
    f"t,c,Fan,1.5,5,,,{TIMESTAMP},": "bad_type",
    f"t,c,Fan,1,5,,,{TIMESTAMP}": "malformed",
    f"t,c,Fan,1,5,,,{TIMESTAMP},,": "malformed",
    f't,c,"Fan,1,5,,,{TIMESTAMP},': "malformed",
    f't,c,"Fan"club,1,$5,,,{TIMESTAMP},': "malformed",
    f"t,c,Fan,1,$5,,,{TIMESTAMP},": "bad_type",
    f't,c,Fan,1,"5,00",,,{TIMESTAMP},': "bad_type",
    f"t,c,Fan,1,5.001,,,{TIMESTAMP},": "bad_type",
    f"t,c,Fan,1, 5,,,{TIMESTAMP},": "bad_type",
    f"t,c,Fan,1,123456789,,,{TIMESTAMP},": "bad_type",
    f"t,c,Fan,2147483648,5,,,{TIMESTAMP},": "bad_type",
    f"t,c,Fan,1,5,,yes,{TIMESTAMP},": "bad_type",
    "t,c,,1,5,,,2023-02-29 10:00:00,": "bad_type",
    "t,c,Fan,1,5,,,2024-01-01 23:59:60,": "bad_type",
    f't,c,"",1,5,,,{TIMESTAMP},': "missing_required",
}


def test_each_line_gets_first_matching_outcome(spark):
    lines = ["", ",".join(TIERS.columns), *TIER_CSV_CASES]
    parsed = parse_lines(
        create_local_df(spark, enumerate(lines), "line_id", "line_text"), TIERS
    )
    assert dict(values(parsed, "line_text", "outcome")) == TIER_CSV_CASES
    assert values(
        parsed.filter("outcome = 'loaded'"), "tier_name", "price_usd", "description"
    ) == [
        ("Fan", 5, None),
        ('Fan, "big" ', Decimal("-99999999.99"), None),
    ]


def test_random_text_round_trips_through_csv(spark):
    rng, alphabet = random.Random(1), [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "\0",
    ]
    rows, buffer = [], io.StringIO()
    for _ in range(3000):
        row = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(5)]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow([*row, TIMESTAMP])
        rows.append(row)
    lines_df = create_local_df(
        spark, enumerate(buffer.getvalue().splitlines()), "line_id", "line_text"
    )
    loaded = parse_lines(lines_df, EVENTS).filter("outcome = 'loaded'")
    assert_same_rows(values(loaded, *EVENTS.columns[:5]), rows)


def test_long_field_is_not_truncated(spark):
    description = 'say "hi", ' * 50_000
    escaped = description.replace('"', '""')
    lines_df = create_local_df(
        spark, [(1, f't,c,Fan,1,5,"{escaped}",,{TIMESTAMP},')], "line_id", "line_text"
    )
    assert values(parse_lines(lines_df, TIERS), "outcome", "description") == [
        ("loaded", description)
    ]


def test_csv_load_rerun_overwrites_table_and_quarantine(spark, warehouse, tmp_path):
    def load_csv(*amounts):
        lines = [
            f"t,pl,pa,c,refund,failed,{amount},,,,,,{TIMESTAMP}" for amount in amounts
        ]
        text = "\r\n".join([",".join(TRANSACTIONS.columns), *lines])
        (tmp_path / "payment_transactions.csv").write_text(text)
        loaded = csv_transactions_load(
            spark, str(tmp_path), warehouse, at("2024-03-01")
        )
        rejected = quarantine_table(warehouse, TRANSACTIONS).read()
        return values(loaded, "gross_amount_usd"), values(rejected, "outcome")

    assert load_csv("5", "5", "five") == ([(5,), (5,)], [("bad_type",)])
    assert load_csv("7") == ([(7,)], [])
    table = warehouse.raw_table(TRANSACTIONS)
    assert table.months() == ["2024-02-01"]
    assert_same_rows(values(table.read(), "_loaded_at"), [(at("2024-03-01"),)])


def test_defaults_fill_missing_columns_but_not_explicit_nulls(
    spark, warehouse, tmp_path
):
    data = {
        "patron_id": ["pat"],
        "created_at": [at(TIMESTAMP)],
        "status": pa.nulls(1, pa.string()),
    }
    pq.write_table(pa.table(data), tmp_path / "patrons.parquet")
    store_raw_tables(warehouse, str(tmp_path), [PATRONS])
    name = warehouse.qualified(RAW, "patrons")
    assert values(spark.table(name), "lifetime_spend_usd", "status", "email") == [
        (0, None, None)
    ]
    assert spark.catalog.getTable(name).description == PATRONS.comment
    assert all(column.description for column in spark.catalog.listColumns(name))


def test_null_in_required_column_prevents_publishing_any_table(warehouse, tmp_path):
    export = write_export(tmp_path, creators=[{}], pledges=[{"patron_id": None}])
    with pytest.raises(Exception, match="pledges.patron_id must not be null"):
        store_raw_tables(warehouse, export, [CREATORS, PLEDGES])
    assert not warehouse.raw_table(CREATORS).exists()


def test_optimize_compacts_small_files_and_preserves_rows(
    spark, warehouse, awkward_export
):
    df = read_raw(spark, awkward_export, TRANSACTIONS)
    table = warehouse.raw_table(TRANSACTIONS)
    for bucket in range(3):
        table.replace_months(
            df.filter(f"pmod(hash(transaction_id), 3) = {bucket}"), months=[]
        )
    months = table.months()

    report = raw_layout_optimize(spark, awkward_export, warehouse)

    totals_sql = "count(*), count(DISTINCT transaction_id), sum(gross_amount_usd)"
    (control_totals,) = (
        connect_duckdb(awkward_export)
        .sql(f"SELECT {totals_sql} FROM payment_transactions")
        .fetchall()
    )
    assert ("payment_transactions", *control_totals, len(months)) in values(report)
    assert ("creators", 30, 30, None, 1) in values(report)
    assert (table.months(), values(table.read())) == (months, values(df))


def test_clustered_files_have_non_overlapping_key_ranges(
    spark, warehouse, small_export
):
    table = warehouse.raw_table(PATRONS)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        recluster(table, read_raw(spark, small_export, PATRONS), ["patron_id"])
    paths = table.read().inputFiles()
    keys_per_file = sorted(
        pq.read_table(path)["patron_id"].to_pylist() for path in paths
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1 and keys == sorted(keys)


def test_rewrite_with_missing_row_is_not_published(
    warehouse, small_export, monkeypatch
):
    store_raw_tables(warehouse, small_export, [PATRONS])
    table = warehouse.raw_table(PATRONS)
    original_draft = StoredTable.draft
    rows_before = values(table.read())
    monkeypatch.setattr(
        StoredTable, "draft", lambda self, df, **_: original_draft(self, df.offset(1))
    )
    with pytest.raises(RuntimeError, match="was not published"):
        recluster(table, table.read(), ["patron_id"])
    assert values(table.read()) == rows_before


def test_zero_padded_amounts_are_rejected_only_by_strict_payment_load(spark, tmp_path):
    lines = [
        f"t,p,a,c,refund,failed,{amount},,,,,,{TIMESTAMP}"
        for amount in ("5.000", "000000005.00")
    ]
    records = [
        {"line_id": 1, "file_name": "payment_transactions.csv", "line_text": line}
        for line in lines
    ]
    export = write_export(tmp_path, csv_lines=records)
    assert values(csv_raw_load(spark, export), "outcome", "line_count") == [
        ("loaded", 2)
    ]
    assert csv_transactions_load(spark, export).isEmpty()
