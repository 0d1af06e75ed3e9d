"""Tests for data skipping in key lookups on clustered tables, and sample reuse across joins."""

from unittest.mock import patch

import pytest

from pledgemart.operators.joins import MAX_LISTED_KEYS, filter_by_keys
from pledgemart.quality.integrity import events_outside_pledges
from pledgemart.session import changed_settings
from pledgemart.sources.local import create_local_df
from pledgemart.sources.stored import MonthPartitioning
from tests.support import assert_matches_reference_sql, values


def test_point_lookup_reads_one_page_of_clustered_table(spark, warehouse):
    table = warehouse.state_table(
        "clustered", MonthPartitioning("time", cluster_by=["key"])
    )
    unsorted_df = spark.range(400_000).selectExpr(
        "id * 7919 % 400000 key", "timestamp(NULL) time"
    )
    table.append(unsorted_df)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = filter_by_keys(
            table.read(), create_local_df(spark, [(123_456,)], "key")
        )
        assert matched_df.collect() == [(123_456, None)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 20_000


@pytest.mark.parametrize("count", [0, MAX_LISTED_KEYS, MAX_LISTED_KEYS + 2])
def test_filter_by_keys_handles_any_key_count(spark, count):
    matched_df = filter_by_keys(spark.range(5000), spark.range(count))
    assert values(matched_df) == [(key,) for key in range(count)]


def test_composite_key_must_match_on_all_columns(spark):
    df = create_local_df(spark, [(1, 1), (1, 2), (2, 1), (2, 2)], "one", "other")
    assert values(filter_by_keys(df, df.filter("one = other"))) == [(1, 1), (2, 2)]


def test_events_are_sampled_once_across_three_joins(spark_at_scale, awkward_export):
    df_class = type(spark_at_scale.range(0))
    with patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    ) as spy:
        result_df = events_outside_pledges(spark_at_scale, awkward_export)
    assert spy.call_count == 1
    assert_matches_reference_sql(result_df, "events_outside_pledges", awkward_export)
