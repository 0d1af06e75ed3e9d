"""Tests for every job on sample, edge-case and empty inputs, against its reference SQL if any."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from pledgemart import crosscheck
from pledgemart.jobs import JOBS
from tests.support import assert_matches_reference_sql, physical_plan, values

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if crosscheck.has_reference_sql(name)]

# Physical operators that evaluate a Cartesian product or serialize rows to Python workers.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
]


def assert_plan_is_scalable(df):
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def inputs(spark, spark_at_scale, samples, awkward_export, empty_export):
    return {
        "sample": (spark, str(samples / "sf0.01")),
        "awkward": (spark_at_scale, awkward_export),
        "empty": (spark.newSession(), empty_export),
    }


@pytest.fixture(scope="module")
def outcomes(request, inputs):
    """Run the selected cases in a thread pool, as query planning takes longer than execution."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert_plan_is_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    def check_job(name, tables):
        session, export = inputs[tables]
        result_df = JOBS[name](session, export)
        assert_plan_is_scalable(result_df)
        if name in JOBS_WITH_REFERENCE_SQL:
            assert_matches_reference_sql(result_df, name, export)
        else:
            assert values(result_df) or tables == "empty"

    cases = [
        item.callspec
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with patch.object(DataFrameWriter, "parquet", checked_write), ThreadPoolExecutor(
        6
    ) as pool:
        yield {case.id: pool.submit(check_job, **case.params) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job(request, outcomes, name, tables):
    outcomes[request.node.callspec.id].result()
