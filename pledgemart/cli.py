"""The command line. Commands that give a verdict exit with 1 when it is negative."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pledgemart.analysis.root_cause import KPIS, kpi_root_cause_search
from pledgemart.forecasting.churn_model import score_running_pledges
from pledgemart.jobs import JOBS, JOBS_BY_AREA
from pledgemart.plans.build import csv_to_mart_run, daily_build
from pledgemart.plans.incremental import IncrementalMart
from pledgemart.plans.sign_off import reconciliation_table, sign_off
from pledgemart.quality.column_tests import (
    all_passed,
    data_test_suite,
    stored_test_failures,
)
from pledgemart.quality.freshness import MAX_AGE, all_fresh, source_freshness
from pledgemart.reports.adhoc import RELATIONS, adhoc_analysis, describe, preview
from pledgemart.reports.metrics import METRICS, load_metrics_mart, query_metrics
from pledgemart.session import create_session
from pledgemart.sources.raw import raw_tables
from pledgemart.sources.scratch import materialize
from pledgemart.sources.warehouse import Warehouse
from pledgemart.streaming.runner import Pace

Command = Callable[[SparkSession, Namespace], int]


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        return _list_jobs()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pledgemart").setLevel(logging.INFO)
    return options.command(create_session(dict(options.conf)), options)


def _list_jobs() -> int:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:<31}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _setup(spark: SparkSession, options: Namespace) -> int:
    """Load CSV files into a warehouse, build all models and run the data tests."""
    mart = csv_to_mart_run(
        spark, options.input, options.output, options.as_of, options.run_id
    )
    return _output_result(mart, options)


def _build(spark: SparkSession, options: Namespace) -> int:
    """Build the staging views, the time spine and the mart, or a selection of them."""
    counts = daily_build(
        spark,
        options.input,
        options.output,
        options.as_of,
        options.select,
        options.run_id,
    )
    return _output_result(counts, options)


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Merge newly loaded rows into the stored mart."""
    target = IncrementalMart(Warehouse(spark, options.output))
    target.refresh(raw_tables(spark, options.input), options.full)
    return _output_result(
        target.mart.read().groupBy("updated_at").count().sort("updated_at"), options
    )


def _test(spark: SparkSession, options: Namespace) -> int:
    """Run the declared column tests; with an output, on its mart, and store what breaks them."""
    results = materialize(
        data_test_suite(spark, options.input, options.model, options.output)
    )
    if options.output:
        stored_test_failures(spark, options.input, options.output)
    return _output_result(results.sort("passed", "model"), options, all_passed(results))


def _sign_off(spark: SparkSession, options: Namespace) -> int:
    """Test a built warehouse and reconcile its mart with the raw tables."""
    warehouse = Warehouse(spark, options.input)
    passed = sign_off(warehouse, options.model)
    return _output_result(reconciliation_table(warehouse).read(), options, passed)


def _freshness(spark: SparkSession, options: Namespace) -> int:
    """Check that every raw table was loaded recently."""
    ages = materialize(
        source_freshness(spark, options.input, options.as_of, options.max_hours)
    )
    return _output_result(ages, options, all_fresh(ages))


def _run(spark: SparkSession, options: Namespace) -> int:
    """Run any job by name."""
    job = JOBS[options.job]
    settings = {"output", "as_of"}.intersection(inspect.signature(job).parameters)
    result = job(
        spark, options.input, **{name: getattr(options, name) for name in settings}
    )
    return _output_result(result, options)


def _stream(spark: SparkSession, options: Namespace) -> int:
    """Let a streaming job catch up with the files that have arrived, or keep it running."""
    pace = Pace(options.poll_every, options.max_files)
    return _output_result(
        JOBS[options.job](spark, options.input, options.output, pace), options
    )


def _metrics(spark: SparkSession, options: Namespace) -> int:
    """Ask for declared metrics by declared dimensions."""
    where = {dimension: values.split(",") for dimension, values in options.where}
    mart = load_metrics_mart(spark, options.input)
    return _output_result(
        query_metrics(mart, options.names, options.by, where), options
    )


def _why(spark: SparkSession, options: Namespace) -> int:
    """Search for the segments that explain a KPI's move between two periods."""
    segments = kpi_root_cause_search(
        spark,
        options.input,
        options.kpi,
        options.before,
        options.after,
        as_of=options.as_of,
    )
    return _output_result(segments, options)


def _score(spark: SparkSession, options: Namespace) -> int:
    """Score the running pledges with the churn model that is saved in the output."""
    scores = score_running_pledges(spark, options.input, options.output, options.as_of)
    return _output_result(scores, options)


def _sql(spark: SparkSession, options: Namespace) -> int:
    """Run Spark SQL over the raw tables, the staging views and the mart."""
    parameters = dict(options.parameter)
    answer = adhoc_analysis(
        spark, options.input, options.text, parameters, options.as_of
    )
    return _output_result(answer, options)


def _show(spark: SparkSession, options: Namespace) -> int:
    """Preview the first rows of a table or model."""
    first_rows = preview(
        spark, options.input, options.name, options.rows, options.as_of
    )
    return _output_result(first_rows, options)


def _describe(spark: SparkSession, options: Namespace) -> int:
    """List the columns of a table or model with their comments and metadata."""
    return _output_result(describe(spark, options.input, options.name), options)


def _superseded(spark: SparkSession, options: Namespace) -> int:
    """List the folders of a warehouse that no table uses any more."""
    for folder in Warehouse(spark, options.input).superseded_folders():
        print(folder)
    return 0


def _output_result(result: DataFrame, options: Namespace, verdict: bool = True) -> int:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
    return 0 if verdict else 1


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pledgemart", description="Analytics for a membership platform."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List all jobs.").set_defaults(command=None)
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add(name: str, command: Command, needs_output: bool = False) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--input", required=True, help="an export, CSV delivery or warehouse"
        )
        sub.add_argument(
            "--output", required=needs_output, help="the warehouse to write to"
        )
        sub.add_argument(
            "--as-of", type=_instant, default=datetime.now(UTC), help="default: now"
        )
        sub.add_argument("--rows", type=int, default=50, help="how many rows to print")
        sub.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument("--conf", help="a Spark setting", **assignments)
        return sub

    setup = add("setup", _setup, needs_output=True)
    build = add("build", _build, needs_output=True)
    build.add_argument(
        "--select", nargs="+", default=[], help="name, layer:L or tag:T, with +"
    )
    for resumable in (setup, build):
        resumable.add_argument(
            "--run-id", help="give the same id again to resume a stopped run"
        )
    refresh = add("refresh", _refresh, needs_output=True)
    refresh.add_argument(
        "--full", action="store_true", help="rebuild instead of merging"
    )
    for testing in (add("test", _test), add("sign-off", _sign_off)):
        testing.add_argument(
            "--model", help="only the tests of this model, such as stg_creators"
        )
    add("freshness", _freshness).add_argument(
        "--max-hours", type=_hours, default=MAX_AGE
    )
    add("run", _run).add_argument("job", choices=JOBS, metavar="JOB")

    stream = add("stream", _stream, needs_output=True)
    stream.add_argument(
        "job", choices=[job.__name__ for job in JOBS_BY_AREA["streaming"]]
    )
    stream.add_argument(
        "--poll-every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="the most files per batch")

    metrics = add("metrics", _metrics)
    offered = "; ".join(
        f"{name}: {metric.description}" for name, metric in METRICS.items()
    )
    metrics.add_argument(
        "names", nargs="+", choices=METRICS, metavar="METRIC", help=offered
    )
    metrics.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics.add_argument(
        "--where", help="a dimension and its values, with commas", **assignments
    )

    why = add("why", _why)
    why.add_argument("kpi", choices=KPIS)
    for period in ("--before", "--after"):
        why.add_argument(period, nargs=2, type=_instant, metavar=("START", "END"))
    add("score", _score, needs_output=True)

    sql = add("sql", _sql)
    sql.add_argument("text")
    sql.add_argument(
        "--parameter", help="the value of :NAME in the text", **assignments
    )
    for browsing in (add("show", _show), add("describe", _describe)):
        browsing.add_argument("name", choices=RELATIONS, metavar="NAME")
    add("superseded", _superseded)
    return parser
