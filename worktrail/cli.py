"""Run Spark jobs and queries on employment histories."""

import argparse
import logging
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from worktrail import catalog
from worktrail.careers.search import CareerIndex
from worktrail.models import early_exit, embeddings, salary
from worktrail.plans import export, loading, maintenance, report, validation
from worktrail.schemas import FLAT_JOB, RECORD, UPDATE
from worktrail.session import get_or_create_session
from worktrail.sources.arrivals import stream_parquet
from worktrail.sources.json_lines import read_lines, stream_profiles
from worktrail.streaming import arrivals, monitoring, working
from worktrail.streaming.running import run


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the salary and employment report on JSON profiles and write the best-paid jobs."""
    report.run_report(spark, args.input_path, args.output_path).show()


def _best_paid(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each person's best-paid job from JSON profiles, partitioned by start year."""
    report.export_best_paid(spark, args.input_path, args.output_path)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate JSON input files, accepting or quarantining each line."""
    result = validation.validate_lines(
        read_lines(spark, args.input_path), args.output_path
    )
    result.statuses.groupBy("status").count().orderBy("status").show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load jobs from a directory's new JSON files into a flat table."""
    loading.JobsWarehouse(spark, args.output_path).load_new_files(args.input_path)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a flat Parquet table of jobs as nested JSON profiles."""
    export.export_profiles(spark.read.parquet(args.input_path), args.output_path)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of updates into the stored profiles."""
    store = maintenance.ProfileStore(spark, args.output_path)
    if not store.table.exists():
        store.create(spark.read.parquet(args.profiles_path))
    store.merge(spark.read.parquet(args.input_path))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet batch of updates to the stored best-paid jobs."""
    store = maintenance.BestPaidStore(spark, args.output_path)
    if not store.table.exists():
        store.create(spark.read.parquet(args.profiles_path))
    store.refresh(spark.read.parquet(args.input_path))


def _score_salaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict salaries for a flat Parquet table of jobs using a saved model."""
    model = PipelineModel.load(args.model_path)
    jobs = spark.read.parquet(args.input_path)
    salary.predict_salaries(model, jobs).write.parquet(args.output_path)


def _score_exits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict early exit probabilities for a flat Parquet table of jobs using a saved model."""
    model = PipelineModel.load(args.model_path)
    jobs = spark.read.parquet(args.input_path)
    early_exit.predict_exits(model, early_exit.with_history(jobs)).write.parquet(
        args.output_path
    )


def _related_titles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the titles most similar to a given title using saved embeddings."""
    vectors = embeddings.read_vectors(spark, args.input_path)
    embeddings.related_titles(vectors, args.title).write.parquet(args.output_path)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run full-text searches against a saved career index and write the top matches."""
    matches = CareerIndex(spark, args.input_path).search(args.searches, args.results)
    matches.write.parquet(args.output_path)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory; show the first rows or write the full result."""
    store_args = [args.store_path] if "store_path" in args else []
    result = args.query(spark, args.input_path, *store_args)
    if args.output_path:
        result.write.parquet(args.output_path)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.schema is None:
        source = stream_profiles(spark, args.input_path, args.files_per_batch)
    else:
        source = stream_parquet(
            spark, args.input_path, args.schema, args.files_per_batch
        )
    static_tables: list[DataFrame] = (
        [spark.read.parquet(args.table_path)] if "table_path" in args else []
    )
    run(spark, args.job(source, *static_tables, args.output_path), args.interval)


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "").replace("%", "%%")


def _add_path_argument(parser: argparse.ArgumentParser, name: str, **options) -> None:
    parser.add_argument(
        f"--{name}-path", f"--{name}_path", **{"required": True, **options}
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="worktrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary or _get_help_summary(handler)
        )
        subparser.set_defaults(handler=handler)
        _add_path_argument(subparser, "input")
        _add_path_argument(subparser, "output")
        return subparser

    def add_stream_command(
        name: str, job: Callable[..., DataStreamWriter], schema, table: str = ""
    ) -> None:
        subparser = add_command(f"stream-{name}", _stream, _get_help_summary(job))
        subparser.set_defaults(job=job, schema=schema)
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--interval", help="keep running, with a batch every '5 minutes' or so"
        )
        if table:
            _add_path_argument(subparser, table, dest="table_path")

    add_command("report", _report)
    add_command("best-paid", _best_paid)
    add_command("validate", _validate)
    add_command("load", _load)
    add_command("export", _export)
    _add_path_argument(
        add_command("merge", _merge), "profiles", help="read by the first run only"
    )
    _add_path_argument(
        add_command("refresh", _refresh), "profiles", help="read by the first run only"
    )
    _add_path_argument(add_command("score-salaries", _score_salaries), "model")
    _add_path_argument(add_command("score-exits", _score_exits), "model")
    add_command("related-titles", _related_titles).add_argument(
        "--title", required=True
    )
    search_parser = add_command("search", _search)
    search_parser.add_argument("searches", nargs="+")
    search_parser.add_argument("--results", type=int, default=20)

    add_stream_command("flat-jobs", arrivals.flat_jobs, schema=None)
    add_stream_command("title-stats", arrivals.title_stats, RECORD)
    add_stream_command("best-paid", arrivals.best_paid, FLAT_JOB)
    add_stream_command("current-jobs", working.current_jobs, UPDATE)
    add_stream_command(
        "working-by-location", working.working_by_location, UPDATE, table="profiles"
    )
    add_stream_command("update-activity", monitoring.update_activity, UPDATE)
    add_stream_command("edit-sessions", monitoring.edit_sessions, UPDATE)
    add_stream_command("salary-alerts", monitoring.salary_alerts, UPDATE, table="jobs")

    query_subparsers = subparsers.add_parser(
        "query", help=_get_help_summary(_query)
    ).add_subparsers(required=True, metavar="NAME")
    for name, query_fn in catalog.queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=_get_help_summary(query_fn)
        )
        query_parser.set_defaults(handler=_query, query=query_fn)
        _add_path_argument(query_parser, "input")
        _add_path_argument(query_parser, "output", required=False)
        if "output_path" in signature(query_fn).parameters:
            _add_path_argument(
                query_parser,
                "store",
                required=False,
                help="for the model or table that it builds",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all Spark settings come from ``spark-submit``."""
    args = _parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("worktrail").setLevel(logging.INFO)
    args.handler(get_or_create_session(), args)
