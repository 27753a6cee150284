"""Clean, audit and report on retail invoice lines with Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidytill.operators import audit
from tidytill.operators.quality import reconcile_row_counts
from tidytill.plans.changes import AuditedStep
from tidytill.plans.editing import publish_edits
from tidytill.plans.increments import CHANGES, clean_new_load
from tidytill.plans.options import CORRECTIONS, CleaningOptions
from tidytill.plans.publishing import open_views, run_cleaning
from tidytill.queries.catalog import all_queries
from tidytill.session import build_session
from tidytill.sources import exports, snapshots
from tidytill.sources.inputs import FILE_FORMATS, to_source_lines, scan_raw
from tidytill.sources.runs import CHANGE_LOG, CLEAN, QUALITY_REPORT, RunStore
from tidytill.sources.tables import Table
from tidytill.streaming import loading, returns, totals

_STREAM_JOBS = {
    "parse-and-quarantine": loading.ParseAndQuarantine,
    "deduplicate": loading.Deduplicate,
    "classify-returns": returns.ClassifyReturns,
    "daily-sales": totals.DailySales,
    "load-quality": totals.LoadQuality,
    "product-master": totals.ProductMaster,
}
# These also take a table of existing lines to start from.
_STREAM_JOBS_WITH_BASE = {
    "impute-from-history": loading.ImputeFromHistory,
    "merge-corrections": loading.MergeCorrections,
}


def _table(path: str) -> Table:
    return Table(build_session(), path)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _clean(args: Namespace) -> None:
    """clean a source and publish the run, or resume it if it was stopped"""
    corrections = CORRECTIONS if "all" in args.correct else args.correct
    options = CleaningOptions(**dict.fromkeys(corrections, True))
    run = run_cleaning(
        build_session(), args.source, args.output, options, file_format=args.format
    )
    print(f"run {run.run_id} is published in {run.folder.path}")
    reconcile_row_counts(*map(run.read, (CLEAN, "deleted_log", "quarantine"))).show()


def _sql(args: Namespace) -> None:
    """query the views, tables and logs of the current run"""
    spark = build_session()
    store = RunStore(spark, args.output)
    run = open_views(spark, args.output)
    for name in (CLEAN, "product_master", "deleted_log", CHANGE_LOG, "quarantine"):
        run.read(name).createOrReplaceTempView(name)
    store.quality_report().createOrReplaceTempView(QUALITY_REPORT)
    _output_result(spark.sql(args.statement), args)


def _load_exports(args: Namespace) -> None:
    """load a folder of comma-separated export files into a working table"""
    text = exports.read_export_folder(build_session(), args.folder)
    loaded = exports.load_export_files(
        text, _table(args.table), _table(args.quarantine)
    )
    print(
        f"{loaded.count()} lines loaded, {_table(args.quarantine).read().count()} quarantined"
    )


def _snapshot(args: Namespace) -> None:
    """copy a source into one or more new tables"""
    lines = to_source_lines(scan_raw(build_session(), args.source, args.format))
    copy, *_ = snapshots.snapshot_table(lines, *map(_table, args.tables))
    print(f"{copy.count()} lines copied to {len(args.tables)} table(s)")


def _restore(args: Namespace) -> None:
    """make a table equal to its backup again"""
    differences = snapshots.restore_from_snapshot(
        _table(args.backup), _table(args.table)
    )
    differences.groupBy("restore_kind").count().show()


def _alias_for_edit(lines: DataFrame) -> DataFrame:
    """The rows as ``line``, while subqueries can read all of them as ``lines``."""
    lines.createOrReplaceTempView("lines")
    return lines.sparkSession.table("lines").alias("line")


def _as_asked(args: Namespace, lines: DataFrame) -> audit.Update:
    value = expr(args.value)
    condition = expr(args.where)
    return audit.audited_update(_alias_for_edit(lines), args.column, value, condition)


def _build_manual_step(name: str, args: Namespace, *request: str) -> AuditedStep:
    """Repeating a command finishes it if it was interrupted, and is a new step otherwise."""
    table = _table(args.table)
    call = repr((args.table, table.version(), *request))
    return AuditedStep(name, table, _table(args.log), request=call)


def _update(args: Namespace) -> None:
    """set a column to an SQL expression where a condition holds, and log the lines"""
    step = _build_manual_step(
        "audited_update", args, args.column, args.value, args.where
    )
    print(f"{step.update(_as_asked(args, step.lines)).count()} lines updated")


def _delete(args: Namespace) -> None:
    """move the lines that meet a condition to a log"""
    step = _build_manual_step("audited_delete", args, args.where)
    entries = step.delete(
        audit.audited_delete(_alias_for_edit(step.lines), expr(args.where))
    )
    print(f"{entries.count()} lines deleted")


def _edit(args: Namespace) -> None:
    """update the current run's clean table, and publish that as a new run"""
    name = args.name or repr((args.column, args.value, args.where))
    run = publish_edits(build_session(), args.output, name, [partial(_as_asked, args)])
    print(
        f"run {run.run_id} is published with {run.table(CHANGE_LOG).read().count()} lines edited"
    )


def _add_load(args: Namespace) -> None:
    """bring a clean table up to date with one more load of typed lines"""
    run = clean_new_load(scan_raw(build_session(), args.source), args.output)
    run.read(CHANGES).groupBy("change_kind").count().show()


def _stream(args: Namespace) -> None:
    """process the Parquet files that have arrived in a folder since the last time"""
    spark = build_session()
    if args.job in _STREAM_JOBS:
        job = _STREAM_JOBS[args.job](spark, args.output)
    elif args.base:
        job = _STREAM_JOBS_WITH_BASE[args.job](
            spark, args.output, scan_raw(spark, args.base)
        )
    else:
        raise ValueError(f"{args.job} needs --base")
    job.watch(args.inbox, args.every).awaitTermination()
    _output_result(job.result(), args)


def _query(args: Namespace) -> None:
    """run a ready-made query on a data folder"""
    options = {name: getattr(args, name) for name in args.query.options}
    _output_result(args.query.run(build_session(), args.data_dir, **options), args)


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )


def _add_query_parsers(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        added = names.add_parser(
            name, help=query.summary, description=query.run.__doc__
        )
        added.set_defaults(query=query)
        added.add_argument("data_dir")
        for option, default in query.options.items():
            added.add_argument(
                f"--{option.replace('_', '-')}",
                type=datetime.fromisoformat if isinstance(default, datetime) else str,
                default=default,
                help=f"default: {default}" if default else None,
            )
        _add_output_options(added)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidytill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Namespace], None], *positional: str
    ) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for argument in positional:
            added.add_argument(argument)
        return added

    clean = command(_clean, "source", "output")
    clean.add_argument("--format", default="parquet", choices=FILE_FORMATS)
    clean.add_argument(
        "--correct",
        action="append",
        default=[],
        choices=["all", *CORRECTIONS],
        metavar="NAME",
        help="'all', or any of: " + "; ".join(map(": ".join, CORRECTIONS.items())),
    )

    _add_output_options(command(_sql, "output", "statement"))
    command(_load_exports, "folder", "table", "quarantine")

    snapshot = command(_snapshot, "source")
    snapshot.add_argument("tables", nargs="+")
    snapshot.add_argument("--format", default="parquet", choices=FILE_FORMATS)
    command(_restore, "backup", "table")

    for edit in (
        command(_update, "table", "column", "value"),
        command(_delete, "table"),
    ):
        edit.add_argument("--where", required=True, help="an SQL condition")
        edit.add_argument(
            "--log", required=True, help="the table to append the entries to"
        )

    edit = command(_edit, "output", "column", "value")
    edit.add_argument("--where", required=True, help="an SQL condition")
    edit.add_argument(
        "--name", help="tells this edit from a retry of an equal one just before it"
    )
    command(_add_load, "source", "output")

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAM_JOBS | _STREAM_JOBS_WITH_BASE)
    stream.add_argument("inbox")
    stream.add_argument("output")
    stream.add_argument(
        "--base", help="the typed history to impute from, or raw lines to correct"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    _add_output_options(stream)

    _add_query_parsers(command(_query))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all Spark settings come from ``spark-submit``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidytill").setLevel(logging.INFO)
    try:
        args.action(args)
    except (
        AnalysisException,
        ValueError,
        FileExistsError,
        FileNotFoundError,
    ) as refusal:
        parser.exit(1, f"tidytill: {str(refusal).splitlines()[0]}\n")
