"""The command line. Each command is one Spark application, and any error ends it with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rowsieve.catalog import get_named_queries
from rowsieve.employees import schema
from rowsieve.functions.draws import DEFAULT_SEED
from rowsieve.operators.constraints import ConstraintViolation
from rowsieve.plans.files.audit import audit_files
from rowsieve.plans.incremental.merging import upsert_export
from rowsieve.plans.loading.capture import capture_dataset
from rowsieve.plans.loading.history import HistoryConflict, LoadHistory
from rowsieve.plans.loading.job import (
    CsvExport,
    EmptyExport,
    Headers,
    IncompleteExport,
    OnBreach,
    Targets,
    load_csv_export,
    set_up_store,
)
from rowsieve.plans.reports.verification import preview, verify_tables
from rowsieve.plans.synthetic.generator import (
    dirty_export,
    generate_employees,
    generate_ids,
)
from rowsieve.sources.csv_files import write_csv
from rowsieve.sources.csv_pieces import collect_file_paths, read_splits
from rowsieve.sources.database import SETTING_PREFIX, Database
from rowsieve.sources.partitioned import BatchTable
from rowsieve.sources.store import Store
from rowsieve.sources.warehouse import CatalogTable, ParquetTable, Warehouse
from rowsieve.streaming.changes import publish_live_report, start_merging
from rowsieve.streaming.records import LANDED, land_files
from rowsieve.streaming.runner import StreamRunner, read_parquet_stream
from rowsieve.workspace import discarding_snapshots

log = logging.getLogger("rowsieve")

_MAX_DISPLAY_ROWS = 50


class CommandFailed(Exception):
    """A command can't succeed, for a reason that needs no stack trace."""


_EXPECTED_ERRORS = (
    CommandFailed,
    ConstraintViolation,
    EmptyExport,
    IncompleteExport,
    HistoryConflict,
    FileExistsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is _list:
        return _list()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName("rowsieve").getOrCreate()
    try:
        with discarding_snapshots():
            options.command(spark, options)
    except _EXPECTED_ERRORS as failure:
        log.error("%s", failure)
        return 1
    finally:
        if owns_session:
            spark.stop()
    return 0


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Invent a dirty export and write it to a folder of CSV files."""
    employees = generate_employees(
        generate_ids(spark, options.employees), options.as_of, options.seed
    )
    export = dirty_export(employees, options.as_of, options.seed).orderBy("row_no")
    write_csv(export, options.output, schema.FIELDS)
    log.info(
        "Wrote the records of %d employees to %s", options.employees, options.output
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the CSV files with an unusual header or with short or long records."""
    findings = audit_files(
        read_splits(collect_file_paths(spark, options.input)),
        "file_path",
        schema.FIELDS,
    )
    faulty = findings.filter("NOT header_ok OR short_records > 0 OR long_records > 0")
    _write_or_show(faulty.orderBy("file_path"), options.output)


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the clean and rejected tables if they are absent, and the report views."""
    set_up_store(_get_store(spark, options))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate and clean a CSV export and replace the tables with the result."""
    store = (
        _get_load_history(spark, options)
        if options.name
        else _get_store(spark, options)
    )
    if not store.has_table(schema.CLEAN.name):
        set_up_store(store)
    present = Targets(
        store.table(schema.CLEAN),
        store.table(schema.REJECTED),
        store.table(schema.UNDECIDED),
    )
    with (
        store.loading(options.name) if options.name else nullcontext(present)
    ) as targets:
        load_csv_export(
            spark,
            _build_csv_export(options),
            targets,
            options.as_of,
            datetime.now(),
            OnBreach(options.on_breach),
        )
    preview(targets.clean.read(), 5).show(truncate=False)


def _undo(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the tables back to what they held before a named load, whose rows stay readable."""
    _get_load_history(spark, options).undo(options.name)


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report on the loaded tables, and fail if a hire is in the future or an id repeats."""
    verification = verify_tables(*_read_loaded_tables(spark, options), options.as_of)
    for part, report in vars(verification).items():
        print(part)
        _write_or_show(report, options.output and f"{options.output}/{part}")
    summary = verification.summary.first()
    if summary.future_hires or summary.repeated_ids:
        raise CommandFailed(
            f"Found {summary.future_hires} future hires and {summary.repeated_ids} repeated ids."
        )


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a CSV export into the loaded tables, keeping the employees whom it lacks and the earlier rejects."""
    store = _get_load_history(spark, options)
    raw = _build_csv_export(options).read(spark)
    upsert_export(
        raw,
        _open_for_merging(store),
        store.table(schema.REJECTED),
        options.as_of,
        datetime.now(),
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply each new Parquet file of changes to the loaded employees, keeping their department report current."""
    store = _get_load_history(spark, options)
    employees = _open_for_merging(store)
    report = publish_live_report(store, employees)
    changes = read_parquet_stream(spark, options.input, schema.CHANGES.schema)
    start_merging(
        changes, _build_stream_runner(employees, options), employees
    ).awaitTermination()
    _write_or_show(spark.table(report).orderBy("department"), options.output)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Work the pending edits of upsert and follow into the employee table's own files."""
    _get_load_history(spark, options).table(schema.CLEAN).compact()


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the records of each new CSV file in a drop folder to the landing table, exactly once."""
    landing = BatchTable(_warehouse(spark, options), LANDED)
    land_files(spark, options.input, _build_stream_runner(landing, options), landing)


def _capture(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a CSV export and the loaded tables as a dataset for the named queries."""
    capture_dataset(
        spark, options.input, *_read_loaded_tables(spark, options), options.output
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a dataset folder."""
    query = get_named_queries().get(options.query)
    if query is None:
        raise CommandFailed(
            f"There is no query named {options.query}; 'rowsieve list' shows them."
        )
    given = {"as_of": options.as_of, "seed": options.seed}
    accepted = inspect.signature(query).parameters
    result = query(
        spark,
        options.data,
        **{name: value for name, value in given.items() if name in accepted},
    )
    _write_or_show(result, options.output)


def _list() -> int:
    """List the named queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _write_or_show(result: DataFrame, output: str | None) -> None:
    """Write a whole result to a new Parquet folder, or show its first rows and say so if there are more."""
    if output:
        result.write.parquet(output)
        return
    first_rows = result.limit(_MAX_DISPLAY_ROWS + 1).toArrow()
    result.sparkSession.createDataFrame(
        first_rows[:_MAX_DISPLAY_ROWS], result.schema
    ).show(_MAX_DISPLAY_ROWS, truncate=False)
    if len(first_rows) > _MAX_DISPLAY_ROWS:
        print("There are more rows. Give --output to get them all.")


def _build_csv_export(options: argparse.Namespace) -> CsvExport:
    return CsvExport(
        options.input,
        Headers(options.headers),
        keep_extra_columns=options.keep_extra_columns,
    )


def _open_for_merging(store: Store) -> ParquetTable:
    """Open the employee table, and let the report views see its edits."""
    employees = store.table(schema.CLEAN)
    employees.edits()
    set_up_store(store)
    return employees


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if not options.warehouse:
        raise CommandFailed(
            "This command works on Parquet tables only, so it needs --warehouse."
        )
    return Warehouse(spark, options.warehouse, options.namespace)


def _get_load_history(spark: SparkSession, options: argparse.Namespace) -> LoadHistory:
    return LoadHistory(_warehouse(spark, options))


def _build_stream_runner(
    target: CatalogTable, options: argparse.Namespace
) -> StreamRunner:
    """A stream's progress only makes sense for the table that it has written, so the two are kept together."""
    return StreamRunner(f"{target.location}_progress", options.every)


def _get_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.warehouse:
        return _get_load_history(spark, options)
    database = Database.from_settings(spark)
    if database is None:
        raise CommandFailed(
            f"Give --warehouse, or name a database with PG_HOST or {SETTING_PREFIX}url."
        )
    return database


def _read_loaded_tables(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    """Return the clean and the rejected rows, without creating a table."""
    store = _get_store(spark, options)
    specs = (schema.CLEAN, schema.REJECTED)
    if not all(store.has_table(spec.name) for spec in specs):
        raise CommandFailed("Nothing has been loaded there.")
    return [store.table(spec).read() for spec in specs]


def _build_parser() -> argparse.ArgumentParser:
    dated, seeded, stored, exported, reporting, watching = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to treat as today",
    )
    seeded.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="fixes all random choices"
    )
    stored.add_argument(
        "--warehouse",
        help="a folder of Parquet tables to use instead of the configured database",
    )
    stored.add_argument(
        "--namespace",
        default="rowsieve",
        help="the warehouse's name in Spark's catalog",
    )
    exported.add_argument(
        "input", help="a CSV file, or a folder whose files form one export"
    )
    exported.add_argument(
        "--headers",
        choices=[demand.value for demand in Headers],
        default=Headers.USABLE.value,
        help="refuse the export unless some file has the critical columns (usable) or all have every field (complete)",
    )
    exported.add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="quarantine rejects with all their columns",
    )
    reporting.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    watching.add_argument(
        "--every",
        help="keep watching at this interval, such as '5 minutes', instead of stopping",
    )

    parser = argparse.ArgumentParser(
        prog="rowsieve", description="Validate, clean and load employee records."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    generate = add(_generate, dated, seeded)
    generate.add_argument(
        "output", help="a new folder, or one with an earlier export to replace"
    )
    generate.add_argument(
        "--employees",
        type=int,
        default=1_200,
        help="one in 24 of them is written twice",
    )

    add(_audit, reporting).add_argument("input", help="a CSV file or a folder of them")

    add(_setup, stored)

    load = add(_load, exported, stored, dated)
    load.add_argument(
        "--on-breach",
        choices=[policy.value for policy in OnBreach],
        default=OnBreach.REPORT.value,
        help="what to do about clean records that break a table constraint",
    )
    load.add_argument(
        "--name",
        help="keep what the Parquet tables held, so that the load can be undone by this name",
    )

    add(_undo, stored).add_argument(
        "name", help="the name that the latest load was given"
    )

    add(_verify, stored, dated, reporting)

    add(_upsert, exported, stored, dated)

    add(_follow, stored, watching, reporting).add_argument(
        "input", help="the folder that the change feed reaches"
    )

    add(_compact, stored)

    add(_land, stored, watching).add_argument("input", help="the drop folder")

    capture = add(_capture, stored)
    capture.add_argument(
        "input", help="a CSV file, or a folder whose files form one export"
    )
    capture.add_argument("output", help="the new dataset folder")

    run = add(_run, dated, seeded, reporting)
    run.add_argument("query", help="the query's name")
    run.add_argument("data", help="the dataset folder")

    add(_list)
    return parser
