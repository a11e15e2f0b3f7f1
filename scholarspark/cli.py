"""Load deliveries of paper records, report on them, and keep stored tables current."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from scholarspark.corpus.records import unify
from scholarspark.defaults import FIELD
from scholarspark.jobs.catalog_updates import StoredCatalog
from scholarspark.jobs.graph_export import corpus_to_graphs
from scholarspark.jobs.inferred_load import (
    MAX_PATHS,
    describe_records,
    infer_schema,
    load_inferred,
)
from scholarspark.jobs.ingest import ingest
from scholarspark.plans.index import REPORTS
from scholarspark.session import build_session
from scholarspark.sources.json_lines import parse_lines, read_lines, stream_lines
from scholarspark.sources.json_shapes import profile_json_schema
from scholarspark.sources.landing import stream_rows
from scholarspark.sources.outputs import SaveMode, save_outputs
from scholarspark.sources.schemas import CATALOG, SOURCES, UPDATE_SCHEMA, Source
from scholarspark.sources.tables import read_raw
from scholarspark.streaming.ingest import start_ingest
from scholarspark.streaming.live_tables import RECORD_TABLES, UPDATE_TABLES
from scholarspark.streaming.running import RunOptions

_MODE_ARGUMENT = {
    "choices": get_args(SaveMode),
    "default": "error",
    "help": "what to do with existing output",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scholarspark").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except FileExistsError as error:
        raise SystemExit(str(error)) from error


def _graphs(spark: SparkSession, options: Namespace) -> None:
    """Load both folders of JSON lines, clean and unify them, and save the four graphs."""
    folders = options.catalog_dir, options.harvest_dir, options.output_dir
    corpus_to_graphs(spark, *folders, options.field, options.mode).show(truncate=False)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Parse folders of JSON lines into a data folder, on which the reports can run."""
    ingest(spark, _get_source_folders(options), options.data_dir, options.mode)


def _schema(spark: SparkSession, options: Namespace) -> None:
    """Show the schema of any folder of JSON lines, without loading it."""
    lines = read_lines(spark, options.delivery)
    if options.census:
        profile_json_schema(lines).orderBy("path", "json_type").show(
            MAX_PATHS, truncate=False
        )
    else:
        print(infer_schema(lines).treeString())


def _load_json(spark: SparkSession, options: Namespace) -> None:
    """Save any folder of JSON lines as Parquet, under the schema that its values turn out to have."""
    load_inferred(spark, options.delivery, options.output_dir, options.mode)
    describe_records(spark, options.output_dir).orderBy("path").show(
        MAX_PATHS, truncate=False
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run one report on a data folder, and save its result or show the first rows."""
    report = REPORTS[options.report]
    report_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_report_parameters(report)
    }
    if options.save_to is None:
        report(spark, options.data_dir, **report_kwargs).show(truncate=60)
    else:
        provenance = f"{options.data_dir} {report_kwargs | {'mode': None}}"
        builders = {
            options.report: lambda: report(spark, options.data_dir, **report_kwargs)
        }
        save_outputs(spark, options.save_to, builders, options.mode, provenance)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet delivery of updates into the stored catalog."""
    catalog = StoredCatalog(spark, options.table_dir)
    if options.start_from is not None:
        catalog.load(read_raw(spark, options.start_from, CATALOG))
    catalog.merge(spark.read.schema(UPDATE_SCHEMA).parquet(options.delivery))


def _stream_json(spark: SparkSession, options: Namespace) -> None:
    """Load JSON-lines files as they land, into one folder of clean records per source."""
    active_queries = []
    for source, path in _get_source_folders(options).items():
        lines = stream_lines(spark, path, options.files_per_batch)
        active_queries.append(
            start_ingest(
                lines,
                source,
                f"{options.state_dir}/{source.name}",
                _build_run_options(options),
            )
        )
    # Poll each query with a one-second timeout so that whichever fails first raises its error.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def _stream_records(spark: SparkSession, options: Namespace) -> None:
    """Keep a summary current while files of papers land, as JSON lines or as Parquet."""

    def read_stream(source: Source, path: str) -> DataFrame:
        if options.format == "json":
            return parse_lines(
                stream_lines(spark, path, options.files_per_batch), source
            )
        return stream_rows(spark, path, source.schema, options.files_per_batch)

    raw = {
        source: read_stream(source, path)
        for source, path in _get_source_folders(options).items()
    }
    RECORD_TABLES[options.table].start(
        unify(raw), options.state_dir, _build_run_options(options)
    ).awaitTermination()


def _stream_updates(spark: SparkSession, options: Namespace) -> None:
    """Keep a summary current while Parquet files of catalog updates land."""
    updates = stream_rows(
        spark, options.updates_dir, UPDATE_SCHEMA, options.files_per_batch
    )
    UPDATE_TABLES[options.table].start(
        updates, options.state_dir, _build_run_options(options)
    ).awaitTermination()


def _build_run_options(options: Namespace) -> RunOptions:
    return RunOptions(options.every, options.state_partitions)


def _get_source_folders(options: Namespace) -> dict[Source, str]:
    source_folders = {
        source: path for source in SOURCES if (path := getattr(options, source.name))
    }
    if not source_folders:
        raise SystemExit(
            f"Give at least one of {', '.join(f'--{source.name}' for source in SOURCES)}."
        )
    return source_folders


def _get_report_parameters(report: Callable) -> list[inspect.Parameter]:
    """Return a report's parameters, excluding the leading Spark session and data folder."""
    return list(inspect.signature(report).parameters.values())[2:]


def _add_parser(subparsers, name: str, handler: Callable) -> ArgumentParser:
    description = inspect.getdoc(handler)
    return subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )


def _add_report_parser(subparsers, name: str, report: Callable) -> None:
    parser = _add_parser(subparsers, name, report)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help=f"write the result to FOLDER/{name} as Parquet",
    )
    parser.add_argument("--mode", **_MODE_ARGUMENT)
    for parameter in _get_report_parameters(report):
        if parameter.name == "output_dir":
            parser.add_argument(
                "--output-dir",
                metavar="FOLDER",
                required=True,
                help="where the job's tables go",
            )
        elif parameter.name != "mode":
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                nargs="+" if isinstance(parameter.default, tuple) else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="scholarspark", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        command_parser = _add_parser(commands, name, handler)
        command_parser.set_defaults(command=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    graphs_parser = add_command(
        "graphs", _graphs, "catalog_dir", "harvest_dir", "output_dir"
    )
    graphs_parser.add_argument(
        "--field", default=FIELD, help="the field of the graph by publisher"
    )
    ingest_parser = add_command("ingest", _ingest, "data_dir")
    schema_parser = add_command("schema", _schema, "delivery")
    schema_parser.add_argument(
        "--census",
        action="store_true",
        help="count the lines per path and JSON type instead",
    )
    load_json_parser = add_command("load-json", _load_json, "delivery", "output_dir")
    report_subparsers = add_command("report", _report).add_subparsers(
        dest="report", metavar="REPORT", required=True
    )
    for name, report in REPORTS.items():
        _add_report_parser(report_subparsers, name, report)
    merge_parser = add_command("merge", _merge, "delivery", "table_dir")
    merge_parser.add_argument(
        "--start-from",
        metavar="DATA_DIR",
        help="first store this folder's catalog anew",
    )

    stream_json_parser = add_command("stream-json", _stream_json)
    stream_records_parser = add_command("stream-records", _stream_records)
    stream_records_parser.add_argument("table", choices=RECORD_TABLES)
    stream_records_parser.add_argument(
        "--format", choices=("json", "parquet"), default="json"
    )
    stream_updates_parser = add_command("stream-updates", _stream_updates)
    stream_updates_parser.add_argument("table", choices=UPDATE_TABLES)
    stream_updates_parser.add_argument("updates_dir")

    for subparser in (graphs_parser, ingest_parser, load_json_parser):
        subparser.add_argument("--mode", **_MODE_ARGUMENT)
    for subparser in (ingest_parser, stream_json_parser, stream_records_parser):
        for source in SOURCES:
            subparser.add_argument(
                f"--{source.name}", metavar="FOLDER", help=f"the {source.name}'s files"
            )
    for subparser in (stream_json_parser, stream_records_parser, stream_updates_parser):
        subparser.add_argument(
            "state_dir",
            help="holds the results and the checkpoints; reuse it to resume",
        )
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '5 minutes'; without it, catch up and end",
        )
        subparser.add_argument(
            "--files-per-batch",
            metavar="N",
            type=int,
            help="default: all that are waiting",
        )
        subparser.add_argument(
            "--state-partitions", metavar="N", type=int, help="fixed by the first run"
        )
    return parser
