"""Build, maintain and query a warehouse of car orders."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.assistant.client import NAME_SETTING, URL_SETTING, ChatClient
from orderlake.assistant.drafting import ask
from orderlake.jobs import JOBS
from orderlake.operators.extraction import LENIENT_FIELDS, override_patterns
from orderlake.plans import (
    compaction,
    corrections,
    file_loads,
    members,
    order_loads,
    reprocessing,
)
from orderlake.plans.dimensions import DIMENSIONS, upsert_members
from orderlake.plans.refresh import STAGES, refresh_warehouse, count_table_rows
from orderlake.session import build_session, tune_shuffle_partitions
from orderlake.sources.datasets import (
    CAR_ORDERS,
    FEED_FILES,
    FEED_LINES,
    MODEL_REPLIES,
    ORDER_NOTES,
)
from orderlake.sources.filesystem import total_bytes
from orderlake.sources.tables import CLEAN_ORDERS, Table
from orderlake.sources.warehouse import (
    CATALOG_SETTING,
    FORMAT_SETTING,
    ROOT_SETTING,
    Warehouse,
)
from orderlake.streaming import monitors, orders, text
from orderlake.streaming.update import update_warehouse

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_FILE_LOADS = {"append": file_loads.load_new_files, "replace": file_loads.merge_uploads}

_STREAMS = {
    "records": (FEED_LINES, text.segment_lines),
    "clean-orders": (ORDER_NOTES, orders.clean_notes),
    "facts": (CAR_ORDERS, orders.append_facts),
    "brands": (CAR_ORDERS, orders.track_brands),
    "daily-kpis": (ORDER_NOTES, monitors.track_daily_kpis),
    "reply-outcomes": (MODEL_REPLIES, monitors.track_reply_outcomes),
}

_OPTION_SETTINGS = {
    "warehouse": ROOT_SETTING,
    "format": FORMAT_SETTING,
    "catalog": CATALOG_SETTING,
    "model_url": URL_SETTING,
    "model_name": NAME_SETTING,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="root folder of the tables"
        )
        subparser.add_argument("--format", help="table format (default: parquet)")
        subparser.add_argument(
            "--catalog", help="catalog to publish tables in (default: the session's)"
        )
        return subparser

    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    run_parser = add_command("run", _run, needs_warehouse=False)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name shown by `orderlake jobs`"
    )
    run_parser.add_argument(
        "data_dir", help="folder with the input datasets, or the root of a warehouse"
    )
    run_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for models: the first day that they do not learn from",
    )
    run_parser.add_argument(
        "--seed", type=int, help="for review_sample: which sample to draw"
    )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument("landing_dir", help="folder with the text files")
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the finished tables of the last refresh",
    )
    refresh_parser.add_argument("--stop-after", choices=STAGES)

    load_files_parser = add_command("load-files", _load_files)
    load_files_parser.add_argument(
        "data_dir", help="folder with feed_files and feed_lines"
    )
    load_files_parser.add_argument(
        "--resent",
        choices=_FILE_LOADS,
        default="append",
        help="what a path sent again does",
    )

    deliver_parser = add_command("deliver", _apply_delivery)
    deliver_parser.add_argument(
        "--withdrawn",
        help="Parquet file or folder with the order_key of orders to remove",
    )
    for subparser in (add_command("load-orders", _load_orders), deliver_parser):
        subparser.add_argument("data_dir", help="folder whose car_orders are the load")
        subparser.add_argument("--load-no", type=int, required=True)

    add_command("load-notes", _load_notes).add_argument(
        "data_dir", help="folder with order_notes"
    )
    pattern_group = add_command("reprocess", _reprocess).add_mutually_exclusive_group(
        required=True
    )
    pattern_group.add_argument(
        "--pattern",
        nargs=2,
        action="append",
        metavar=("FIELD", "REGEX"),
        help="may be repeated",
    )
    pattern_group.add_argument(
        "--lenient",
        action="store_true",
        help="also read dates and places written in other ways",
    )

    merge_parser = add_command("merge-members", _merge_members)
    merge_parser.add_argument("dimension", choices=_DIMENSIONS)
    merge_parser.add_argument(
        "mapping", help="Parquet file or folder with members and their usual_<column>"
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", help="such as silver.fact_orders")
    compact_parser.add_argument(
        "--below",
        type=int,
        required=True,
        help="the first load or batch to leave alone",
    )
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=compaction.ROWS_PER_FILE
    )

    update_parser = add_command("update", _update)
    update_parser.add_argument("landing_dir", help="folder in which text files arrive")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=["bronze", *_STREAMS])
    stream_parser.add_argument(
        "inbox", help="folder in which files arrive: text for bronze, otherwise Parquet"
    )
    for subparser in (update_parser, stream_parser):
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        subparser.add_argument("--files-per-batch", type=int)

    add_command("flush-records", _flush_records)

    add_command("release-held", _release_quarantined).add_argument(
        "--accept",
        nargs="+",
        default=[],
        choices=_DIMENSIONS,
        help="dimensions that first take on the held orders' members",
    )

    ask_parser = add_command("ask", _ask)
    ask_parser.add_argument("question")
    for subparser in (run_parser, ask_parser):
        subparser.add_argument(
            "--model-url",
            required=subparser is ask_parser,
            help="a chat-completions endpoint",
        )
        subparser.add_argument("--model-name", required=subparser is ask_parser)
        subparser.add_argument(
            "--output",
            help="new folder for the full result as Parquet (default: show its first rows)",
        )
    return parser


def _get_session(options: Namespace, input_dir: str | None = None) -> SparkSession:
    overrides = {
        setting: getattr(options, option, None)
        for option, setting in _OPTION_SETTINGS.items()
    }
    spark = build_session(
        settings={setting: value for setting, value in overrides.items() if value}
    )
    if input_dir:
        tune_shuffle_partitions(spark, total_bytes(spark, input_dir))
    return spark


def _get_warehouse(options: Namespace, input_dir: str | None = None) -> Warehouse:
    return Warehouse.of_session(_get_session(options, input_dir))


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_jobs(_options: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a job on a data directory."""
    job = JOBS[options.job]
    job_kwargs = {
        name: value
        for name in ("cutoff", "seed")
        if (value := getattr(options, name)) is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{min(unsupported)}.")
    _write_or_show(
        job(_get_session(options, options.data_dir), options.data_dir, **job_kwargs),
        options,
    )


def _refresh(options: Namespace) -> None:
    """Rebuild all nine tables from a directory of text files."""
    warehouse = _get_warehouse(options, options.landing_dir)
    refresh_warehouse(
        warehouse, options.landing_dir, options.resume, options.stop_after
    )
    count_table_rows(warehouse).show(truncate=False)


def _load_files(options: Namespace) -> None:
    """Load orders from newly landed files into the clean orders table."""
    warehouse = _get_warehouse(options, options.data_dir)
    files, lines = (
        dataset.read(warehouse.spark, options.data_dir)
        for dataset in (FEED_FILES, FEED_LINES)
    )
    print(f"Finished load {_FILE_LOADS[options.resent](warehouse, files, lines)}.")


def _load_orders(options: Namespace) -> None:
    """Apply one load of clean orders to the star schema and the gold tables."""
    warehouse = _get_warehouse(options, options.data_dir)
    orders_df = CAR_ORDERS.read(warehouse.spark, options.data_dir)
    for target, apply_load in (
        ("Star schema", order_loads.load_facts),
        ("Gold tables", order_loads.load_gold),
    ):
        outcome = (
            "applied"
            if apply_load(warehouse, orders_df, options.load_no)
            else "was applied before"
        )
        print(f"{target}: load {options.load_no} {outcome}.")


def _apply_delivery(options: Namespace) -> None:
    """Apply order inserts, updates and deletes to silver, the star schema and the gold tables."""
    warehouse = _get_warehouse(options, options.data_dir)
    orders_df = CAR_ORDERS.read(warehouse.spark, options.data_dir)
    withdrawn_keys = (
        warehouse.spark.read.parquet(options.withdrawn) if options.withdrawn else None
    )
    is_new = corrections.apply_delivery(
        warehouse, orders_df, options.load_no, withdrawn_keys
    )
    print(
        f"Delivery {options.load_no} {'applied' if is_new else 'was applied before'}."
    )


def _load_notes(options: Namespace) -> None:
    """Build the star schema and the gold tables from order messages, retaining the raw text."""
    warehouse = _get_warehouse(options, options.data_dir)
    reprocessing.load_notes(
        warehouse, ORDER_NOTES.read(warehouse.spark, options.data_dir)
    )


def _reprocess(options: Namespace) -> None:
    """Reprocess the messages stored by `load-notes` with different extraction patterns."""
    fields = (
        LENIENT_FIELDS if options.lenient else override_patterns(dict(options.pattern))
    )
    reprocessing.reprocess(_get_warehouse(options, options.warehouse), fields)


def _merge_members(options: Namespace) -> None:
    """Merge dimension members into their canonical members and update the fact table's foreign keys."""
    warehouse = _get_warehouse(options)
    mapping = warehouse.spark.read.parquet(options.mapping)
    print(
        f"Retired {members.merge_members(warehouse, _DIMENSIONS[options.dimension], mapping)} members."
    )


def _compact(options: Namespace) -> None:
    """Compact a table's old partitions and list the directories that are no longer referenced."""
    warehouse = _get_warehouse(options)
    table = warehouse.as_stored(Table(options.table, schema=""))
    for obsolete_dir in compaction.compact(
        warehouse, table, options.below, options.rows_per_file
    ):
        print(obsolete_dir)


def _update(options: Namespace) -> None:
    """Incrementally update all tables from the files that have landed since the last update."""
    warehouse = _get_warehouse(options)
    update_warehouse(
        warehouse, options.landing_dir, options.every, options.files_per_batch
    ).awaitTermination()
    count_table_rows(warehouse).show(truncate=False)


def _stream(options: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    warehouse = _get_warehouse(options)
    if options.name == "bronze":
        query = text.ingest_landing_folder(
            warehouse, options.inbox, options.every, options.files_per_batch
        )
    else:
        dataset, job = _STREAMS[options.name]
        query = job(
            warehouse,
            dataset.watch(warehouse.spark, options.inbox, options.files_per_batch),
            options.every,
        )
    query.awaitTermination()


def _release_quarantined(options: Namespace) -> None:
    """Move orders quarantined by the `facts` stream into the fact table if their dimension members now exist."""
    warehouse = _get_warehouse(options)
    for dimension in DIMENSIONS:
        if dimension.name in options.accept:
            upsert_members(warehouse, dimension, warehouse.read(orders.HELD_ORDERS))
    print(f"Released {orders.release_held(warehouse)} orders.")


def _flush_records(options: Namespace) -> None:
    """Flush trailing unterminated records after the `records` stream has permanently stopped."""
    text.flush_records(_get_warehouse(options))


def _ask(options: Namespace) -> None:
    """Answer a question by running model-generated SQL against the clean orders."""
    warehouse = _get_warehouse(options)
    warehouse.publish(CLEAN_ORDERS)
    if warehouse.catalog:
        warehouse.spark.catalog.setCurrentCatalog(warehouse.catalog)
    statement, result = ask(
        warehouse.spark, options.question, ChatClient.of_session(warehouse.spark)
    )
    print(statement)
    _write_or_show(result, options)
