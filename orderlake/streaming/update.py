"""The incremental counterpart of the full refresh: keeps all tables up to date from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.joins import skew_safe_join
from orderlake.plans.adoption import ADOPTED_LOAD, migrate_refresh_to_first_load
from orderlake.plans.bronze import to_bronze_rows, check_file_ids, landed_files
from orderlake.plans.file_loads import APPENDED_ORDERS, LOADED_FILES, load_new_files
from orderlake.plans.gold import summarize_orders
from orderlake.plans.order_loads import load_orders
from orderlake.sources.landing import read_lines_stream, with_reading_order
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import ORDER_SUMMARY
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.runner import start
from orderlake.streaming.text import STREAMED_LINES


def update_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load newly landed files through bronze, silver, the star schema and gold without rereading older text.

    Apart from surrogate keys, the resulting tables match a full refresh of all files.
    Every step is idempotent, so a batch that fails at any point can be retried.
    Files already loaded by a full refresh are skipped.
    """
    migrate_refresh_to_first_load(warehouse, STREAMED_LINES)
    propagated_loads = warehouse.journal("updates")
    # Initialize the single-row summary so that it exists before the first file lands.
    if not warehouse.exists(ORDER_SUMMARY):
        warehouse.overwrite(
            ORDER_SUMMARY, summarize_orders(warehouse.read(APPENDED_ORDERS))
        )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        incoming_df = to_bronze_rows(with_reading_order(lines_df))
        refreshed_files_df = warehouse.read_partition(
            LOADED_FILES, ADOPTED_LOAD
        ).selectExpr("file_path AS source_file")
        new_lines_df = skew_safe_join(
            incoming_df, refreshed_files_df, ["source_file"], "left_anti", ["line_no"]
        )
        warehouse.replace_partition(STREAMED_LINES, batch_id, new_lines_df)
        bronze_df = warehouse.read_partition(STREAMED_LINES, batch_id)
        files_df = materialize(landed_files(bronze_df))
        same_id_files_df = warehouse.read(LOADED_FILES).join(
            files_df, "file_id", "left_semi"
        )
        check_file_ids(
            files_df.union(same_id_files_df.select(files_df.columns)), "file_path"
        )
        latest_load_no = load_new_files(warehouse, files_df, bronze_df)
        for load_no in range(propagated_loads.last_number() + 1, latest_load_no + 1):
            load_orders(
                warehouse,
                warehouse.read_partition(APPENDED_ORDERS, load_no),
                load_no,
                replaces=False,
            )
            propagated_loads.record(load_no)

    return start(
        warehouse,
        APPENDED_ORDERS,
        read_lines_stream(warehouse.spark, landing_dir, files_per_batch),
        process_batch,
        every,
    )
