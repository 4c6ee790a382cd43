"""Read and process feeds: folders that continuously receive Parquet files for a raw table.

The jobs in this package accept arbitrarily late data, so no watermark could safely evict rows from Spark's state
store. They keep their state in stored tables instead, and each micro-batch reads only the partitions that it affects.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hullmark.session import new_scratch_path, scratch_scope
from hullmark.sources.stored_table import StoredTable
from hullmark.sources.tables import SCHEMAS, read_table, table_path

ARRIVAL_TIME_COLUMNS = {
    "listing_pages": "fetched_at",
    "map_positions": "received_at",
    "map_responses": "polled_at",
    "vessel_reports": "received_at",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive in ``folder`` or its subfolders, with the declared schema of the raw ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def start_job(
    feed: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``interval``, such as ``1 minute``, or with ``availableNow``.

    The checkpoint is stored in the output folder, alongside the job's tables. After a restart Spark replays the
    unfinished batch with the same batch ID, and each stored table skips IDs that it has already committed.
    A batch's intermediate tables are removed when it ends, so that they do not accumulate.
    """

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = feed.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def append_to_ledger(
    ledger: StoredTable, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, list[str]]:
    """Append a batch to the ledger of all ingested rows. Return the written rows and their partition dates.

    The batch is deduplicated first, so that duplicates do not slow down every later batch that reads those partitions.
    """
    return ledger.append(batch.distinct(), batch_id)


def record_and_deduplicate_batch(
    ledger: StoredTable, batch: DataFrame, key: str, batch_id: int
) -> tuple[DataFrame, list[str]]:
    """Record a batch with ``append_to_ledger``, but return only the rows whose ``key`` is not in an earlier batch.

    The ledger is first filtered to the batch's keys with a semi join, to avoid shuffling it when the batch is small.
    """
    appended_rows, days = append_to_ledger(ledger, batch, batch_id)
    existing_keys = (
        ledger.read(days, before_batch=batch_id)
        .select(key)
        .join(appended_rows, key, "left_semi")
    )
    return appended_rows.join(existing_keys, key, "left_anti"), days


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a raw table as a stream of ``n_batches`` or more micro-batches, to backfill a job.

    A table with enough files is read in place, oldest files first. A table with fewer files than batches is first
    copied to the shared scratch folder as smaller files, in arrival order.
    """
    folder = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    if len(df.inputFiles()) < n_batches:
        folder = new_scratch_path(spark, f"{table}-feed")
        rows_per_file = math.ceil(df.count() / n_batches)
        df.sortWithinPartitions(ARRIVAL_TIME_COLUMNS[table]).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    return read_feed(spark, folder, table, max(len(df.inputFiles()) // n_batches, 1))
