"""Live stock balance per product and location from a stream of raw movements.

Rows are cleaned with the batch rules (rejected rows are ignored), exact
duplicate rows are dropped across batches and restarts by streaming
deduplication on the movement id (rows equal in it are copies), and a stateful aggregate keeps one
row per product and location: balance, movement count and latest movement
time. Late rows count fully, so there is no watermark; the state is one row
per pair plus one key per distinct movement.

The state is kept in RocksDB on the executors' disks, so it may outgrow their memory.

Each micro-batch writes the pairs it changed into ``<output>/batch_id=<n>``,
overwriting that folder, so a batch replayed after a failure rewrites the same
files (idempotent). Every ``WHOLE_EVERY``-th batch writes all pairs, so that
``read_balances``, which keeps the newest row per pair, needs only the last folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.operators.cleaning import apply_rules
from stockmart.plans.cleaning import movement_rules
from stockmart.session import settings, use_utc, work_folder

MONEY = "decimal(15,2)"
WHOLE_EVERY = 50
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys costs another read for each row that is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def clean_movement_stream(raw: DataFrame) -> DataFrame:
    """Cleaned, de-duplicated movements of a raw movement stream, with the columns that balances need.

    Streaming deduplication sends every column of its input around, so the others are left out before it.
    """
    kept = apply_rules(raw, movement_rules()).kept.select("movement_id", "product_id", "location_id", "qty_delta", "movement_ts")
    return kept.dropDuplicates(["movement_id"])


def balances(movements: DataFrame) -> DataFrame:
    return movements.groupBy("product_id", "location_id").agg(
        F.sum(F.coalesce(F.col("qty_delta"), F.lit(0).cast(MONEY))).cast(MONEY).alias("balance"),
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.max("movement_ts").alias("last_movement_ts"),
    )


def stock_balance_stream(raw: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start the balance query on a raw movement stream; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % WHOLE_EVERY == 0:
            earlier = _written(batch.sparkSession, output, before=batch_id)
            batch = _newest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id))))
        # The folder name carries the batch id (a partition column on read).
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = (
        balances(clean_movement_stream(raw))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with settings(raw.sparkSession, STATE_STORE):  # a query keeps the settings that it was started with
        return writer.start()


def read_balances(spark: SparkSession, output: str) -> DataFrame:
    """Current balances: per pair, the row written by the latest batch."""
    return _newest(_written(spark, output))


def _written(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """Rows of the batches (before one, if given) from the last folder but one that holds all pairs; the last may be in writing."""
    log = spark.read.option("basePath", output).parquet(output)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.agg(F.max("batch_id")).first()[0] or 0
    return log.where(F.col("batch_id") >= ((newest + 1) // WHOLE_EVERY - 1) * WHOLE_EVERY - 1)


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("balance", "movements", "last_movement_ts"), F.col("batch_id"))
    return rows.groupBy("product_id", "location_id").agg(newest.alias("__r")).select(
        "product_id", "location_id", "__r.balance", "__r.movements", "__r.last_movement_ts"
    )


def raw_movement_stream(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the raw movement table at ``table``, a Parquet file or a folder of them."""
    static = spark.read.parquet(table)
    folder, _, name = table.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(static.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = static.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):  # streams read folders, so pick the file by its name
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table)


def run_stream_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Run the balance stream over the movement extract of ``folder`` to the
    end of the available data, stop, restart on the same checkpoint (which must
    add nothing), and return the balances."""
    use_utc(spark)
    work = work_folder(spark, "stock-balance")
    table = f"{folder.rstrip('/')}/inventory_movements.parquet"
    for _ in range(2):
        q = stock_balance_stream(raw_movement_stream(spark, table), f"{work}/out", f"{work}/checkpoint")
        q.awaitTermination()
    return read_balances(spark, f"{work}/out")
