"""Exactly-once ingestion of landed movement CSV files.

New files in the landing folder are read with a fixed all-text schema,
cleaned with the batch movement rules, stamped with their file URI and
appended to the staging table through the Parquet file sink. The sink's commit
log and the query checkpoint make each file land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockmart.operators.cleaning import apply_rules
from stockmart.plans.cleaning import movement_rules
from stockmart.session import use_utc

MOVEMENT_TEXT_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in [
            "movement_id", "product_id", "location_id", "movement_type", "qty_delta",
            "ref_order_id", "ref_order_type", "movement_ts", "notes",
        ]
    ]
)


def landed_movements(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.schema(MOVEMENT_TEXT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("pathGlobFilter", "*.[cC][sS][vV]")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(landing).withColumn("raw_file_path", F.col("_metadata.file_path"))


def ingest_movement_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    follow: bool = False,
):
    """Process the files landed so far and stop; call again after new files
    land (or after a crash) to continue where the checkpoint left off. With
    ``follow`` the query is returned running, and takes files as they land."""
    use_utc(spark)
    kept = apply_rules(landed_movements(spark, landing, files_per_batch), movement_rules()).kept
    writer = kept.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table).outputMode("append")
    if follow:
        return writer.trigger(processingTime="1 second").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
