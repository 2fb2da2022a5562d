"""CSV landing folders.

``csv_scan`` reads one headed CSV extract and records each row's source file.
``ingest_directory`` loads every ``*.csv`` file of a landing folder (any letter
case, not recursive) into one raw table per file stem, replacing earlier loads.
Values are read as text; parsing is the cleaning jobs' business, which avoids a
schema-inference pass over the data.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_GLOB = "*.[cC][sS][vV]"
#: A quoted value that starts and ends on one line, with what comes before it.
QUOTED_VALUE = '(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    infer_schema: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV and add ``raw_file_path``, the full URI of each row's file.

    Without a schema every column is text. Large files are read by several tasks;
    ``multi_line`` allows line breaks inside quoted values, at one task per file.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("inferSchema", infer_schema)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path if isinstance(path, str) else list(path))
    return df.withColumn("raw_file_path", F.col("_metadata.file_path"))


def has_broken_values(spark: SparkSession, path: str | Sequence[str]) -> bool:
    """Whether a value may hold a line break: some line has a quote outside its whole quoted values."""
    lines = spark.read.text(path if isinstance(path, str) else list(path)).where(F.col("value").contains('"'))
    return not lines.where(F.regexp_replace("value", QUOTED_VALUE, "$1").contains('"')).isEmpty()


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """URIs of the CSV files directly inside ``folder`` (any letter case).

    Uses the ``binaryFile`` source without reading file contents. A missing
    folder raises, as a landing folder that does not exist is a setup error.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", CSV_GLOB)
        .option("recursiveFileLookup", False)
        .load(folder)
        .select("path")
    )
    return sorted(r.path for r in listing.collect())


def file_stem(uri: str) -> str:
    name = posixpath.basename(uri)
    return name[: name.rfind(".")] if "." in name else name


def ingest_directory(spark: SparkSession, landing: str, bronze: str, multi_line: bool = False) -> DataFrame:
    """Load each landing CSV into ``<bronze>/<stem>`` (Parquet, overwritten).

    Files sharing a stem (``a.csv`` and ``a.CSV``) form one table. Returns the
    load report, one row per loaded row: ``table_name``, ``row_id`` (the row's
    first column) and ``raw_file_path``, read back from the written tables.

    With ``multi_line``, values may hold line breaks. Only the tables that have
    such values are read at one task per file; several tasks share other files.
    """
    files = list_csv_files(spark, landing)
    by_stem: dict[str, list[str]] = {}
    for uri in files:
        by_stem.setdefault(file_stem(uri), []).append(uri)
    report = None
    for stem in sorted(by_stem):
        target = f"{bronze.rstrip('/')}/{stem}"
        broken = multi_line and has_broken_values(spark, by_stem[stem])
        csv_scan(spark, by_stem[stem], multi_line=broken).write.mode("overwrite").parquet(target)
        loaded = spark.read.parquet(target)
        first = loaded.columns[0]
        part = loaded.select(
            F.lit(stem).alias("table_name"),
            F.col(first).try_cast("long").alias("row_id"),
            F.col("raw_file_path"),
        )
        report = part if report is None else report.unionByName(part)
    if report is None:
        return spark.createDataFrame([], "table_name string, row_id bigint, raw_file_path string")
    return report
