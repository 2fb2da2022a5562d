"""CSV landing, ingestion and Parquet sinks on small files the tests write."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from stockmart.sources.csv import csv_scan, has_broken_values, ingest_directory
from stockmart.sources.sinks import append_table, overwrite_table, read_table

def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(text)
    return path


def test_csv_values_with_commas_quotes_and_nothing(spark):
    path = _file(_folder(), "notes.csv", 'id,note,extra\n1,"pipes, taps",\n2,"said ""now""",x\n3,,"  "\n')
    rows = [tuple(r)[:3] for r in csv_scan(spark, path).orderBy("id").collect()]
    assert rows == [("1", "pipes, taps", None), ("2", 'said "now"', "x"), ("3", None, "  ")]


def test_csv_line_breaks_in_values_on_request(spark):
    path = _file(_folder(), "notes.csv", 'id,note\n1,"two\nlines"\n2,one\n')
    row = csv_scan(spark, path, multi_line=True).where("id = 1").first()
    assert row.note == "two\nlines" and row.raw_file_path.endswith("/notes.csv")


def test_large_csv_file_is_read_by_several_tasks(spark):
    path = _file(_folder(), "many.csv", "id,note\n" + "".join(f"{i},{'x' * 90}\n" for i in range(60_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        read = csv_scan(spark, path)
        assert read.rdd.getNumPartitions() > 1 and read.select("id").distinct().count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_files_with_line_breaks_in_values_are_read_whole(spark):
    folder = _folder()
    plain = _file(folder, "plain.csv", 'id,note\n1,"pipes, ""two"",taps"\n2,\n"3",""\n')
    broken = _file(folder, "broken.csv", 'id,note\n1,"two\n""lines"", here"\n2,one\n')
    assert not has_broken_values(spark, plain) and has_broken_values(spark, broken)
    bronze = _folder()
    ingest_directory(spark, folder, bronze, multi_line=True)
    assert {r.note for r in read_table(spark, f"{bronze}/broken").collect()} == {'two\n"lines", here', "one"}
    assert {r.note for r in read_table(spark, f"{bronze}/plain").collect()} == {'pipes, "two",taps', None}


def test_ingest_directory_replaces_tables_and_ignores_other_files(spark):
    landing, bronze = _folder(), _folder()
    _file(landing, "pumps.csv", "id,kind\n5,hand\n6,electric\n")
    _file(landing, "valves.CSV", "id\n9\n")
    _file(landing, "pumps.csv.bak", "id\n1\n")
    os.makedirs(os.path.join(landing, "archive"))
    _file(os.path.join(landing, "archive"), "old.csv", "id\n2\n")
    for _ in range(2):
        report = ingest_directory(spark, landing, bronze)
        assert sorted((r.table_name, r.row_id) for r in report.collect()) == [("pumps", 5), ("pumps", 6), ("valves", 9)]


def test_missing_landing_folder_is_an_error(spark):
    with pytest.raises(AnalysisException):
        ingest_directory(spark, os.path.join(_folder(), "absent"), _folder())


def test_append_matches_columns_by_name(spark):
    target = os.path.join(_folder(), "table")
    first = spark.createDataFrame([(1, "a", 1.5)], "id int, code string, score double")
    overwrite_table(first, target)
    later = spark.createDataFrame([("b", 2)], "code string, id long")
    append_table(later, target)
    rows = sorted(tuple(r) for r in read_table(spark, target).collect())
    assert rows == [(1, "a", 1.5), (2, "b", None)]
    with pytest.raises(ValueError, match="colour"):
        append_table(first.withColumnRenamed("score", "colour"), target)
    overwrite_table(later.select("id", "code"), target)
    assert read_table(spark, target).columns == ["id", "code"]
