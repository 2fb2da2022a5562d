"""Streaming jobs: restarts, replays and duplicates across batches."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockmart.plans.cleaning import CleanedTables
from stockmart.streaming import balance
from stockmart.streaming.balance import clean_movement_stream, raw_movement_stream, read_balances, stock_balance_stream


def test_balance_survives_restarts_and_duplicates(spark, small, monkeypatch):
    monkeypatch.setattr(balance, "WHOLE_EVERY", 2)
    table = pq.read_table(os.path.join(small, "inventory_movements.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    n = table.num_rows
    chunks = [table.slice(i, n // 4 + 1) for i in range(0, n, n // 4 + 1)]
    # The last file repeats rows of the first one: copies must count once.
    chunks.append(table.slice(0, 50))
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(landing, f"part-{i:03d}.parquet"))
        # A new query on the same checkpoint after every file: a stop and restart.
        q = stock_balance_stream(raw_movement_stream(spark, landing), out, checkpoint)
        q.awaitTermination()
    got = {(r.product_id, r.location_id): (r.balance, r.movements, r.last_movement_ts)
           for r in read_balances(spark, out).collect()}
    moves = CleanedTables(spark, small).distinct("inventory_movements")
    want = moves.groupBy("product_id", "location_id").agg(
        F.sum(F.coalesce("qty_delta", F.lit(0))).cast("decimal(15,2)").alias("b"),
        F.count("*").alias("n"),
        F.max("movement_ts").alias("t"),
    )
    assert got == {(r.product_id, r.location_id): (r.b, r.n, r.t) for r in want.collect()}
    # The last folders hold all pairs, so older ones are not needed.
    batches = sorted(int(name.split("=")[1]) for name in os.listdir(out) if name.startswith("batch_id="))
    assert len(batches) >= 5
    for batch in batches[-4:]:
        shutil.copytree(f"{out}/batch_id={batch}", f"{work}/last/batch_id={batch}")
    assert sorted(read_balances(spark, f"{work}/last").collect()) == sorted(read_balances(spark, out).collect())


def test_balance_reads_one_file_and_not_its_neighbours(spark, small):
    table = pq.read_table(os.path.join(small, "inventory_movements.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(table.slice(0, 200), os.path.join(folder, "inventory_movements.parquet"))
    pq.write_table(table.slice(200, 200), os.path.join(folder, "inventory_movements_backup.parquet"))
    query = (
        raw_movement_stream(spark, os.path.join(folder, "inventory_movements.parquet"))
        .writeStream.format("memory").queryName("one_file").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table("one_file").count() == 200


def test_balance_stream_sends_only_what_balances_need(spark, small):
    moves = clean_movement_stream(raw_movement_stream(spark, f"{small}/inventory_movements.parquet"))
    assert moves.isStreaming
    assert moves.columns == ["movement_id", "product_id", "location_id", "qty_delta", "movement_ts"]
