"""Approximate nearest neighbours by cross-polytope hashing.

Sign flips and Hadamard transforms turn a unit vector as a random rotation would. Its bucket
is the signed axis nearest to it; each table turns by other signs. A query looks into the
buckets of the axes nearest to itself (multiprobe), and what it finds there is ranked by the
exact inner product. How many buckets it takes is measured: a bounded sample of queries is
compared with all rows, and the probes are set to find RECALL of their neighbours.

Vectors need not have unit length: one more component gives every row the length of the
longest one, after which the nearest by angle has the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stockmart.llm.common import read_table

TABLES = 2
#: Share of the true neighbours of the sampled queries that the probes have to reach, and size of the sample.
RECALL = 0.96
SAMPLE = 128
#: Rows that one task holds at a time. A bucket with more is cut, and small ones are put together.
SHARD_ROWS = 1 << 14
#: Queries that are compared with a shard at a time.
QUERY_BLOCK = 512


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """One row per vector in double precision, with zeros after the end of shorter ones."""
    ends = vectors.offsets.to_numpy().astype(np.int64)
    values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    length = np.diff(ends)
    if (length == size).all():
        return values[ends[0] : ends[-1]].reshape(-1, size)
    out = np.zeros((len(vectors), size))
    row = np.repeat(np.arange(len(vectors)), length)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = values[ends[0] : ends[-1]]
    return out


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the number of columns is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, width // (2 * step), 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(rows, width)
        step *= 2
    return x


@dataclass
class Index:
    """What every task needs to know: sizes, the signs of each table, and where its buckets lie."""

    size: int  # components of a vector
    longest: float  # largest length of a vector
    probes: int = 0
    counts: np.ndarray | None = None  # rows by table and bucket
    first: np.ndarray | None = None  # first shard of each bucket by table
    shards: np.ndarray | None = None  # and its number of shards
    table_of: np.ndarray | None = None  # table of each shard

    @property
    def width(self) -> int:
        return 1 << self.size.bit_length()  # leaves room for the component that evens out lengths

    def turned(self, x: np.ndarray, table: int, query: bool) -> np.ndarray:
        """Nearness of each row to every signed axis: first the positive ones, then the negative ones."""
        signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, self.width))
        full = np.zeros((len(x), self.width))
        full[:, : self.size] = x
        if not query:
            full[:, self.size] = np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0))
        for flip in signs:
            full = hadamard(full * flip) / np.sqrt(self.width)
        return np.hstack([full, -full])

    def buckets(self, x: np.ndarray, table: int) -> np.ndarray:
        return self.turned(x, table, query=False).argmax(axis=1)

    def probed(self, x: np.ndarray, table: int, k: int) -> np.ndarray:
        """For each query and bucket whether it is looked into: the nearest ``probes``, and more until they hold k others."""
        order = np.argsort(-self.turned(x, table, query=True), axis=1, kind="stable")
        held = np.cumsum(self.counts[table][order], axis=1)
        needed = np.maximum((held <= k).sum(axis=1) + 1, self.probes)
        out = np.zeros(order.shape, bool)
        np.put_along_axis(out, order, np.arange(order.shape[1]) < needed[:, None], axis=1)
        return out


def best(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the k rows with the largest inner products for each query, ties to smaller ids.

    ``scores`` may be off in the last digits, and is -inf for rows that do not count. Those that could be
    among the best are summed again in a fixed order, so that equal vectors have equal scores.
    """
    last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * (np.linalg.norm(rows, axis=1).max() if len(rows) else 0)
    query, row = np.nonzero((scores >= (last - slack)[:, None]) & (scores > -np.inf))
    exact = (queries[query] * rows[row]).sum(axis=1)
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], exact[rank < k]


def _calibrated(rows: DataFrame, sample: pa.Table, index: Index, k: int) -> int:
    """Probes that reach RECALL of the true neighbours of the sampled queries."""
    if not sample.num_rows:
        return 1
    ids, queries = sample["id"].to_numpy(), matrix(sample["vector"].combine_chunks(), index.size)
    near = [np.argsort(np.argsort(-index.turned(queries, t, query=True), axis=1, kind="stable"), axis=1) for t in range(TABLES)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for batch in batches:
            other, x = batch.column(0).to_numpy(), matrix(batch.column(1), index.size)
            scores = np.where(ids[:, None] == other, -np.inf, queries @ x.T)
            query, row, score = best(scores, queries, x, other, k)
            rank = np.min([n[query, index.buckets(x, t)[row]] for t, n in enumerate(near)], axis=0)
            found = [np.concatenate(pair) for pair in zip(found, (query, other[row], score, rank))]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [f[order] for f in found]
            top = np.arange(len(order)) - np.searchsorted(found[0], found[0]) < k
            found = [f[top] for f in found]
        yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=["query", "id", "score", "rank"])

    top = rows.mapInArrow(compare, "query bigint, id bigint, score double, rank bigint").toArrow().to_pandas()
    top = top.sort_values(["score", "id"], ascending=[False, True]).groupby("query").head(k)
    return int(np.quantile(top["rank"], RECALL, method="higher")) + 1 if len(top) else 1


def _laid_out(rows: DataFrame, index: Index) -> None:
    """Count the rows of every bucket, and deal the buckets over shards of about SHARD_ROWS rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((TABLES, 2 * index.width), np.int64)
        for batch in batches:
            x = matrix(batch.column(0), index.size)
            for t in range(TABLES):
                n[t] += np.bincount(index.buckets(x, t), minlength=n.shape[1])
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n.ravel()[at])], names=["at", "n"])

    found = rows.select("vector").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(TABLES * 2 * index.width, np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    index.counts = counts.reshape(TABLES, -1)
    index.shards = np.maximum(-(-index.counts // SHARD_ROWS), 1)
    index.first, table_of = np.zeros_like(index.shards), []
    for t in range(TABLES):
        room = 0
        for b, (n, cut) in enumerate(zip(index.counts[t], index.shards[t])):
            if n > room:
                index.first[t, b] = len(table_of)
                table_of += [t] * cut
                room = SHARD_ROWS - n if cut == 1 else 0
            else:
                index.first[t, b] = max(len(table_of) - 1, 0)
                room -= n
    index.table_of = np.array(table_of)


def nearest(rows: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """(query_id, rank, <key>, score): for every row that meets ``queries`` its k nearest others found, nearest first.

    Nearness is the inner product; ties go to the smaller key. Rows take no part if their key is null
    or their vector is null, zero, or holds null or non-finite components. Shorter vectors count as if
    filled up with zeros. Rows with one key are not each other's neighbours, and count once, by the nearest.
    """
    real = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = rows.where(real & F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), queries.alias("query"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, longest = rows.agg(F.max(F.size("vector")), F.sqrt(F.max(squares))).first()
    index = Index(size or 1, longest or 1.0)
    chosen = rows.where("query").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
    index.probes = _calibrated(rows.select("id", "vector"), chosen, index, k)
    _laid_out(rows, index)
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row to its shard in each table, and every query to the shards it looks into."""
        index = shared.value
        for batch in batches:
            x, mix = matrix(batch.column(1), index.size), batch.column(3).to_numpy()
            asks = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            for t in range(TABLES):
                bucket = index.buckets(x, t)
                to, who, query = [index.first[t][bucket] + mix % index.shards[t][bucket]], [np.arange(len(x))], [np.zeros(len(x), bool)]
                one, b = np.nonzero(index.probed(x[asks], t, k))
                cut = index.shards[t][b]
                step = np.arange(cut.sum()) - np.repeat(np.cumsum(cut) - cut, cut)
                pairs = np.unique(np.stack([np.repeat(asks[one], cut), np.repeat(index.first[t][b], cut) + step], axis=1), axis=0)
                to, who, query = np.concatenate([*to, pairs[:, 1]]), np.concatenate([*who, pairs[:, 0]]), np.concatenate([*query, np.ones(len(pairs), bool)])
                for begin in range(0, len(to), 10_000):
                    part = slice(begin, begin + 10_000)
                    taken = pa.array(who[part])
                    yield pa.RecordBatch.from_arrays([pa.array(to[part]), pa.array(query[part]), batch.column(0).take(taken), batch.column(1).take(taken)], names=["shard", "query", "id", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of a shard come before the queries that look into it."""
        index, current, ids, held, bucket = shared.value, None, [], [], None
        for batch in batches:
            shard, query, key, x = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(), matrix(batch.column(3), index.size)
            cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (query[1:] != query[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shard)]):
                if shard[a] != current:
                    current, ids, held, bucket = shard[a], [], [], None
                if not query[a]:
                    ids.append(key[a:b])
                    held.append(x[a:b])
                    continue
                table = index.table_of[current]
                if bucket is None:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    bucket = index.buckets(held[0], table)
                    order = np.argsort(bucket, kind="stable")
                    ids, held, bucket = [ids[0][order]], [held[0][order]], bucket[order]
                for begin in range(a, b, QUERY_BLOCK):
                    part = slice(begin, min(b, begin + QUERY_BLOCK))
                    yield _looked_up(x[part], key[part], held[0], ids[0], bucket, index.probed(x[part], table, k), k)

    mixed = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    sent = rows.withColumn("mix", mixed).mapInArrow(spread, StructType([*StructType.fromDDL("shard bigint, query boolean, id bigint").fields, StructField("vector", rows.schema["vector"].dataType)]))
    found = sent.repartition("shard").sortWithinPartitions("shard", "query").mapInArrow(search, "query_id bigint, near bigint, score double")
    # One shuffle serves both the removal of repeats and the ranking.
    once = found.repartition("query_id").groupBy("query_id", "near").agg(F.max("score").alias("score"))
    by_score = "row_number() over (partition by query_id order by score desc, near)"
    return once.withColumn("rank", F.expr(by_score)).where(F.col("rank") <= k).select("query_id", "rank", F.col("near").alias(key), "score")


def _looked_up(queries: np.ndarray, asking: np.ndarray, rows: np.ndarray, ids: np.ndarray, bucket: np.ndarray, probed: np.ndarray, k: int) -> pa.RecordBatch:
    """The k nearest rows in the probed buckets for each query; ``rows`` are in order of their buckets."""
    scores = np.full((len(queries), len(rows)), -np.inf)
    found, begin = np.unique(bucket, return_index=True)
    for b, start, end in zip(found, begin, [*begin[1:], len(rows)]):
        who = np.flatnonzero(probed[:, b])
        scores[who, start:end] = queries[who] @ rows[start:end].T
    scores[asking[:, None] == ids] = -np.inf
    query, row, score = best(scores, queries, rows, ids, k)
    return pa.RecordBatch.from_arrays([pa.array(asking[query]), pa.array(ids[row]), pa.array(score)], names=["query_id", "near", "score"])


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
