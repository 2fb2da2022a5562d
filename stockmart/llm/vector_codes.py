"""Compressed codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so results are exact and the same on every cluster. Parts
and entries, filled up with zeros to a power of two, go through a Walsh-Hadamard transform,
which multiplies squared distances by their width and moves most of a difference into the
first components. These are summed up in order of sequency (number of sign changes), and
an entry is dropped as soon as its sum exceeds the distance of one that is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import read_table, settled
from stockmart.llm.nearest_vectors import matrix

#: Parts of a vector, entries of each part's codebook, and steps in which the entries move to the mean of their parts.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: A component of one becomes this integer.
SCALE = 256
#: Larger components would make squared distances too large for 64 bits.
LARGEST = 1 << 20
#: Vectors that are compared with the codebooks at a time.
BLOCK = 4096


def sequency_transform(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, a column for each component, in order of sign changes."""
    h = np.ones((1, 1), np.int64)
    while len(h) < width:
        h = np.block([[h, h], [h, -h]])
    return h[:, np.argsort((h[1:] != h[:-1]).sum(axis=0), kind="stable")]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest of ``entries``, ties to the lower one, and its squared distance."""
    width = 1 << (parts.shape[1] - 1).bit_length()
    transform = sequency_transform(width)[: parts.shape[1]]  # rows beyond these would meet zeros
    x, y = parts @ transform, entries @ transform
    rows = np.arange(len(x))
    sums = (x[:, :1] - y[:, 0]) ** 2
    guess = sums.argmin(axis=1)
    bound = ((x - y[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for k in range(1, width):
        sums += (x[row, k] - y[entry, k]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    order = np.lexsort((entry, sums, row))
    first = order[np.searchsorted(row[order], rows)]
    return entry[first], sums[first] // width


def _parts(vectors: pa.Array, size: int) -> np.ndarray:
    """Integer components by vector, part and position within the part."""
    return np.floor(SCALE * matrix(vectors, size)).astype(np.int64).reshape(len(vectors), PARTS, size // PARTS)


def _assigned(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, errors = zip(*(nearest_entries(x[:, p], codebooks[p]) for p in range(PARTS)))
    return np.stack(codes, axis=1), np.sum(errors, axis=0)


def _moved(rows: DataFrame, codebooks: np.ndarray, size: int) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                x = _parts(batch.column(0).slice(begin, BLOCK), size)
                at = (_assigned(x, codebooks)[0] + np.arange(parts) * entries).ravel()
                np.add.at(total, at, np.concatenate([x, np.ones((*x.shape[:2], 1), np.int64)], axis=2).reshape(-1, width + 1))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], names=names)

    names = ["entry", *(f"sum_{k}" for k in range(width)), "n"]
    sums = rows.select("vector").mapInArrow(add_up, ", ".join(f"{n} bigint" for n in names)).groupBy("entry").agg(*(F.sum(n).alias(n) for n in names[1:])).toArrow()
    moved = codebooks.reshape(-1, width).copy()
    used, n = sums["entry"].to_numpy(), sums["n"].to_numpy()
    for k in range(width):
        moved[used, k] = sums[f"sum_{k}"].to_numpy() // n
    return moved.reshape(codebooks.shape)


def learn_codebooks(rows: DataFrame, size: int) -> np.ndarray:
    """Entries by part and index, from (id, vector): first the parts of the vectors with the smallest ids,
    then ROUNDS times the means of the parts next to each entry. All rows count."""
    first = rows.orderBy("id", "vector").limit(ENTRIES).toArrow()
    codebooks = _parts(first["vector"].combine_chunks(), size).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        codebooks = _moved(rows, codebooks, size)
    return codebooks


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(<key>, code, error, label_error, codebooks_sha256) for every vector.

    ``code`` has two hexadecimal digits for each part. ``error`` is the squared distance between the
    vector and what its code stands for, in units of 1 / SCALE; ``label_error`` adds it up over the rows
    with the same label, nulls together. Rows are left out if their vector is null, or holds null or
    non-finite components or any of LARGEST or more. Vectors are filled up with zeros to the length of the
    longest, and to whole parts. Repeated rows count as often as they occur.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = rows.where(usable).select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    size = -(-longest // PARTS) * PARTS
    codebooks = learn_codebooks(rows, size)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    digits = np.array([f"{n:02x}" for n in range(ENTRIES)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                part = batch.slice(begin, BLOCK)
                codes, error = _assigned(_parts(part.column(1), size), codebooks)
                text = pa.array(["".join(row) for row in digits[codes].tolist()])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), text, pa.array(error)], names=["id", "label", "code", "error"])

    types = dict(rows.dtypes)
    coded = settled(rows.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error bigint"))
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    joined = coded.join(sums, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, and how well codes stand for the vectors of each label."""
    return compress(read_table(spark, folder, "embeddings"))
