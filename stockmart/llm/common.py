"""What the text operators share: folds, samples of labelled rows, and
vectorised word access over Arrow batches.

Text work runs inside ``mapInArrow``: a batch of documents is cut into slices of
bounded size, each slice is split into words once, and per-word Python runs only
over the distinct words of the slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockmart.session import work_folder

#: Text bytes that are split into words at a time. A longer document is a slice of its own.
SLICE_BYTES = 4_000_000

#: Byte tables for ``bytes.translate``; UTF-8 bytes above 0x7F stay as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LOWER_ALNUM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """``rows`` written to the shared work folder and read again.

    Like a checkpoint this ends the lineage, and joins are planned by the size of the files. A
    checkpoint keeps the estimate of its plan, which loops of joins multiply without end.
    """
    path = work_folder(rows.sparkSession, "settled")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``rows`` has a column of that name, in whatever case."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def text_columns(
    docs: DataFrame,
    fields: str,
    start: Callable[[], Callable[[pa.Array], list]],
    text: str = "text",
    most_texts: int | None = None,
) -> DataFrame:
    """``docs`` with columns computed from a text column.

    ``fields`` declares the new columns; existing columns of those names are
    replaced. ``start()`` runs once per task and returns a function from an
    Arrow array of texts to one sequence per new column. It gets at most ``most_texts`` at a
    time, for work that takes memory for every text however short.
    """
    added = StructType.fromDDL(fields)
    kept = docs.drop(*added.names)
    schema = StructType(kept.schema.fields + added.fields)
    arrow_types = [f.type for f in to_arrow_schema(added)]
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, at, most_rows=most_texts):
                values = compute(part.column(at))
                new = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, arrow_types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)

    return kept.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, *at: int, most_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most ``most_rows`` rows with about SLICE_BYTES of text each in the columns ``at``."""
    size = np.cumsum(sum(pc.fill_null(pc.binary_length(batch.column(k)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for k in at))
    begin = 0
    while begin < batch.num_rows:
        before = size[begin - 1] if begin else 0
        end = min(max(begin + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right"))), begin + (most_rows or batch.num_rows))
        yield batch.slice(begin, end - begin)
        begin = end


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Texts with every byte mapped by ``table``; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    mapped = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return pa.StringArray.from_buffers(len(texts), offsets, mapped, None, 0, texts.offset)


@dataclass
class Words:
    """Words of a slice of texts: text i has ``codes[starts[i]:starts[i + 1]]``, indexes into ``distinct``."""

    distinct: list[str]
    codes: np.ndarray
    starts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of a value given for each position."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def owner(self) -> np.ndarray:
        """For each position, the index of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space (space and 0x09 to 0x0D)."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    distinct = coded.dictionary.to_pylist()
    if "" in distinct:  # white space at an end of a text
        full = codes != distinct.index("")
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        codes = codes[full]
    return Words(distinct, codes, starts)


def most_frequent(counts: DataFrame, at_most: int) -> DataFrame:
    """The rows of (word, n) with the largest counts, as many whole steps of an eighth of a power of two as fit in ``at_most`` rows.

    The steps are summed up first, so no task has to sort what every other task sends.
    """
    step = F.floor(8 * F.log2("n"))
    room, cut = at_most, None
    for found, words in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= words
        if room < 0:
            break
        cut = found
    return counts.where(F.lit(False) if cut is None else step >= cut)


def labelled_sample(labels: DataFrame, key: str, label: str, at_most: int) -> DataFrame:
    """At most ``at_most`` rows (key, label) with a label, chosen by a hash of the key.

    The bound makes the sample safe to broadcast. Repeated keys count once, with their largest label.
    """
    return (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(label).alias(label))
        .orderBy(F.xxhash64(key), key)
        .limit(at_most)
    )
