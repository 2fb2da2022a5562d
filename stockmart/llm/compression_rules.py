"""Quality rules from compression: text that repeats itself compresses far too
well, noise hardly at all.

A zstandard ratio (bytes over compressed bytes) is taken of the whole text and of
every chunk of fixed size. Ratios rise with length, so each is held against the
median of all texts of its length.
Plain counts of words, symbols, repeated lines and repeated phrases are taken in
the same pass.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import Words, read_table, split_words, text_columns

#: What is expected before any text of a length is seen: up to so many bytes, lowest and highest ratio of ordinary text.
BANDS = [
    (100, 0.4, 2.2),
    (300, 0.85, 2.6),
    (1_000, 1.15, 3.0),
    (3_000, 1.4, 3.5),
    (10_000, 1.5, 4.0),
    (30_000, 1.5, 4.5),
    (float("inf"), 1.5, 5.0),
]
#: The expected limits of a length count as so many different texts beside those that are of that length.
EXPECTED_TEXTS = 3
#: Lengths that have limits, as powers of two.
LENGTHS = range(48)
#: A ratio may be so many spreads from the median; a spread is the range of the middle half, or this share of the median if that is more.
SPREADS = 3
LEAST_SPREAD = 0.04
CHUNK_BYTES = 4096
#: Share of a text's chunks that may have an unusual ratio.
BAD_CHUNKS = 0.25
LEVEL = 3
SYMBOLS = "#*$%&|<>"

COLUMNS = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
ratio double, n_chunks bigint, n_bad_chunks bigint, usual_ratio boolean"""


@dataclass
class Usual:
    """Median and spread of the ratios at some lengths, in order, as powers of two."""

    length: list[float]
    median: list[float]
    spread: list[float]

    def holds(self, size: int, ratio: float) -> bool:
        """Whether texts of this size have such ratios; lengths between two known ones lie on a line."""
        middle, spread = (np.interp(math.log2(size), self.length, y) for y in (self.median, self.spread))
        return bool(abs(ratio - middle) <= SPREADS * spread)


def blended(seen: dict[int, tuple[int, float, list[float]]]) -> Usual:
    """The usual ratios by length, from (texts, mean length, quartiles of their ratios) for some powers of two.

    The more texts are of a length, the less the expected limits count there.
    """
    rows = []
    for step in LENGTHS:
        _, low, high = BANDS[bisect_left(BANDS, (2**step,))]
        n, length, (first, middle, third) = seen.get(step, (0, step + 0.5, [0.0] * 3))
        share = n / (n + EXPECTED_TEXTS)
        spread = max(third - first, LEAST_SPREAD * middle)
        rows.append((length, share * middle + (1 - share) * (low + high) / 2, share * spread + (1 - share) * (high - low) / 2 / SPREADS))
    return Usual(*(list(column) for column in zip(*rows)))


def _ratios(texts: pa.Array) -> list[tuple[int, float | None, list[float]]]:
    """Size of each text, its ratio, and those of its chunks; the last one ends with the text and may overlap the one before."""
    compress = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress
    out = []
    for value in texts:
        data = memoryview(value.as_buffer()) if value.is_valid else memoryview(b"")
        ends = [*range(CHUNK_BYTES, len(data), CHUNK_BYTES), len(data)] if len(data) >= CHUNK_BYTES else []
        chunks = [CHUNK_BYTES / len(compress(data[e - CHUNK_BYTES : e])) for e in ends]
        out.append((len(data), len(data) / len(compress(data)) if len(data) else None, chunks))
    return out


def usual_ratios(docs: DataFrame, text: str = "text") -> tuple[Usual, Usual]:
    """The usual ratios of whole texts and of chunks. Copies of a text count once, and its chunks by their middle ratio."""

    def read(batches):
        for batch in batches:
            found = _ratios(batch.column(0))
            rows = [(False, size, ratio) for size, ratio, _ in found if size]
            rows += [(True, size, sorted(chunks)[len(chunks) // 2]) for size, _, chunks in found if chunks]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.bool_(), pa.int64(), pa.float64()))], ["chunk", "size", "ratio"])

    length = F.log2(F.when(F.col("chunk"), CHUNK_BYTES).otherwise(F.col("size")))
    steps = (
        docs.select(text)
        .mapInArrow(read, "chunk boolean, size bigint, ratio double")
        .distinct()
        .groupBy("chunk", F.floor(length).alias("step"))
        .agg(F.count("*").alias("n"), F.avg(length).alias("length"), F.percentile_approx("ratio", [0.25, 0.5, 0.75]).alias("q"))
        .collect()
    )
    return tuple(blended({r.step: (r.n, r.length, r.q) for r in steps if r.chunk == chunk}) for chunk in (False, True))


def repeated_phrase_words(words: Words) -> np.ndarray:
    """Per text, the words inside three-word windows that occur at least twice in it."""
    codes, owner = words.codes.astype(np.uint64), words.owner()
    inside = np.zeros(len(codes), bool)
    if len(codes) >= 3:
        mix = np.uint64(0x9E3779B97F4A7C15)
        key = ((codes[:-2] * mix ^ codes[1:-1]) * mix ^ codes[2:]) * mix ^ owner[2:].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        at = np.flatnonzero(owner[:-2] == owner[2:])
        at = at[np.argsort(key[at], kind="stable")]
        a, b = at[:-1], at[1:]
        same = (owner[a] == owner[b]) & (codes[a] == codes[b]) & (codes[a + 1] == codes[b + 1]) & (codes[a + 2] == codes[b + 2])
        first = np.concatenate([a[same], b[same]])
        for step in range(3):
            inside[first + step] = True
    return words.sums(inside)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    full = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    key = (owner.astype(np.int64) << 32 | codes)[full[codes]]
    distinct = np.unique(key) >> 32
    return np.bincount(key >> 32, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol and repetition counts, and compression ratios.

    Words lie between ASCII white space. Null and empty texts have zero counts and a null ratio.
    ``usual_ratio`` and ``n_bad_chunks`` compare the ratios with those of all ``docs``.
    """
    whole, part = usual_ratios(docs, text)

    def start():
        def compute(texts):
            filled = pc.fill_null(texts.cast(pa.string()), "")
            words = split_words(filled)
            chars = np.fromiter(map(len, words.distinct), np.int64, len(words.distinct))
            symbols = sum(pc.count_substring(filled, s).to_numpy().astype(np.int64) for s in SYMBOLS)
            counts = [np.diff(words.starts), words.sums(chars[words.codes]), symbols, repeated_lines(filled)]
            found = _ratios(texts)
            bad = [sum(not part.holds(CHUNK_BYTES, r) for r in chunks) for _, _, chunks in found]
            usual = [size > 0 and whole.holds(size, ratio) for size, ratio, _ in found]
            return [*counts, repeated_phrase_words(words), [f[1] for f in found], [len(f[2]) for f in found], bad, usual]

        return compute

    return text_columns(docs, COLUMNS, start, text)


def judge(measured: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measured texts with ``base_failed`` (too short, or mostly repeated phrases) and ``kept``.

    A text is kept if it passes these, its ratio is usual for its size, and at
    most BAD_CHUNKS of its chunks have an unusual one.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    chunks = F.col("n_bad_chunks") <= BAD_CHUNKS * F.col("n_chunks")
    return measured.withColumns({"base_failed": failed, "kept": ~failed & F.col("usual_ratio") & chunks})


def run_compression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measure(docs)).select("doc_id", *counts, "base_failed", "kept", "ratio", "n_chunks", "n_bad_chunks")
