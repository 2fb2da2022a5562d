"""Spelling variants: words of a corpus that differ by one letter, and the common form of rare ones.

Two words are near if one inserted, deleted or replaced code point turns one into the
other. Their multisets of letters, seen as binary vectors, then differ in at most two
places: one if the lengths differ, two if not. Letters are dealt over LETTER_PARTS parts;
leaving out each choice of parts that could hold the differences gives the signatures of
a word, and near words share at least one of them (partition and enumerate). As the
change lies in one third of the word, each signature also holds the other two thirds.
Words with a common signature are joined and compared exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.llm.common import settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A run of letters of the Latin alphabets of western Europe, A-Z already in lower case.
RUN = "[a-zÀ-ÿ]+"
LETTER_PARTS = 3
SEGMENTS = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` and ``word``, one row for each run of letters in a text. A null text has none."""
    others = [c for c in docs.columns if c not in (text, "word")]
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(RUN), F.lit(0))
    return docs.select(*others, F.explode(runs).alias("word"))


def _letter_sums(words: list[str]) -> np.ndarray:
    """For each word and part of the letters, the sum of the hashes of its letters in that part.

    The second e of a word is another letter than the first.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), size)
    order = np.lexsort((letters, owner))
    letters = letters[order]
    at = np.arange(len(letters))
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    hashed = (letters + (nth.astype(np.uint64) << np.uint64(32))) * _MIX
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    sums = np.zeros((len(words), LETTER_PARTS), np.uint64)
    np.add.at(sums, (owner, (hashed % np.uint64(LETTER_PARTS)).astype(np.int64)), hashed)
    return sums


def _around(word: str, segment: int, length: int) -> int:
    """Hash of a word without one of its segments, cut as a word of ``length`` is."""
    begin, rest = length * segment // SEGMENTS, length - length * (segment + 1) // SEGMENTS
    return xxhash.xxh3_64_intdigest(f"{segment} {length} {word[:begin]}\n{word[len(word) - rest:]}")


def signatures(words: DataFrame, longer: bool) -> DataFrame:
    """``words`` with ``signature``, a row for each: those that a word shares with near words of its
    length, and with longer ones, or if ``longer``, with shorter ones."""

    def compute(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            if not texts:
                continue
            sums = _letter_sums(texts)
            whole = sums.sum(axis=1)
            found = []
            for left_out, shorter_by in ((2, 0), (1, int(longer))):
                around = [np.fromiter((_around(w, k, len(w) - shorter_by) for w in texts), np.uint64, len(texts)) for k in range(SEGMENTS)]
                for parts in combinations(range(LETTER_PARTS), left_out):
                    kept = (whole - sums[:, list(parts)].sum(axis=1) + np.uint64(17 * left_out + sum(parts))) * _MIX
                    found += [(kept ^ (kept >> np.uint64(29))) * _MIX + a for a in around]
            keys = np.stack(found, axis=1).view(np.int64)
            rows = pa.array(np.repeat(np.arange(len(texts)), keys.shape[1]))
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns), pa.array(keys.ravel())], names=[*batch.schema.names, "signature"])

    return words.mapInArrow(compute, ", ".join([*(f"{n} {t}" for n, t in words.dtypes), "signature bigint"]))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two near words of ``counts`` (word, n), in both directions."""
    one = signatures(counts.select("word", "n"), longer=False)
    two = signatures(counts.select("word", "n"), longer=True).toDF("near", "near_n", "signature")
    once = (F.length("word") < F.length("near")) | (F.length("word") == F.length("near")) & (F.col("word") < F.col("near"))
    # Checked inside the join, so that it puts out near words only.
    pairs = one.join(two, (one.signature == two.signature) & once & (F.levenshtein("word", "near", 1) == 1)).drop("signature").distinct()
    ends = [F.struct(F.col(a).alias("word"), F.col(f"{b}n").alias("n"), F.col(c).alias("near"), F.col(f"{d}n").alias("near_n")) for a, b, c, d in (("word", "", "near", "near_"), ("near", "near_", "word", ""))]
    return pairs.select(F.inline(F.array(*ends)))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that following (word, form) leads to.

    Each step leads to a more frequent word, so there are no circles, and every pass doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("root", "further")
        moved = settled(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        roots = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The words of a corpus with the form that each is a variant of.

    ``words`` has a row, with column ``word``, for each use. Words of ``min_length`` code points
    and ``min_count`` uses or more are returned: ``n`` uses, ``n_near`` near words, and as ``form``
    the most frequent of these (ties: the smallest) if it has ``times`` as many uses, with its
    uses in ``form_n``. ``root`` is where following the forms ends, the word itself without one.
    Nulls are no words; an empty table gives no rows.
    """
    counts = settled(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = settled(near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    common = -F.col("best.n") >= times * F.col("n")
    found = settled(
        counts.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
