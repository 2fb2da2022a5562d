"""Language-model scores of whole texts by deleted interpolation.

The model predicts each word from the one before it. Maximum-likelihood bigram
estimates of all pairs of neighbouring words are mixed with the unigram estimates, with
a weight for each frequency bucket of the first word; expectation-maximisation learns the
weights on pairs of texts that the estimates leave out. Words that training never saw
count as one unknown word.

A score is a sum of terms of single words and of pairs. Those of the most frequent words
are broadcast as tables of fixed size; all others are looked up by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import LOWER, Words, fold, most_frequent, read_table, settled, slices, split_words, text_columns, translated, unused_name

#: Most frequent words whose counts are broadcast, and those of them whose pairs are.
TABLE_WORDS = 1 << 17
CONTEXT_WORDS = 2047
#: Steps to a power of two in which the gain of a bigram over its unigram is told apart while weights are learned.
GAIN_STEPS = 16
#: One text in so many is left out of the estimates while the mixture weights are learned.
DELETED_FOLDS = 6
END = np.int64(xxhash.xxh3_64_intdigest("\n") >> 1)


def tokens(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words, A-Z in lower case, and the 63-bit key of each distinct one. Every text ends with one more token, END."""
    words = split_words(translated(texts, LOWER))
    keys = np.fromiter((xxhash.xxh3_64_intdigest(w) >> 1 for w in words.distinct), np.int64, len(words.distinct))
    ends = words.starts[1:] + np.arange(len(texts))
    codes = np.full(len(words.codes) + len(texts), len(keys), np.int64)
    inner = np.ones(len(codes), bool)
    inner[ends] = False
    codes[inner] = words.codes
    return Words([*words.distinct, ""], codes, np.concatenate([[0], ends + 1])), np.append(keys, END)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): uses of every token of the corpus by its key."""

    def count(batches):
        for batch in batches:
            words, keys = tokens(batch.column(0))
            n = np.bincount(words.codes, minlength=len(keys))
            yield pa.RecordBatch.from_pydict({"word": keys[n > 0], "n": n[n > 0]})

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _place(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in a sorted table, -1 if it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _pairs(words: Words, keys: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position the code of the token before it, and a key of both. A text starts after an END.

    Two words of the broadcast table are known by their places ``at`` in it, which take less space than a hash when they are
    sorted and sent; ``size`` is that of the table.
    """
    before = np.concatenate([[len(keys) - 1], words.codes[:-1]])
    mix = np.uint64(0x9E3779B97F4A7C15)
    one, two = keys.astype(np.uint64)[before], keys.astype(np.uint64)[words.codes]
    key = (one * mix ^ (one >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + two * mix
    key = (key ^ (key >> np.uint64(32))) * mix
    key = ((key ^ (key >> np.uint64(29))) >> np.uint64(1)).astype(np.int64) | 1 << 62
    one, two = at[before], at[words.codes]
    return before, np.where((one >= 0) & (two >= 0), one * size + two, key)


@dataclass
class Model:
    """Tables of fixed size that every task holds."""

    total: int
    distinct: int
    words: np.ndarray  # keys of the most frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray  # row of each in ``gains``, CONTEXT_WORDS for those without
    weights: np.ndarray | None = None  # of the bigram estimate, by the power of two of the first word's count
    gains: np.ndarray | None = None  # what a pair adds to the log10 probability of its second word

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each key in the tables, -1 if it is missing, and its class."""
        at = _place(self.words, keys)
        return at, np.append(self.classes, CONTEXT_WORDS)[at]


def mixture(bucket: np.ndarray, gain: np.ndarray, uses: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weight of the bigram estimate by bucket, from left-out uses and how many times the unigram estimate it is."""
    weight, used = np.full(64, 0.5), np.bincount(bucket, uses, 64)
    for _ in range(steps):
        high = weight[bucket] * gain
        share = high / (high + 1 - weight[bucket])
        weight = np.where(used > 0, np.bincount(bucket, uses * share, 64) / np.maximum(used, 1), weight)
        weight = np.clip(weight, 0, 0.9999)
    return weight


def fit(docs: DataFrame, key: str = "doc_id") -> tuple[Model, DataFrame]:
    """The model of a corpus, and the terms (key, known, base, full) of its words and pairs. Null texts count as empty."""
    counts = settled(word_counts(docs))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, TABLE_WORDS).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    top["place"] = np.minimum(np.arange(len(top)), CONTEXT_WORDS)
    top = top.sort_values("word")
    model = Model(total, distinct, top.word.to_numpy(), top.n.to_numpy(), top.place.to_numpy())
    pairs = pair_counts(docs, key, model, counts)

    kept = F.col("n") - F.col("held")
    ratio = (total + distinct + 1) / (F.col("n_before") * (F.col("n_word") + 1.0))  # bigram over unigram estimate, for each use
    bucket = F.floor(F.log2("n_before")).cast("int")
    step = F.when(kept > 0, F.round(GAIN_STEPS * F.log2(kept * ratio * DELETED_FOLDS / (DELETED_FOLDS - 1))))
    left_out = pairs.where("held > 0").groupBy(bucket.alias("bucket"), step.alias("step")).agg(F.sum("held").alias("uses")).toArrow().to_pandas()
    gain = np.where(left_out.step.isna(), 0.0, 2.0 ** (left_out.step.fillna(0).astype(float) / GAIN_STEPS))
    model.weights = mixture(left_out.bucket.to_numpy(np.int64), gain, left_out.uses.to_numpy(float))

    weight = F.element_at(F.lit(model.weights.tolist()), bucket + 1)
    gains = pairs.withColumn("gain", F.log10(1 + weight / (1 - weight) * F.col("n") * ratio))
    frequent = gains.where("cell is not null").select("cell", "gain").toArrow()
    model.gains = np.zeros(CONTEXT_WORDS**2, np.float32)
    model.gains[frequent["cell"].to_numpy()] = frequent["gain"].to_numpy()
    none = F.lit(0.0)
    base, weight = F.log10(F.col("n") + 1), F.element_at(F.lit(model.weights.tolist()), F.floor(F.log2("n")).cast("int") + 1)
    words = counts.select((-1 - F.col("word")).alias("key"), F.lit(1).alias("known"), base.alias("base"), (base + F.log10(1 - weight)).alias("full"))
    return model, words.unionByName(gains.where("cell is null").select(F.col("pair").alias("key"), F.lit(0).alias("known"), none.alias("base"), F.col("gain").alias("full")))


def pair_counts(docs: DataFrame, key: str, model: Model, counts: DataFrame) -> DataFrame:
    """(pair, cell, n, held, n_before, n_word) of all neighbouring words: uses of the pair, those in left-out texts, and uses of each word.

    ``cell`` is the place in ``Model.gains`` of a pair of frequent words, null for others.
    Only pairs with a word beyond the broadcast tables are joined with the word counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        model = shared.value
        for batch in batches:
            for part in slices(batch, 0):
                words, keys = tokens(part.column(0))
                at, _ = model.places(keys)
                before, pair = _pairs(words, keys, at, len(model.words))
                known = np.where(at >= 0, np.append(model.counts, 0)[at], -1 - keys)  # a count, or the key to find it by
                left_out = np.repeat(part.column(1).to_numpy(zero_copy_only=False), np.diff(words.starts))
                pair, first, place, n = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
                one, two = before[first], words.codes[first]
                in_table = (at[one] >= 0) & (at[two] >= 0)
                held = np.bincount(place, left_out, len(pair)).astype(np.int64)
                columns = [pair, pa.array(known[one], mask=in_table), pa.array(known[two], mask=in_table), n, held]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def look_up(batches):
        model = shared.value
        for batch in batches:
            pair, *known = (c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns[:3])
            in_table = pair < 1 << 62
            places = np.divmod(np.where(in_table, pair, 0), max(len(model.words), 1))
            one, two = (np.append(model.classes, CONTEXT_WORDS)[at] for at in places)
            rare = ~in_table | (np.maximum(one, two) == CONTEXT_WORDS)
            counts = (np.where(in_table, np.append(model.counts, 0)[at], k) for at, k in zip(places, known))
            columns = [pair, pa.array(one * CONTEXT_WORDS + two, pa.int64(), mask=rare), *counts, *batch.columns[3:]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) if isinstance(c, np.ndarray) else c for c in columns], ["pair", "cell", *names[1:]])

    names = ["pair", "one", "two", "n", "held"]
    left_out = (F.pmod(F.xxhash64(key), F.lit(DELETED_FOLDS)) == 0).cast("int")
    found = docs.select("text", left_out.alias("held")).mapInArrow(count, ", ".join(f"{name} bigint" for name in names))
    found = found.groupBy(*names[:3]).agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
    found = settled(found.mapInArrow(look_up, ", ".join(f"{name} bigint" for name in ["pair", "cell", *names[1:]])), "zstd")
    in_table = (F.col("one") >= 0) & (F.col("two") >= 0)
    whole = found.where(in_table).withColumnsRenamed({"one": "n_before", "two": "n_word"})
    found = found.where(~in_table)
    for word, uses in (("one", "n_before"), ("two", "n_word")):
        missing = F.when(F.col(word) < 0, F.col(word)).otherwise(F.col("pair"))  # pairs with a count match nothing, and spread out
        rare = counts.select((-1 - F.col("word")).alias("_key"), F.col("n").alias("_n"))
        found = found.withColumn("_key", missing).join(rare, "_key", "left").withColumn(uses, F.coalesce("_n", word)).drop("_key", "_n", word)
    return whole.unionByName(settled(found))


def score(docs: DataFrame, model: Model, terms: DataFrame) -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score and score, as log10 probabilities.

    ``base_score`` is that of a unigram model with one added to every count. A null or
    empty text has one token, its end. Repeated rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        unknown = -np.log10(model.total + model.distinct + 1)
        base = np.log10(np.append(model.counts, 0) + 1) + unknown
        full = base + np.append(np.log10(1 - model.weights[np.log2(model.counts).astype(int)]), 0)

        def compute(texts):
            words, keys = tokens(texts)
            at, classes = model.places(keys)
            before, pair = _pairs(words, keys, at, len(model.words))
            one, two = classes[before], classes[words.codes]
            frequent = (one < CONTEXT_WORDS) & (two < CONTEXT_WORDS)
            gain = np.where(frequent, model.gains[np.where(frequent, one * CONTEXT_WORDS + two, 0)], 0.0)
            known = at[words.codes] >= 0
            rare, uses = [], []
            for a, b in zip(words.starts[:-1], words.starts[1:]):
                looked_up = np.concatenate([-1 - keys[words.codes[a:b][~known[a:b]]], pair[a:b][~frequent[a:b]]])
                key, n = np.unique(looked_up, return_counts=True)
                rare.append(key)
                uses.append(n.astype(np.int32))
            place = at[words.codes]
            return [np.diff(words.starts), words.sums(known), words.sums(base[place]), words.sums(full[place] + gain), rare, uses]

        return compute

    row, keys, uses = (unused_name(docs, name) for name in ("row", "keys", "uses"))
    fields = f"n_tokens bigint, n_known bigint, base_score double, score double, {keys} array<bigint>, {uses} array<int>"
    partly = settled(text_columns(docs, fields, start).withColumn(row, F.monotonically_increasing_id()).drop("text"), "zstd")
    # Arrays side by side take a quarter of the space of an array of pairs.
    looked_up = partly.select(F.col(row).alias("row"), F.inline(F.arrays_zip(F.col(keys).alias("key"), F.col(uses).alias("uses"))))
    added = {"n_known": "known", "base_score": "base", "score": "full"}
    sums = looked_up.join(terms, "key").groupBy("row").agg(*(F.sum(F.col("uses") * F.col(c)).alias(c) for c in added.values()))
    more = unused_name(docs, "more")
    sums = sums.select(F.col("row").alias(row), F.struct(*added.values()).alias(more))
    joined = partly.drop(keys, uses).join(sums, row, "left")
    return joined.withColumns({c: F.col(c) + F.coalesce(F.col(more)[term], F.lit(0)) for c, term in added.items()}).drop(row, more)


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, its tokens, and its log10 probability by a simple and by the full model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    model, terms = fit(docs.where(~held_out))
    return score(docs, model, terms).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
