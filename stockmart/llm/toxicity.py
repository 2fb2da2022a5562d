"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's frequency in a text is scaled by its naive Bayes log-count ratio
(how much more often it occurs in toxic than in other texts). A logistic
regression learns how far to trust ratios of each size and support, so that
n-grams seen a few times in training weigh little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import LOWER_ALNUM, Words, fold, read_table, split_words, text_columns, translated
from stockmart.llm.linear import char_ngrams, fit_logistic, sample_texts, sigmoid

SIZES = range(3, 6)
BUCKETS = 1 << 18
#: Labelled texts that a model is fitted on, at most.
TRAINING_TEXTS = 20_000
#: N-grams share a weight by their ratio and by how often training texts hold them.
RATIO_STEPS = np.array([-4, -2, -1, -0.5, 0, 0.5, 1, 2, 3, 4, 5, 6, 7])
SUPPORT_STEPS = np.array([4, 16, 64])
GROUPS = (len(RATIO_STEPS) + 1) * (len(SUPPORT_STEPS) + 1)


def _words(texts) -> Words:
    return split_words(translated(texts, LOWER_ALNUM))


def _count(sample: DataFrame) -> np.ndarray:
    """Uses of each n-gram by half of the sample and by label: an array (half, label, bucket)."""

    def count(batches):
        total = np.zeros((4, BUCKETS))
        for batch in batches:
            words = _words(batch.column(0))
            grams, owner = char_ngrams(words.distinct, SIZES, BUCKETS)
            kind = batch.column(1).to_numpy()[words.owner()]
            for k in range(4):
                uses = np.bincount(words.codes[kind == k], minlength=len(words.distinct))
                total[k] += np.bincount(grams, uses[owner], BUCKETS)
        seen = np.flatnonzero(total.any(axis=0))
        if len(seen):
            yield pa.RecordBatch.from_pydict(dict(zip(["bucket", *"abcd"], [seen, *total[:, seen]])))

    kind = (2 * F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) + F.col("label")).cast("int")
    rows = (
        sample.select("text", kind.alias("kind"))
        .mapInArrow(count, "bucket bigint, a double, b double, c double, d double")
        .groupBy("bucket")
        .agg(*(F.sum(c).alias(c) for c in "abcd"))
        .toArrow()
    )
    out = np.zeros((4, BUCKETS))
    out[:, rows["bucket"].to_numpy()] = [rows[c].to_numpy() for c in "abcd"]
    return out.reshape(2, 2, BUCKETS)


def log_count_ratios(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ratio, group) of each n-gram from its uses in texts of label 0 and 1."""
    smooth = counts + 0.5
    share = smooth / smooth.sum(axis=1, keepdims=True)
    ratio = np.log(share[1] / share[0])
    group = np.searchsorted(RATIO_STEPS, ratio) * (len(SUPPORT_STEPS) + 1) + np.searchsorted(SUPPORT_STEPS, counts.sum(axis=0), "right")
    return ratio, group


def _group_sums(sample: DataFrame, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the sample; each half is scaled by the ratios of the other one."""
    shared = sample.sparkSession.sparkContext.broadcast([log_count_ratios(c) for c in halves[::-1]])

    def start():
        def compute(rows):
            words = _words(rows)
            grams, owner = char_ngrams(words.distinct, SIZES, BUCKETS)
            out = []
            for ratio, group in shared.value:
                each = np.bincount(owner * GROUPS + group[grams], ratio[grams], len(words.distinct) * GROUPS).reshape(-1, GROUPS)
                out.append(text_means(words, each))
            return [list(out[0]), list(out[1])]

        return compute

    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    rows = (
        text_columns(sample, "first array<double>, second array<double>", start)
        .select("label", F.when(half == 0, F.col("first")).otherwise(F.col("second")).alias("x"))
        .toArrow()
    )
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
    return x, rows["label"].to_numpy()


def text_means(words: Words, each: np.ndarray) -> np.ndarray:
    """Mean over the words of each text of a row given for each distinct word; 0 for a text without words."""
    n = np.maximum(np.diff(words.starts), 1)
    out = np.zeros((len(n), each.shape[1]))
    for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:])):
        if b > a:
            out[i] = each[words.codes[a:b]].sum(axis=0)
    return out / n[:, None]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", at_most: int = TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """(weight by n-gram bucket, intercept) learned from at most ``at_most`` labelled documents.

    Without texts of both labels every weight is 0, and the score is the share of label 1.
    """
    sample = sample_texts(docs, labels.withColumn("label", F.col(label).cast("int")), "doc_id", "label", at_most)
    counts = _count(sample)
    if not counts.sum(axis=(0, 2)).all():
        share = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return np.zeros(BUCKETS), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    x, y = _group_sums(sample, counts)
    weights = fit_logistic(x, y)
    ratio, group = log_count_ratios(counts.sum(axis=0))
    return weights[group] * ratio, float(weights[-1])


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    Null texts, and texts without words, get the score of a text with no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        weights, intercept = shared.value

        def compute(texts):
            words = _words(texts)
            grams, owner = char_ngrams(words.distinct, SIZES, BUCKETS)
            each = np.bincount(owner, weights[grams], len(words.distinct))
            return [sigmoid(intercept + words.sums(each[words.codes]) / np.maximum(np.diff(words.starts), 1))]

        return compute

    return text_columns(docs, "score double", start, text)


def run_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Per document: whether it was held out of training, its toxicity score and the prediction."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return score(docs, fit(docs, labels)).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
