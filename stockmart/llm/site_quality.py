"""Document quality from the text itself and from the site it came from.

A classifier gives each text a probability of being good. Grouped sums of it tell
how good hosts, and paths within them, are: hierarchical empirical Bayes shrinks a
path with few documents toward its host and a host toward all documents. The
site's odds then shift the document's own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import read_table, settled, split_words, text_columns, unused_name
from stockmart.llm.linear import fit_logistic, sample_texts, sigmoid
from stockmart.llm.toxicity import text_means

#: Labelled texts that the classifier is fitted on, at most.
TRAINING_TEXTS = 20_000
#: Groups of characters whose number per word is a feature.
CHARACTERS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"-", "!", "#*$%&", "|<>{}[]\\^~=", "/_@"]
#: Weight of one group's own documents is at most n : PRIOR_LIMITS[1] and at least n : PRIOR_LIMITS[0] against what it is shrunk to.
PRIOR_LIMITS = (5.0, 1e6)

_KIND = np.zeros(128, np.int64)
for _i, _group in enumerate(CHARACTERS):
    _KIND[[ord(c) for c in _group]] = _i + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: characters of each group per word, word length, and how far words repeat."""
    words = split_words(texts.fill_null(""))
    n = len(words.distinct)
    size = np.fromiter(map(len, words.distinct), np.int64, n)
    chars = np.frombuffer("".join(words.distinct).encode("utf-32-le", "surrogatepass"), "<u4")
    kind = np.where(chars < 128, _KIND[np.minimum(chars, 127)], 0)
    width = len(CHARACTERS) + 1
    each = np.bincount(np.repeat(np.arange(n), size) * width + kind, minlength=n * width).reshape(n, width)
    each = np.minimum(np.hstack([each[:, 1:], size[:, None]]), 20)
    count = np.diff(words.starts)
    same = np.concatenate([[False], (words.codes[1:] == words.codes[:-1])]) if len(words.codes) else np.zeros(0, bool)
    owner = words.owner()
    same[1:] &= owner[1:] == owner[:-1]
    key = np.unique(owner << 32 | words.codes) >> 32
    distinct = np.bincount(key, minlength=len(count)) / np.sqrt(np.maximum(count, 1))
    return np.hstack([text_means(words, each), (words.sums(same) / np.maximum(count, 1))[:, None], distinct[:, None], np.log1p(count)[:, None]])


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", at_most: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights of a logistic regression on ``features``, intercept last, from at most ``at_most`` labelled documents."""
    sample = sample_texts(docs, labels.withColumn("label", F.col(label).cast("int")), "doc_id", "label", at_most)
    rows = text_columns(sample, "x array<double>", lambda: lambda texts: [list(features(texts))]).select("label", "x").toArrow()
    if not rows.num_rows:
        return np.zeros(features(pa.array([""])).shape[1] + 1)
    return fit_logistic(rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1), rows["label"].to_numpy())


def text_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``text_score``, the classifier's probability that the text is good; null counts as empty."""
    return text_columns(docs, "text_score double", lambda: lambda texts: [sigmoid(features(texts) @ weights[:-1] + weights[-1])], text)


def _prior_strength(groups: DataFrame, mean: float) -> float:
    """Documents that the prior of a group counts as: few if groups differ much, by the moments of their means."""
    between, within = groups.agg(
        F.coalesce(F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2) / F.sum("n"), F.lit(0.0)),
        F.coalesce(F.sum(F.col("spread") / F.col("n")) / F.sum("n"), F.lit(0.0)),
    ).first()
    variance = max(between - within, 1e-12)
    return float(np.clip(mean * (1 - mean) / variance - 1, *PRIOR_LIMITS))


def site_sums(scored: DataFrame) -> tuple[DataFrame, float, float, float]:
    """Evidence of every site, and what it is shrunk to.

    ``scored`` holds host, path and text_score. Returns (host, path, n, good, host_n, host_good): documents and summed scores
    of each path and of its host; then the mean score of all documents, and how many documents it counts as for a host and a
    host for a path. Rows are summed before the shuffle, so a host with most of them is no burden.
    """
    spread = F.sum(F.col("text_score") * (1 - F.col("text_score")))
    paths = settled(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good"), spread.alias("spread")))
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "good", "spread")))
    mean = paths.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]
    of_host = hosts.select(F.col("host").alias("same"), F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    joined = paths.join(of_host, F.col("host").eqNullSafe(F.col("same"))).drop("same", "spread")
    return joined, float(mean), _prior_strength(hosts, mean), _prior_strength(paths, mean)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


def judge(docs: DataFrame, weights: np.ndarray, host: str = "source", path: str = "lang", threshold: float = 0.5) -> DataFrame:
    """``docs`` with text_score, site_quality, quality_score and ``kept`` (quality_score >= threshold).

    The quality of a document's site is that of the other documents there, so its own text counts once.
    A null host or path is a site of its own.
    """
    columns = {"host": F.col(host), "path": F.col(path)}
    sites, mean, for_host, for_path = site_sums(text_quality(docs.select("text", *(c.alias(n) for n, c in columns.items())), weights))
    site = unused_name(docs, "site")
    sites = sites.select(F.struct("*").alias(site))
    scored = text_quality(docs, weights).drop("site_quality")
    joined = scored.join(sites, columns["host"].eqNullSafe(F.col(site)["host"]) & columns["path"].eqNullSafe(F.col(site)["path"]), "left")
    n, good, host_n, host_good = (F.col(site)[c] for c in ("n", "good", "host_n", "host_good"))
    own = F.col("text_score")
    host_quality = (host_good - own + for_host * mean) / (host_n - 1 + for_host)
    joined = joined.withColumn("site_quality", (good - own + for_path * host_quality) / (n - 1 + for_path)).drop(site)
    odds = _log_odds(own) + _log_odds(F.col("site_quality")) - _log_odds(F.lit(mean))
    quality = 1 / (1 + F.exp(-odds))
    return joined.withColumn("quality_score", quality).withColumn("kept", quality >= threshold)


def run_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: quality by its text, by its site (source and language section), both combined, and the verdict."""
    docs = read_table(spark, folder, "documents")
    weights = fit_classifier(docs, read_table(spark, folder, "labels"))
    return judge(docs.select("doc_id", "source", "lang", "text"), weights).select("doc_id", "text_score", "site_quality", "quality_score", "kept")
