"""Language identification of whole texts, mixed ones included.

The script of a word narrows the languages it may belong to. Each word then gets
a naive Bayes score per language from its character n-grams, and a Viterbi pass
with a penalty for switching labels the text in spans of one language. The text's
language is the one whose spans hold most letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import LOWER_ALNUM, Words, fold, read_table, split_words, text_columns, translated
from stockmart.llm.linear import char_ngrams, sample_texts

SIZES = range(2, 5)
BUCKETS = 1 << 17
#: Texts of known language that a model is learned from, at most.
TRAINING_TEXTS = 20_000
#: Natural logarithm of the odds against a change of language from one word to the next.
SWITCH = 12.0
#: A word's evidence for one language over another is cut off here, so that one word alone never switches.
WORD_LIMIT = 10.0
#: A language uses a script if so large a share of its training words does.
SCRIPT_SHARE = 0.01
#: First code points of script ranges, in order, and their names.
SCRIPT_STARTS = np.array(
    [0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0980, 0x0E00, 0x10A0, 0x1100, 0x1E00, 0x1F00, 0x2E80, 0x3040, 0x3100, 0xAC00, 0xD7B0]
)
SCRIPT_NAMES = ["latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "devanagari", "indic", "thai", "georgian", "hangul", "latin", "greek", "han", "kana", "han", "hangul", "han"]
SCRIPTS = sorted(set(SCRIPT_NAMES))
_SCRIPT = np.array([SCRIPTS.index(n) for n in SCRIPT_NAMES])


def _words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, and for each distinct word its letters and its script (that of its first letter)."""
    words = split_words(translated(texts, LOWER_ALNUM))
    words.distinct = [w.lower() for w in words.distinct]
    letters = np.array([len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words.distinct], np.int64)
    first = np.array([ord(next(filter(str.isalpha, w), "\0")) for w in words.distinct], np.int64)
    return words, letters, _SCRIPT[np.searchsorted(SCRIPT_STARTS, first, "right") - 1]


class LanguageModel:
    """Log probabilities of n-gram buckets, and the scripts used, by language."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = grams + 0.1
        self.grams = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
        self.uses = (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)) & (scripts > 0)

    def word_scores(self, words: Words, letters: np.ndarray, script: np.ndarray) -> np.ndarray:
        """Score of each distinct word by language, 0 for the best one."""
        grams, owner = char_ngrams(words.distinct, SIZES, BUCKETS)
        scores = np.stack([np.bincount(owner, g[grams], len(words.distinct)) for g in self.grams], axis=1)
        candidate = self.uses.T[script]
        candidate[~candidate.any(axis=1)] = True
        scores[~candidate] = -np.inf
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)
        scores[letters == 0] = 0
        return scores


def viterbi(words: Words, scores: np.ndarray, switch: float) -> np.ndarray:
    """Language index of every position: the best path of each text, where each change costs ``switch``.

    All texts advance together, longest first, so a step works on every text that still has a word.
    """
    size = np.diff(words.starts)
    order = np.argsort(-size, kind="stable")
    begin, size = words.starts[:-1][order], size[order]
    n = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(1, n + 1), "right")
    out = np.zeros(len(words.codes), np.int16)
    switched = np.zeros((len(words.codes), scores.shape[1]), bool)
    best = np.zeros(len(words.codes), np.int16)
    value = np.zeros((len(size), scores.shape[1]))
    for t, k in enumerate(active.tolist()):
        at = begin[:k] + t
        now = value[:k]
        if t:
            best[at] = now.argmax(axis=1)
            change = now.max(axis=1, keepdims=True) - switch
            switched[at] = change > now
            np.maximum(now, change, out=now)
        now += scores[words.codes[at]]
    state = value.argmax(axis=1)
    for t in range(n - 1, -1, -1):
        k = active[t]
        at = begin[:k] + t
        out[at] = now = state[:k]
        state[:k] = np.where(switched[at, now], best[at], now)
    return out


def fit(docs: DataFrame, at_most: int = TRAINING_TEXTS, label: str = "lang") -> LanguageModel:
    """A model learned from at most ``at_most`` documents with a non-null ``lang``."""
    languages = sorted(r[0] for r in docs.where(F.col(label).isNotNull()).select(label).distinct().collect())
    sample = sample_texts(docs, docs.select("doc_id", label), "doc_id", label, at_most)
    place = {name: i for i, name in enumerate(languages)}

    def count(batches):
        grams_by, scripts_by = np.zeros((len(languages), BUCKETS)), np.zeros((len(languages), len(SCRIPTS)))
        for batch in batches:
            words, letters, script = _words(batch.column(0))
            grams, owner = char_ngrams(words.distinct, SIZES, BUCKETS)
            language = np.array([place[v] for v in batch.column(1).to_pylist()])[words.owner()]
            for i in range(len(languages)):
                uses = np.bincount(words.codes[language == i], minlength=len(words.distinct)) * (letters > 0)
                grams_by[i] += np.bincount(grams, uses[owner], BUCKETS)
                scripts_by[i] += np.bincount(script, uses, len(SCRIPTS))
        counts = np.hstack([grams_by, scripts_by])
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"language": language, "bucket": bucket, "n": counts[language, bucket]})

    rows = sample.select("text", label).mapInArrow(count, "language bigint, bucket bigint, n double").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    counts[rows["language"].to_numpy(), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel(languages, counts[:, :BUCKETS], counts[:, BUCKETS:])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_spans`` lists the stretches (first word, end, language) of the text, and ``score``
    is the share of letters in stretches of ``lang_pred``; among equal shares the first
    language by name wins. Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        names = model.languages

        def compute(texts):
            words, letters, script = _words(texts)
            if not names or not len(words.codes):
                return [["und"] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
            path = viterbi(words, model.word_scores(words, letters, script), SWITCH)
            weight = letters[words.codes]
            held = np.stack([words.sums(weight * (path == i)) for i in range(len(names))], axis=1)
            total, top = held.sum(axis=1), held.argmax(axis=1)
            spans = []
            for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
                cuts = [0, *(np.flatnonzero(np.diff(path[a:b])) + 1).tolist(), b - a]
                spans.append([(x, y, names[path[a + x]]) for x, y in zip(cuts, cuts[1:]) if y > x])
            language = [names[i] if n else "und" for i, n in zip(top.tolist(), total.tolist())]
            return [language, held.max(axis=1) / np.maximum(total, 1), spans]

        return compute

    return text_columns(docs, "lang_pred string, score double, lang_spans array<struct<first:int,end:int,lang:string>>", start, text)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, its predicted language and how much of it is in that language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
