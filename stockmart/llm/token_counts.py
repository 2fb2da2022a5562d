"""Token counts of whole texts under a word-level BPE tokenizer.

Lookups have two tiers and never shuffle the corpus' words. Tasks first report
their most frequent words; the most frequent of all become a compact table of
token counts that is broadcast. A second pass looks every word up there, then in
the worker's cache, and encodes what neither holds.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockmart.llm.common import most_frequent, read_table, split_words, text_columns

#: Most frequent words that a task reports, and that the broadcast table holds.
TASK_WORDS = 4_096
TABLE_WORDS = 32_768
#: Words a task counts before it drops those seen once.
COUNTED_WORDS = 500_000
#: Entries of a worker's cache; a full cache starts anew.
CACHE_WORDS = 1_500_000
#: Code points of the longest word kept in a worker's cache.
CACHE_LENGTH = 64

#: Letters followed by marks. The tokenizer splits exactly between the two, and no Latin-1 letter changes under NFC.
_LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|)\"]*)")

_workers: dict[bytes, WordLengths] = {}


class WordLengths(dict):
    """Token counts by word between white space; unknown words are encoded on first use."""

    def __init__(self, definition: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.model = self.tokenizer.model
        self.as_bytes = self.tokenizer.pre_tokenizer[1].pre_tokenize_str

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        parts = _LETTERS_THEN_MARKS.fullmatch(word)
        if not parts:
            n = len(self.tokenizer.encode(word, add_special_tokens=False))
        elif parts[2]:
            n = self[parts[1]] + self[parts[2]]
        else:
            n = len(self.model.tokenize(self.as_bytes(word.lower())[0][0]))
        if len(word) <= CACHE_LENGTH:
            self[word] = n
        return n


def frequent_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of the words that are most frequent in some task."""

    def count(batches):
        total = None
        for batch in batches:
            words = pc.ascii_split_whitespace(pc.fill_null(batch.column(0), "")).flatten()
            found = words.value_counts()
            part = pa.table({"word": found.field(0), "n": found.field(1)})
            if total is not None:
                part = pa.concat_tables([total, part]).group_by("word").aggregate([("n", "sum")])
                part = part.select(["word", "n_sum"]).rename_columns(["word", "n"])
            total = part.filter(pc.greater(part["n"], 1)) if part.num_rows > COUNTED_WORDS else part
        if total is not None and total.num_rows:
            top = pc.select_k_unstable(total, TASK_WORDS, [("n", "descending")])
            yield from total.take(top).combine_chunks().to_batches()

    return (
        docs.select(text)
        .mapInArrow(count, "word string, n bigint")
        .where("word <> ''")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8) and n_tokens of each whole text.

    Null and empty texts have 0 of both. No tokens are added at the ends; special
    strings inside a text count as the tokenizer's default has it, as one token.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    spark = docs.sparkSession
    lengths = WordLengths(definition)
    table = {r.word: lengths[r.word] for r in most_frequent(frequent_words(docs, text).checkpoint(), TABLE_WORDS).collect()}
    shared = spark.sparkContext.broadcast((definition, table))

    def start():
        definition, frequent = shared.value
        rest = _workers.setdefault(definition, None) or WordLengths(definition)
        _workers[definition] = rest

        def compute(texts):
            words = split_words(pc.fill_null(texts, ""))
            known = map(frequent.get, words.distinct)
            each = [rest[w] if n is None else n for w, n in zip(words.distinct, known)]
            size = pc.fill_null(pc.binary_length(texts), 0)
            return [size.cast(pa.int64()), words.sums(np.array(each, np.int64)[words.codes])]

        return compute

    return text_columns(docs, "n_bytes bigint, n_tokens bigint", start, text)


def run_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
