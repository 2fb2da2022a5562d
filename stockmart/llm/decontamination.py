"""Benchmark decontamination: find passages of test items inside documents.

Wu-Manber search over words. Every window of ten consecutive item words is a
pattern (an item with fewer words is one pattern). Blocks of two words shift the
search past positions where no pattern can end; where the shift is zero, the
block's bucket names the patterns to compare.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import LOWER_ALNUM, read_table, settled, split_words, text_columns, translated

WINDOW = 10
#: Item text per search table, about 60 times that in memory. More of it makes more tables, of which one is held at a time.
TABLE_BYTES = 4_000_000
SPANS = "array<struct<first:int,end:int>>"


class Patterns:
    """Word patterns of one length with their shift table and suffix buckets."""

    def __init__(self, length: int, patterns: dict[tuple[int, ...], set[str]], radix: int):
        self.length, self.radix = length, radix
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = self.key(pattern[end - self.block : end])
                self.shift[key] = min(self.shift.get(key, self.longest), length - end)
            self.buckets[key][pattern] = items

    def key(self, block) -> int:
        return block[0] if self.block == 1 else block[0] * self.radix + block[1]

    def search(self, words: list[int]):
        """(first word, end, items) of each occurrence, from left to right."""
        length, radix, shift, longest, pair = self.length, self.radix, self.shift.get, self.longest, self.block == 2
        end, n = length, len(words)
        while end <= n:
            key = words[end - 2] * radix + words[end - 1] if pair else words[end - 1]
            step = shift(key, longest)
            if step:
                end += step
                continue
            items = self.buckets[key].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, end, items
            end += 1


class SearchTable:
    """Patterns of all lengths over one vocabulary; words outside it have code 0."""

    def __init__(self, items: list[tuple[str | None, list[str]]], window: int):
        self.vocabulary: dict[str, int] = {}
        by_length: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            size = min(window, len(codes))
            for begin in range(len(codes) - size + 1 if size else 0):
                by_length[size][tuple(codes[begin : begin + size])].update([item] if item is not None else [])
        radix = len(self.vocabulary) + 1
        self.patterns = [Patterns(n, dict(found), radix) for n, found in sorted(by_length.items())]

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], list[str]]:
        """Merged stretches of hit words, and the items found."""
        found = sorted((hit for p in self.patterns for hit in p.search(words)), key=lambda hit: hit[:2])
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for first, end, names in found:
            items |= names
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((first, end))
        return spans, sorted(items)


def search_table(items: DataFrame, window: int) -> SearchTable:
    """The search table of these (item, text) rows."""
    rows = items.toArrow()
    words = split_words(translated(rows["text"].combine_chunks(), LOWER_ALNUM))
    lists = np.split(np.array(words.distinct, object)[words.codes], words.starts[1:-1]) if len(rows) else []
    return SearchTable([(i, w.tolist()) for i, w in zip(rows["item"].to_pylist(), lists)], window)


def _searched(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """``docs`` with n_words, hits and items, by one search table."""

    def start():
        def compute(texts):
            table = shared.value
            words = split_words(translated(texts, LOWER_ALNUM))
            codes = np.array([table.vocabulary.get(w, 0) for w in words.distinct], np.int64)[words.codes]
            found = [table.search(codes[a:b].tolist()) for a, b in zip(words.starts[:-1], words.starts[1:])]
            return [np.diff(words.starts), *([f[i] for f in found] for i in (0, 1))]

        return compute

    return text_columns(docs, f"n_words bigint, hits {SPANS}, items array<string>", start, "text")


def _merged(spans: Column) -> Column:
    """Stretches in order, those that touch or overlap as one."""

    def last(done: Column) -> Column:
        return F.try_element_at(done, F.lit(-1))

    return F.aggregate(
        spans,
        F.slice(spans, 1, 0),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["first"] <= last(done)["end"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(last(done)["first"].alias("first"), F.greatest(last(done)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def find_items(docs: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items`` after a search for every item's text.

    ``hits`` holds the stretches (first, end) of words inside an occurrence, ``items`` the
    keys, as text, of the items with one. Words are runs of letters, digits and
    non-ASCII characters, compared without the case of A-Z. Null and empty texts
    have no words and no hits; items without words are never found, and an item
    with a null key hits words but is not listed.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    items = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tables = math.ceil(size / TABLE_BYTES)
    if tables <= 1:
        return _searched(docs, broadcast(search_table(items, window)))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(tables))
    rows, found = settled(docs.withColumn("_row", F.monotonically_increasing_id())), []
    for k in range(tables):
        shared = broadcast(search_table(items.where(part == k), window))
        hits = _searched(rows.select("_row", "text"), shared).drop("text")
        found.append(settled(hits if k == 0 else hits.where(F.size("hits") > 0)))  # the first has the words of every text
        shared.destroy()
    merged = reduce(DataFrame.unionByName, found).groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        _merged(F.array_sort(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return rows.drop("n_words", "hits", "items").join(merged, "_row").drop("_row")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
