"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

Merges come from a queue over merge ranks: each rank has a bucket of positions
in a linked list of symbols, and a two-level bitmap tells the lowest rank with a
bucket by find-first-set. Entries that an earlier merge made stale are skipped.
Work per merge does not depend on the length of a pre-token, so a text without
any white space is no special case.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import read_table, text_columns

#: Split pattern of the rank files; matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space with white space before it and white space or the end after it. Elsewhere a match never spans the place before a space.
_INNER_SPACE = r"[\s\v\x{85}\p{Z}] (?:[\s\v\x{85}\p{Z}]|$)"
#: Entries of a worker's cache, and code points of the longest text kept in it; a full cache starts anew.
CACHE_PIECES = 800_000
CACHE_LENGTH = 64

_BLOCK = 256

_workers: dict[str, PieceIds] = {}


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines()) if token}


class RankQueue:
    """Buckets of positions by merge rank; a two-level bitmap finds the lowest rank with a bucket."""

    def __init__(self, ranks: int):
        self.used = 0
        self.blocks = [0] * (ranks // _BLOCK + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, positions: list[int]) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = positions
            block = rank // _BLOCK
            self.blocks[block] |= 1 << rank % _BLOCK
            self.used |= 1 << block
        else:
            bucket += positions

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its bucket, which leaves the queue."""
        block = (self.used & -self.used).bit_length() - 1
        bits = self.blocks[block]
        rank = block * _BLOCK + (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & (bits - 1)
        if not self.blocks[block]:
            self.used &= self.used - 1
        return rank, self.buckets.pop(rank)


class Merger:
    """Encodes many pre-tokens at once: their symbols form one linked list with a wall between pre-tokens.

    All pairs of the lowest rank merge together. That equals merging them one by
    one, because a trained vocabulary never has a token of lower rank than its parts.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.wall = max(ranks.values()) + 1
        pairs = [
            (ranks[left] << 32 | ranks[right], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := token[:cut]) in ranks and (right := token[cut:]) in ranks
        ]
        keys, values = np.array(pairs or [(-1, -1)], np.int64).T
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.int32)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 if it does not merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.values[at], -1)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian 32-bit integers."""
        out = [np.array([self.ranks[p]], "<u4").tobytes() if p in self.ranks else b"" for p in pieces]
        long = [i for i, ids in enumerate(out) if not ids]
        if long:
            size = np.array([len(pieces[i]) for i in long]) + 1
            symbols = self.merged(np.frombuffer(b"\0".join([pieces[i] for i in long]) + b"\0", np.uint8), np.cumsum(size) - 1)
            walls = np.flatnonzero(symbols == self.wall)
            packed, begin = symbols.astype("<u4").tobytes(), 0
            for i, end in zip(long, walls.tolist()):
                out[i] = packed[4 * begin : 4 * end]
                begin = end + 1
        return out

    def merged(self, data: np.ndarray, walls: np.ndarray) -> np.ndarray:
        n = len(data)
        symbol = self.byte[data]
        symbol[walls] = self.wall
        symbol = np.append(symbol, self.wall)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        pair = np.append(self.rank_of(symbol[:-1], symbol[1:]), -1)  # rank of the pair that starts here; other entries in buckets are stale
        queue = RankQueue(self.wall)
        order = np.argsort(pair, kind="stable")[np.count_nonzero(pair < 0) :]
        ranks, begin = np.unique(pair[order], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(order, begin[1:])):
            queue.push(rank, positions.tolist())
        while queue.used:
            rank, bucket = queue.pop()
            start = np.array(bucket)
            start = np.sort(start[pair[start] == rank])
            if not len(start):
                continue
            middle = after[start]
            chained = start[1:] == middle[:-1]
            if chained.any():  # as in "aaa": of a chain of overlapping pairs every second one merges
                head = np.concatenate([[True], ~chained])
                since = np.arange(len(start)) - np.flatnonzero(head)[np.cumsum(head) - 1]
                start, middle = start[since % 2 == 0], middle[since % 2 == 0]
            end = after[middle]
            after[start], before[end], symbol[start] = end, start, rank
            pair[middle] = -1
            pair[start] = -2
            left = before[start]
            changed = np.concatenate([start, left[(left >= 0) & (pair[left] != -2)]])
            pair[changed] = found = self.rank_of(symbol[changed], symbol[after[changed]])
            good = found >= 0
            for new, position in zip(found[good].tolist(), changed[good].tolist()):
                queue.push(new, [position])
        alive = np.zeros(n + 1, bool)
        alive[before[1:][after[before[1:]] == np.arange(1, n + 1)]] = True
        return symbol[:n][alive[:n]]


class PieceIds(dict):
    """A worker's cache: token ids, as little-endian 32-bit integers, by stretch of text."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.merger = Merger(ranks)
        self.matches = regex.compile(PATTERN).findall
        self.long: list[str] = []

    def pieces(self, stretch: str) -> list[str]:
        if stretch[1:].isalpha() and stretch[0] == " ":
            return [stretch]
        return self.matches(stretch)

    def learn(self, stretches: list[str]) -> None:
        """Encode the stretches that the cache lacks."""
        if len(self) > CACHE_PIECES:
            self.clear()
        new = {s: self.pieces(s) for s in stretches if s not in self}
        single = list({p for pieces in new.values() for p in pieces if p not in self})
        self.update(zip(single, self.merger.encode([p.encode() for p in single])))
        self.update({s: b"".join([self[p] for p in pieces]) for s, pieces in new.items() if s not in self})
        self.long += [s for s in (*single, *new) if len(s) > CACHE_LENGTH]

    def forget_long(self) -> None:
        """Drop what is too long to keep beyond the texts it was learnt for."""
        for stretch in self.long:
            self.pop(stretch, None)
        self.long = []


def _encode_slice(texts: pa.Array, ids: PieceIds) -> list[bytes]:
    texts = pc.fill_null(texts.cast(pa.string()), "")
    apart = pc.match_substring_regex(texts, _INNER_SPACE)
    lists = pc.split_pattern(pc.if_else(apart, "", texts), " ")
    coded = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    codes = coded.indices.to_numpy()
    stretches = coded.dictionary.to_pylist()
    # The first stretch of a text has no space before it; a text that cannot be cut at its spaces is one stretch.
    first = [t.as_py() if a else stretches[c] for t, a, c in zip(texts, apart.to_pylist(), codes[starts[:-1]])]
    spaced = [" " + s for s in stretches]
    ids.learn(spaced + first)
    rest = [ids[s] for s in spaced]
    flat = np.frombuffer(b"".join(rest), "<u4")
    size = np.fromiter(map(len, rest), np.int64, len(rest)) // 4
    begin = np.cumsum(size) - size
    out = []
    for i, head in enumerate(first):
        inner = codes[starts[i] + 1 : starts[i + 1]]
        n = size[inner]
        # Place of each token in ``flat``: runs of consecutive numbers, one run for each stretch.
        place = np.repeat(begin[inner] - (np.cumsum(n) - n), n)
        out.append(ids[head] + flat[place + np.arange(len(place))].tobytes())
    ids.forget_long()
    return out


def _shared_ranks(spark: SparkSession, ranks_file: str):
    with open(ranks_file, "rb") as file:
        content = file.read()
    return spark.sparkContext.broadcast((hashlib.sha256(content).hexdigest(), read_ranks(content)))


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: ids of each whole text as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Special tokens are never produced.
    """
    shared = _shared_ranks(docs.sparkSession, ranks_file)

    def start():
        name, ranks = shared.value
        if name not in _workers:
            _workers[name] = PieceIds(ranks)
        return lambda texts: [_encode_slice(texts, _workers[name])]

    return text_columns(docs, "token_ids binary", start, text)


def decode_ids(docs: DataFrame, ranks_file: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``: the bytes that the ids stand for."""
    shared = _shared_ranks(docs.sparkSession, ranks_file)

    def start():
        token = {rank: t for t, rank in shared.value[1].items()}.__getitem__

        def compute(column):
            return [[b"".join(map(token, np.frombuffer(b or b"", "<u4").tolist())) for b in column.to_pylist()]]

        return compute

    return text_columns(docs, "decoded binary", start, ids)


def run_byte_bpe(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids, and SHA-256 of the bytes that the ids decode to."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks_file).select("doc_id", "token_ids")
    return decode_ids(encoded, ranks_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
