"""Near-duplicate documents by DartMinHash signatures.

A text is the set of its five-word shingles. Darts are thrown at the region that
each shingle covers, as wide as its weight; the earliest dart of each coordinate
is the signature, and two texts agree on a coordinate as often as their sets are
similar. Bands of coordinates send similar texts to common buckets, where each text
is compared with the leader of its bucket instead of with every other member. Where that
leaves several classes in a bucket, shingles that few texts have lead to the pairs that are
left to compare.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.common import LOWER_ALNUM, read_table, settled, slices, split_words, text_columns, translated

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 7
COORDINATES = BANDS * ROWS
#: Darts expected per text: enough that about one text in twenty leaves a coordinate empty.
DARTS = COORDINATES * (math.log(COORDINATES) + 3)
#: Estimates this far from SIMILARITY settle a pair; the texts of closer ones are compared.
SURE_BELOW, SURE_ABOVE = 0.66, 0.92
#: Times at which darts arrive, cut into intervals.
TIMES = [0.0, *(4.0**k for k in range(-2, 7))]
#: Each round of comparisons in a bucket has so many times the leaders of the one before.
MORE_LEADERS = 16
#: A shingle in at most so many of the texts still to compare is rare: all of these meet each other.
RARE_SHINGLE = 8
#: Most document keys that are broadcast to pick out the texts to compare; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
#: Texts whose darts one task holds at a time; about 0.1 MB each.
MOST_TEXTS = 500

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


@cache
def _dart_counts(mean: float) -> np.ndarray:
    """Distribution function of the number of darts in an interval of this length."""
    n = np.arange(int(mean + 12 * math.sqrt(mean) + 20))
    return np.cumsum(np.exp(n * math.log(mean) - mean - np.array([math.lgamma(k + 1) for k in n])))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """Signature of each weighted set: for every coordinate its earliest dart, 0 if none came.

    ``elements`` are 64-bit hashes with whole weights; ``owner`` names the set of each. A
    set is thrown at until about DARTS darts hit it, however many elements it has.
    """
    cells = np.repeat(elements, weights)  # a region of width w is w cells of width one
    nth = np.arange(len(cells)) - np.repeat(np.cumsum(weights) - weights, weights)
    cells, owner = _mixed(cells + nth.astype(np.uint64) * _MIX), np.repeat(owner, weights)
    until = DARTS / np.maximum(np.bincount(owner, minlength=sets), 1)
    places, times, darts = [], [], []
    for k, (begin, end) in enumerate(zip(TIMES, TIMES[1:])):
        hit = np.flatnonzero(until[owner] > begin)
        if not len(hit):
            break
        seed = _mixed(cells[hit] + np.uint64(k + 1))
        n = np.searchsorted(_dart_counts(end - begin), _unit(seed))
        at = np.repeat(hit, n)
        number = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        dart = _mixed(np.repeat(seed, n) + (number.astype(np.uint64) + np.uint64(1)) * _MIX)
        time = begin + (end - begin) * _unit(_mixed(dart + np.uint64(1)))
        soon = time < until[owner[at]]
        places.append(owner[at[soon]] * COORDINATES + (dart[soon] % np.uint64(COORDINATES)).astype(np.int64))
        times.append(time[soon])
        darts.append(dart[soon] >> np.uint64(32))
    signature = np.zeros(sets * COORDINATES, np.int32)
    if places:
        late_first = np.argsort(-np.concatenate(times))
        signature[np.concatenate(places)[late_first]] = np.concatenate(darts)[late_first].astype(np.uint32).view(np.int32)
    return signature.reshape(sets, COORDINATES)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text with their counts and the text's index, sorted by text.

    Words are runs of letters, digits and non-ASCII characters without the case of A-Z;
    a text of fewer words than a shingle is one shingle.
    """
    words = split_words(translated(texts, LOWER_ALNUM))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.distinct), np.uint64, len(words.distinct))[words.codes]
    n = np.diff(words.starts)
    key = np.zeros(len(hashes), np.uint64)
    left = np.repeat(words.starts[1:], n) - np.arange(len(hashes))  # words from here to the text's end
    for k in range(size):
        key[: len(key) - k] = np.where(left[: len(key) - k] > k, _mixed((key[: len(key) - k] + np.uint64(k + 1)) * _MIX ^ hashes[k:]), key[: len(key) - k])
    owner = words.owner()
    whole = (left >= size) | (left == n[owner])
    key, owner = key[whole], owner[whole]
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])) if len(key) else np.zeros(0, np.int64)
    return key[new], np.diff(np.append(new, len(key))), owner[new]


def signatures(docs: DataFrame, text: str = "text", counted: bool = False) -> DataFrame:
    """``docs`` with ``content``, a digest of the shingle set, and ``signature``; both null for a text without words.

    With ``counted``, shingles weigh as often as they occur.
    """

    def start():
        def compute(texts):
            keys, counts, owner = shingles(texts)
            signature = dart_signatures(keys, counts if counted else np.ones_like(counts), owner, len(texts))
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            spans = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
            digests = [xxhash.xxh3_128_digest(keys[a:b].tobytes()) if b > a else None for a, b in spans]
            return [digests, [s if b > a else None for s, (a, b) in zip(signature, spans)]]

        return compute

    return text_columns(docs, "content binary, signature array<int>", start, text, MOST_TEXTS)


def _chosen(texts: DataFrame, reps: DataFrame, at_most: int) -> DataFrame:
    """The texts (rep, text) of the distinct ``reps``, of which there are ``at_most``, once each."""
    return texts.join(F.broadcast(reps) if at_most <= BROADCAST_KEYS else reps, "rep").dropDuplicates(["rep"])


def _exact(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) whose shingle sets are similar enough, by their texts (rep, text)."""

    def compare(batches):
        for part in (part for batch in batches for part in slices(batch, 2, 3)):
            (one, _, first), (two, _, second) = shingles(part.column(2)), shingles(part.column(3))
            rows = np.arange(part.num_rows + 1)
            a, b = np.searchsorted(first, rows), np.searchsorted(second, rows)
            both = np.array([len(np.intersect1d(one[a[i] : a[i + 1]], two[b[i] : b[i + 1]], True)) for i in range(part.num_rows)])
            yield part.select(["a", "b"]).filter(pa.array(both >= SIMILARITY * (np.diff(a) + np.diff(b) - both)))

    ends = pairs.select(F.col("a").alias("rep")).unionByName(pairs.select(F.col("b").alias("rep"))).distinct()
    texts = _chosen(texts, ends, pairs.count() * 2)
    left, right = (texts.toDF(end, f"text_{end}") for end in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, pairs.select("a", "b").schema)


def _classes(reps: DataFrame, texts: DataFrame) -> DataFrame:
    """(rep, class_id) of every text that shares a bucket with another; similar texts share a class.

    Each text of a bucket meets the bucket's leader: the text with the most company in all its
    buckets, so an original leads the copies made from it, however far apart those are. Then
    leaders leave, as all have met them, and so do buckets of one class. Of the rest, texts with
    a rare shingle in common meet, wherever they are. Those that can still be similar to another
    by frequent shingles alone meet again under more leaders. A bucket ends when all texts
    outside its largest class have led, so any two texts that share a bucket have met, are in
    one class already, or have too few shingles in common.
    """
    buckets = F.array(*(F.xxhash64(F.lit(k), F.slice("signature", k * ROWS + 1, ROWS)) for k in range(BANDS)))
    members = reps.select("rep", F.explode(buckets).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = settled(members.join(sizes, "bucket"))
    company = settled(members.groupBy("rep").agg(F.sum("size").alias("company")))
    classes = company.select("rep", F.col("rep").alias("class_id"))
    # Until shingles are counted, every text is within the reach of every other.
    anywhere = members.select("rep", "bucket").join(company, "rep").withColumns({"shingles": F.lit(0), "reach": F.lit(0.0)})
    rows, leaders = settled(anywhere.withColumns({"class_id": F.col("rep"), "last": F.lit(False), "largest": F.lit(False)})), 1
    while not rows.isEmpty():
        first = F.max_by(F.struct("rep", "class_id", "shingles", "reach"), F.struct("company", "rep"))
        slot = F.when(F.col("last"), F.xxhash64("rep")).otherwise(F.pmod(F.xxhash64("rep", F.lit(leaders)), F.lit(leaders)))
        leading = rows.where(~(F.col("last") & F.col("largest")))
        heads = settled(leading.groupBy("bucket", slot.alias("slot")).agg(first.alias("head")).select("bucket", "head"))
        met = rows.join(heads, "bucket").where("class_id <> head.class_id and shingles <= head.reach and head.shingles <= reach")
        links = _similar(met.select(F.least("rep", "head.rep").alias("a"), F.greatest("rep", "head.rep").alias("b")).distinct(), reps, texts)
        classes = classes if links.isEmpty() else _merged(classes, links)
        rows = rows.join(heads.select("bucket", F.col("head.rep").alias("rep")), ["bucket", "rep"], "left_anti")
        first_round, leaders = leaders == 1, leaders * MORE_LEADERS
        rows = _unmet(rows, classes, leaders)
        if first_round and not rows.isEmpty():
            pairs, reach = _by_shingles(rows.select("rep", "class_id").distinct(), texts)
            links = _similar(pairs, reps, texts)
            classes = classes if links.isEmpty() else _merged(classes, links)
            rows = settled(rows.drop("shingles", "reach").join(reach, "rep"))
            limits = rows.groupBy("bucket").agg(F.min("shingles").alias("least"), F.max("reach").alias("furthest"))
            rows = _unmet(rows.join(limits, "bucket").where("least <= reach and shingles <= furthest"), classes, leaders)
    return classes


def _unmet(rows: DataFrame, classes: DataFrame, leaders: int) -> DataFrame:
    """The rows of buckets that hold several classes: whether the text is in the ``largest``, and whether ``leaders`` are enough for all others to lead."""
    rows = settled(rows.select("rep", "bucket", "company", "shingles", "reach").join(classes, "rep"))
    sizes = rows.groupBy("bucket", "class_id").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("class_id", F.struct("size", "class_id")).alias("top"), (F.sum("size") - F.max("size")).alias("others")).where("others > 0")
    last, largest = F.col("others") <= leaders, F.col("class_id") == F.col("top")
    return settled(rows.join(mixed, "bucket").withColumns({"last": last, "largest": largest}).drop("top", "others"))


def _by_shingles(reps: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of different classes with a rare shingle in common, and (rep, shingles, reach) of each text that can be similar without one.

    ``reach`` is the most shingles that another text may have to be similar to this one, if all
    they have in common are frequent shingles. Those of a single class don't count.
    """

    def spread(batches):
        for part in (part for batch in batches for part in slices(batch, batch.schema.get_field_index("text"))):
            keys, _, owner = shingles(part.column("text"))
            size = np.bincount(owner, minlength=part.num_rows)
            columns = [part.column("rep").take(pa.array(owner)), part.column("class_id").take(pa.array(owner)), size[owner], keys.view(np.int64)]
            yield pa.RecordBatch.from_pydict(dict(zip(["rep", "class_id", "shingles", "shingle"], columns)))

    chosen = _chosen(texts, reps, reps.count())
    found = settled(chosen.mapInArrow(spread, "rep bigint, class_id bigint, shingles bigint, shingle bigint"), "zstd")
    uses = found.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    shared = settled(found.join(settled(uses.where("low <> high").select("shingle", "uses")), "shingle"), "zstd")
    rare = shared.where(F.col("uses") <= RARE_SHINGLE)
    one, two = (rare.select("shingle", F.col("rep").alias(end), F.col("class_id").alias(f"class_{end}")) for end in "ab")
    pairs = one.join(two, "shingle").where("a < b and class_a <> class_b").select("a", "b").distinct()
    # Sets of x and y elements have a similarity of s if they share s / (1 + s) * (x + y).
    reach = F.count("*") * ((1 + SIMILARITY) / SIMILARITY) - F.col("shingles")
    frequent = shared.where(F.col("uses") > RARE_SHINGLE).groupBy("rep", "shingles").agg(reach.alias("reach"))
    return pairs, frequent.where(F.col("reach") >= SIMILARITY * F.col("shingles"))


def _similar(pairs: DataFrame, reps: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of near-duplicates: by their signatures where these are clear, else by their texts."""
    sides = [reps.select(F.col("rep").alias(end), F.col("signature").alias(f"sign_{end}")) for end in "ab"]
    same = F.size(F.filter(F.zip_with("sign_a", "sign_b", lambda x, y: x == y), lambda x: x)) / COORDINATES
    judged = settled(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", same.alias("same")).where(F.col("same") >= SURE_BELOW))
    sure = F.col("same") >= SURE_ABOVE
    return settled(judged.where(sure).select("a", "b").unionByName(_exact(judged.where(~sure).select("a", "b"), texts)))


def _apart(pairs: DataFrame, classes: DataFrame, one: str, other: str) -> DataFrame:
    """``pairs`` with ``apart``: whether the texts in the two columns are in different classes."""
    both = pairs.join(classes.toDF(one, "class_one"), one).join(classes.toDF(other, "class_other"), other)
    return both.withColumn("apart", F.col("class_one") != F.col("class_other"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after joining those that a link connects, under the smallest id."""
    joined = _apart(links, classes, "a", "b").where("apart").select(F.col("class_one").alias("a"), F.col("class_other").alias("b")).distinct()
    lower = connected(joined).toDF("class_id", "lower")
    return settled(classes.join(lower, "class_id", "left").select("rep", F.coalesce("lower", "class_id").alias("class_id")))


def connected(links: DataFrame) -> DataFrame:
    """(id, class_id) of every end of a link; class_id is the smallest id of its connected component."""
    ends = settled(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = settled(ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        near = ends.join(labels.toDF("b", "seen"), "b").groupBy("a").agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "a").select("a", F.least("label", "seen").alias("label"), F.col("label").alias("before"))
        jump = labels.toDF("label", "further")  # the label's own label
        moved = settled(lower.join(jump, "label", "left").select("a", F.least("label", "further").alias("label"), "before"))
        labels = moved.select("a", "label")
        if moved.where("label <> before").isEmpty():
            return labels.toDF("id", "class_id")


def find_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id, kept) for every row of ``docs``; near-duplicates share a class, named by its smallest key.

    Texts are near-duplicates if their shingle sets have a Jaccard similarity of SIMILARITY or
    more, or if a chain of such texts joins them. One row of each class, with its smallest key,
    is ``kept``. Rows are judged by their texts alone, so repeated and null keys join nothing;
    a class of null keys has no name. Texts without words, null ones too, are not alike: each
    row is a class of its own, under its own key.
    """
    # A text is known by its hash with its key, which finds it again in ``docs`` without sending texts around.
    mark = F.xxhash64(text, key)
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), mark.alias("mark"))
    read = settled(signatures(named).select("id", "mark", "content", "signature", F.monotonically_increasing_id().alias("row")))
    first = F.min_by(F.struct("id", "row"), F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    reps = settled(read.where("content is not null").groupBy("content").agg(F.min("mark").alias("rep"), F.any_value("signature").alias("signature"), first))
    texts = docs.select(mark.alias("rep"), F.col(text).alias("text"))
    classes = settled(reps.join(_classes(reps, texts), "rep", "left").select("content", "first", F.coalesce("class_id", "rep").alias("class")))
    heads = classes.groupBy("class").agg(F.min_by("first", F.struct(F.col("first.id").isNull(), "first")).alias("head"))
    of_content = classes.join(heads, "class").select("content", "head")
    found = read.select("id", "row", "content").join(of_content, "content", "left")
    alone = F.col("content").isNull()
    return found.select(
        F.col("id").alias(key),
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        (alone | (F.col("row") == F.col("head.row"))).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the class of its near-duplicates, and whether it stands for the class."""
    return find_classes(read_table(spark, folder, "documents"))
