"""Spelling variants, nearest vectors and vector codes against plain versions of themselves, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockmart.llm import nearest_vectors, spelling_variants, vector_codes


def near(a, b):
    """Whether one insertion, deletion or replacement turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    found, form = {}, {}
    for w, n in counts.items():
        close = [v for v in counts if near(w, v)]
        top = min(close, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= 10 * n else None
        found[w] = (n, len(close), form[w], counts.get(form[w]))
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] += (root,)
    return found


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abeé") for _ in range(rng.randint(7, 10))) for _ in range(60)]
    words = []
    for w in base:
        for _ in range(6):
            at = rng.randrange(len(w))
            words += [rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice("abeé") + w[at:], w[:at] + "b" + w[at + 1 :]])] * rng.choice([1, 2, 3, 30])
        words += [w] * rng.choice([2, 25, 400])
    words += ["Garden" + "s" * 2000] * 2 + ["garden" + "s" * 1999] * 2 + ["short"] * 9
    words += ["windowx"] * 2 + ["windowy"] * 20 + ["windozy"] * 200  # a variant of a variant
    texts = [None, "", "12 !?", *(" ".join(words[i::7]).replace("a", "A") for i in range(7))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    got = spelling_variants.spelling_variants(spelling_variants.words_of(docs)).collect()
    want = plain_variants([w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate({n: n + 32 for n in range(65, 91)}))])
    assert len(got) == len(want) and any(r.root != (r.form or r.word) for r in got)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == want
    assert spelling_variants.spelling_variants(spelling_variants.words_of(docs.where("doc_id < 3"))).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, i % 3 if i and i % 4 else None, 0.5) for i, v in rows], "vec_id bigint, embedding array<double>, label int, score double")


#: Vectors that take no part in a search: null, zero, with a null component, not finite.
UNUSABLE = [None, [0.0] * 20, [None] + [1.0] * 19, [math.nan] * 20, [math.inf] + [0.0] * 19]


@pytest.mark.parametrize("shard_rows", [1 << 14, 50])
def test_nearest_vectors_are_exact_and_mostly_found(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest_vectors, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 20))
    x = centres[rng.integers(12, size=900)] + 0.4 * rng.normal(size=(900, 20))
    x[::7] *= 3  # lengths differ
    x[300:600] = x[300]  # a third of the rows are copies, whose ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + i, v) for i, v in enumerate(UNUSABLE)] + [(None, [1.0] * 20)]
    got = nearest_vectors.nearest(vectors(spark, rows), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 900, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        scores = (x[q] * x).sum(axis=1)
        assert [r["rank"] for r in mine] == list(range(1, 11)) and q not in {r.vec_id for r in mine}
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        true = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:10]
        hits += len(set(true) & {r.vec_id for r in mine})
    assert len(got) == 450 and hits >= 0.9 * 450


def test_nearest_vectors_of_few_rows(spark):
    few = vectors(spark, [(0, [1.0, 0.0]), (20, [0.5]), (3, [-1.0, 2.0]), (3, [-1.0, 2.0])])
    got = nearest_vectors.nearest(few, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 20, 0.5), (0, 2, 3, -1.0), (20, 1, 0, 0.5), (20, 2, 3, -0.5)]
    assert nearest_vectors.nearest(few.where("vec_id > 90"), F.lit(True)).count() == 0


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codebooks by part, and (id, label, code, error) of every row, one component at a time."""
    width = max(-(-max(len(v) for _, _, v in rows) // parts), 1)
    cut = [[[math.floor(256 * x) for x in (v + [0.0] * (parts * width))[p * width : (p + 1) * width]] for p in range(parts)] for _, _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign(c, p):
        return min((sum((a - b) ** 2 for a, b in zip(c[p], e)), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = [[assign(c, p)[1] for c in cut] for p in range(parts)]
        for p in range(parts):
            for j in set(chosen[p]):
                mine = [c[p] for c, k in zip(cut, chosen[p]) if k == j]
                books[p][j] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [[assign(c, p) for p in range(parts)] for c in cut]
    return books, [(i, label, "".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for (i, label, _), f in zip(rows, found)]


@pytest.mark.parametrize("size", [48, 50])
def test_vector_codes_equal_plain_arithmetic(spark, size):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, size)).round(2)
    x[40:90] = x[40]
    x[7] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(900, None), (901, [math.nan] * size), (902, [None] * size), (903, [-math.inf] * size), (904, [1e30] * size)]
    got = vector_codes.compress(vectors(spark, rows + bad)).collect()
    books, want = plain_codes([(i, i % 3 if i and i % 4 else None, v) for i, v in rows])
    assert sorted((r.vec_id, r.code, r.error) for r in got) == [(i, code, error) for i, _, code, error in want]
    labels = {i: label for i, label, _, _ in want}
    sums = Counter()
    for _, label, _, error in want:
        sums[label] += error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}


def test_vector_codes_of_no_rows(spark):
    assert vector_codes.compress(vectors(spark, [(1, None)])).count() == 0
