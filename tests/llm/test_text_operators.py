"""Text operators against plain versions of themselves, on small rows made up for the tests."""

import gc
import math
import os
import random
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stockmart.llm import byte_bpe, compression_rules, decontamination, language_id, language_model
from stockmart.llm import near_duplicates, site_quality, token_counts, toxicity, url_filter
from stockmart.llm.common import Words

LONG = "a" * 30_000
#: Null, empty, blank, tied, repeated and very long texts, and one with a special string.
ODD = [None, "", "  \n ", "one", "one", "one two  three\n\n four", LONG, "Ärger, ça va? 日本語 😀", "x <|endoftext|> y", "it's   over \n now"]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def frame(spark, texts, **more):
    """Documents with a clashing extra column ``score``, and others as given."""
    rows = [(i, t, "old", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    types = "".join(f", {name} {'int' if isinstance(next((x for x in v if x is not None), ''), int) else 'string'}" for name, v in more.items())
    return spark.createDataFrame(rows, f"doc_id bigint, text string, score string{types}")


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def sentences(n, seed, words="the of and tree house river stone cloud green seven walks over under bright small".split()):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(rng.randint(60, 90))) for _ in range(n)]


def test_byte_bpe_equals_tiktoken_and_round_trips(spark):
    ranks_file = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    with open(ranks_file, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    bits = [" ", "  ", "\n", "\t", " ", "a", "the", "'s", "é", "日", "12", "!!", "́", "aaaa", "\x1c"]
    texts = ODD + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    got = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, texts), ranks_file), ranks_file))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_token_counts_equal_the_tokenizer(spark):
    file = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(file)
    got = by_id(token_counts.count_tokens(frame(spark, ODD), file))
    for i, text in enumerate(ODD):
        assert got[i].n_tokens == len(library.encode(text or "", add_special_tokens=False))
        assert got[i].n_bytes == len((text or "").encode())


def test_compression_rules_counts_and_verdicts(spark):
    noise = random.Random(2).randbytes(3000).hex()
    texts = ODD + ["a b c a b c\nline\nline\n\n#x"] + sentences(3, 1) + [" ".join(noise[i : i + 8] for i in range(0, 6000, 8)), "again and " * 400]
    got = by_id(compression_rules.judge(compression_rules.measure(frame(spark, texts))))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {t for t, n in Counter(triples).items() if n > 1}
        inside = {k + j for k, t in enumerate(triples) if t in twice for j in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if line.strip())
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert got[i].n_dup_lines == sum(n - 1 for n in lines.values())
    n = len(ODD)
    assert all(got[i].kept for i in range(n + 1, n + 4))
    assert not got[n + 5].kept and not got[6].kept and not got[0].kept


def test_limits_come_nearer_to_the_texts_the_more_there_are():
    at = [compression_rules.blended({10: (n, 10.5, [1.9, 2.0, 2.1])} if n else {}) for n in (0, 1, 29, 30, 31, 10**6)]
    middles = [u.median[10] for u in at]
    steps = [abs(a - b) for a, b in zip(middles, middles[1:])]
    assert middles[0] == 2.45 and abs(middles[-1] - 2.0) < 1e-3 and middles == sorted(middles, reverse=True)
    assert steps[2] < 0.01 and steps[3] < 0.01  # no jump at any number of texts


def test_the_end_of_a_text_is_a_chunk_too():
    noise = random.Random(2).randbytes(2040).hex()
    (_, _, chunks), (_, _, one), (_, _, none) = compression_rules._ratios(pa.array(["ab " * 1366 + noise, "x" * 4096, "x" * 4095]))
    assert len(chunks) == 2 and chunks[0] > 50 and chunks[1] < 3 and len(one) == 1 and not none


def test_long_texts_do_not_stay_in_the_caches():
    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as file:
        ids = byte_bpe.PieceIds(byte_bpe.read_ranks(file.read()))
    byte_bpe._encode_slice(pa.array(["def f():\n    return 1\n" * 500, "b" * 3000, "short words"]), ids)
    with open(f"{TOKENIZERS}/word_bpe_49k.json", "rb") as file:
        lengths = token_counts.WordLengths(file.read())
    assert lengths["x" * 500] > 1 and lengths["word"] == 1
    for cache in (ids, lengths):
        assert cache and max(map(len, cache)) <= 64


def test_compression_limits_follow_the_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = compression_rules.judge(compression_rules.measure(docs)).where("not base_failed").join(labels.where("quality is not null"), "doc_id")
    kept = {r.quality: r for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1].share > 0.99 and kept[0].share < 0.8


@pytest.mark.parametrize("table_bytes", [16_000_000, 60])
def test_decontamination_finds_every_passage(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(decontamination, "TABLE_BYTES", table_bytes)
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame(
        [("long", " ".join(words[:12])), ("short", "Tiny item"), ("copy", " ".join(words[:12])), ("none", None), (None, "nameless one here")],
        "item_id string, text string",
    )
    texts = ["before " + ", ".join(words[1:11]).upper() + " after", " ".join(words[:9]), "a tiny ITEM. a tiny item", "nameless one here", *ODD]
    got = by_id(decontamination.find_items(frame(spark, texts), items))
    assert [(h.first, h.end) for h in got[0].hits] == [(1, 11)] and got[0]["items"] == ["copy", "long"]
    assert not got[1].hits and got[1].n_words == 9
    assert [(h.first, h.end) for h in got[2].hits] == [(1, 3), (4, 6)] and got[2]["items"] == ["short"]
    assert got[3].hits and not got[3]["items"]
    assert not any(got[i].hits for i in range(4, 4 + len(ODD)))


def test_decontamination_holds_one_search_table_at_a_time(spark, monkeypatch):
    build, live, built = decontamination.SearchTable.__init__, weakref.WeakSet(), []

    def counted(self, *args):
        gc.collect()
        built.append(len(live))
        live.add(self)
        build(self, *args)

    monkeypatch.setattr(decontamination, "TABLE_BYTES", 60)
    monkeypatch.setattr(decontamination.SearchTable, "__init__", counted)
    items = spark.createDataFrame([(f"i{k}", f"some words of item{k}") for k in range(12)], "item_id string, text string")
    got = by_id(decontamination.find_items(frame(spark, ["some words of item3 some words of item7", None]), items))
    assert got[0]["items"] == ["i3", "i7"] and [(h.first, h.end) for h in got[0].hits] == [(0, 8)] and not got[1].hits
    assert len(built) > 1 and not any(built)


def test_near_duplicates_equal_all_pairs(spark):
    base = sentences(12, 3)
    rng, texts = random.Random(4), [*ODD, *base, *base[:3]]
    for text in base:
        for edits in (1, 2, 8):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    keys, _, owner = near_duplicates.shingles(pa.array(texts, pa.string()))
    sets = [set(keys[owner == i].tolist()) for i in range(len(texts))]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = by_id(near_duplicates.find_classes(frame(spark, texts)))
    assert [got[i].class_id for i in range(len(texts))] == label


def test_copies_far_apart_join_through_their_original(spark):
    rng, texts = random.Random(6), []
    for text in sentences(4, 5, ["long"] * 2):
        original = (text + " " + text[::-1]).split()[:120]
        for _ in range(40):
            copy = list(original)
            for at in rng.sample(range(0, 120, 6), 2):
                copy[at] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
        texts.append(" ".join(original))
    got = by_id(near_duplicates.find_classes(frame(spark, texts)))
    assert [got[i].class_id for i in range(len(texts))] == [i // 41 * 41 for i in range(len(texts))]


def test_edited_copies_of_any_member_join_a_large_class(spark):
    rng = random.Random(14)

    def edited(words, places):
        return [f"edit{rng.random()}" if at in places else word for at, word in enumerate(words)]

    original = [f"word{k}" for k in range(204)]
    copies = [edited(original, rng.sample(range(5, 200, 10), 3)) for _ in range(400)]
    further = [edited(copy, rng.sample(range(10, 200, 10), 3)) for copy in copies[:80]]  # close to that copy alone
    got = by_id(near_duplicates.find_classes(frame(spark, [" ".join(t) for t in [original, *copies, *further]])))
    assert [i for i, row in got.items() if row.class_id != 0] == []


def test_texts_near_a_large_class_are_not_compared_with_all_of_it(spark, monkeypatch):
    rng, compared, similar = random.Random(15), [], near_duplicates._similar

    def edited(edits):
        places = rng.sample(range(5, 200, 10), edits)
        return " ".join(f"edit{rng.random()}" if at in places else f"word{at}" for at in range(204))

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    texts = [edited(0), *(edited(2) for _ in range(150)), *(edited(7) for _ in range(150))]
    got = by_id(near_duplicates.find_classes(frame(spark, texts)))
    assert [got[i].class_id for i in range(len(texts))] == [0] * 151 + list(range(151, 301))
    assert sum(compared[1:]) < len(texts)  # after each text has met the leaders of its buckets


def test_copies_go_whatever_their_ids(spark):
    one, two, three = sentences(3, 17)
    rows = [(1, one), (1, one), (1, two), (None, three), (None, three), (2, two), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(r.text for r in kept) == {one: 1, two: 1, three: 1, None: 2}


def test_near_duplicates_with_repeated_and_null_ids(spark):
    one, two, three = sentences(3, 18)
    rows = [(5, one), (5, two), (7, one + " end"), (8, two + " end"), (8, two + " end"), (None, three), (None, three), (None, None), (9, ""), (9, "")]
    found = near_duplicates.find_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in found) == [(0, 0)] * 3 + [(5, 5), (5, 5), (7, 5), (8, 5), (8, 5), (9, 9), (9, 9)]
    assert sorted(r.doc_id or 0 for r in found if r.kept) == [0, 0, 5, 5, 9, 9]


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(7)
    for n, weight in ((4, 3), (300, 1), (20_000, 2)):
        same = []
        for _ in range(12):
            x = rng.integers(0, 2**62, n).astype(np.uint64)
            y = np.concatenate([x[: n * 3 // 4], rng.integers(0, 2**62, n - n * 3 // 4).astype(np.uint64)])
            signs = near_duplicates.dart_signatures(np.concatenate([x, y]), np.full(2 * n, weight), np.repeat([0, 1], n), 2)
            same.append((signs[0] == signs[1]).mean())
        assert abs(np.mean(same) - 0.6) < 0.05


def test_toxicity_and_quality_learn_from_labels(spark):
    clean = sentences(120, 8)
    rude = [t.replace("stone", "zzgrot") for t in sentences(60, 9)]  # an invented insult
    junk = [" ".join(w + "%%&&" for w in t.split()) for t in sentences(60, 10)]
    texts = [*clean, *rude, *junk, *ODD]
    docs = frame(spark, texts, source=["a"] * len(texts), lang=[None] * len(texts))
    labels = spark.createDataFrame([(i, int(120 <= i < 180), int(i < 180)) for i in range(240) if i % 2] + [(1, None, None)], "doc_id bigint, toxic int, quality int")
    got = by_id(toxicity.score(docs, toxicity.fit(docs, labels)))
    assert min(got[i].score for i in range(120, 180, 2)) > max(got[i].score for i in [*range(0, 120, 2), *range(180, 240, 2)])
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = by_id(site_quality.judge(docs, site_quality.fit_classifier(docs, labels)))
    assert all(kept[i].kept == (i < 180) for i in range(0, 240, 2)) and len(kept) == len(texts)


def test_site_quality_leaves_the_document_itself_out(spark):
    texts = [*sentences(30, 21), *(" ".join(w + "%%&&" for w in t.split()) for t in sentences(30, 22)), None, ""]
    hosts = [random.Random(i).choice(["a", "b", None]) for i in range(len(texts))]
    paths = [random.Random(-i).choice(["x", "y", None]) for i in range(len(texts))]
    docs = frame(spark, texts, source=hosts, lang=paths).withColumn("site", F.lit("old")).withColumn("host", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(0, 60, 3)], "doc_id bigint, quality int")
    weights = site_quality.fit_classifier(docs, labels)
    got = by_id(site_quality.judge(docs, weights))
    assert all((r.site, r.host) == ("old", "old") for r in got.values()) and len(got) == len(texts)
    scored = site_quality.text_quality(docs.select("text", F.col("source").alias("host"), F.col("lang").alias("path")), weights)
    _, mean, for_host, for_path = site_quality.site_sums(scored)
    for i, row in got.items():
        host = [r.text_score for j, r in got.items() if j != i and hosts[j] == hosts[i]]
        path = [r.text_score for j, r in got.items() if j != i and (hosts[j], paths[j]) == (hosts[i], paths[i])]
        site = (sum(path) + for_path * (sum(host) + for_host * mean) / (len(host) + for_host)) / (len(path) + for_path)
        odds = row.text_score / (1 - row.text_score) * site / (1 - site) * (1 - mean) / mean
        assert math.isclose(row.site_quality, site, rel_tol=1e-6) and math.isclose(row.quality_score, odds / (1 + odds), rel_tol=1e-6)


def test_languages_and_mixed_texts(spark):
    north = sentences(40, 11, "skog fjell snø elv hytte kveld".split())
    south = sentences(40, 12, "playa verano cielo naranja calle fuente".split())
    texts = [*north, *south, " ".join([north[0], north[1], south[0]]), *ODD]
    lang = ["no"] * 40 + ["es"] * 40 + [None] * (len(texts) - 80)
    docs = frame(spark, texts, lang=lang)
    got = by_id(language_id.identify(docs, language_id.fit(docs)))
    assert [got[i].lang_pred for i in range(80)] == lang[:80]
    assert got[80].lang_pred == "no" and [s.lang for s in got[80].lang_spans] == ["no", "es"] and 0.5 < got[80].score < 0.9
    assert [got[81 + i].lang_pred for i in range(3)] == ["und"] * 3


def test_more_languages_than_a_byte_counts():
    words = Words([f"w{i}" for i in range(130)], np.repeat(np.arange(130), 3), np.arange(0, 391, 3))
    path = language_id.viterbi(words, np.where(np.eye(130, dtype=bool), 0.0, -10.0), 12.0)
    assert path.tolist() == words.codes.tolist()


def test_language_model_counts_and_gain(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", 200)
    rng = random.Random(13)
    texts = [" ".join(f"p{k} q{k}" for k in rng.choices(range(300), k=60)) for _ in range(120)] + ODD + ["Never seen"]
    docs = frame(spark, texts)
    train = docs.where("doc_id < 100")
    model, terms = language_model.fit(train)
    got = by_id(language_model.score(docs, model, terms))
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    counts = Counter(w for t in tokens[:100] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
    assert sum(float(got[i].score) - got[i].base_score for i in range(100, 120)) > 0
    pairs = Counter(p for t in tokens[:100] for p in zip(["\n", *t], t))

    def mixed(a, b):
        weight = model.weights[int(math.log2(counts[a]))] if a in counts else 0.0
        bigram = pairs[a, b] / counts[a] if a in counts else 0.0
        return math.log10(weight * bigram + (1 - weight) * (counts[b] + 1) / (total + distinct + 1))

    for i, words in enumerate(tokens):
        assert math.isclose(float(got[i].score), sum(map(mixed, ["\n", *words], words)), rel_tol=1e-6)


def test_each_frequent_word_has_a_class_of_its_own(spark):
    texts = [" ".join(f"top q{k}" for k in random.Random(i).choices(range(20), k=50)) for i in range(30)]
    model, _ = language_model.fit(frame(spark, texts))
    assert sorted(model.classes.tolist()) == list(range(22))  # 20 words, "top" and the end of a text


def test_rare_words_have_bigrams(spark):
    rng = random.Random(16)
    texts = [" ".join(f"p{k} q{k}" for k in rng.choices(range(3000), k=100)) for _ in range(300)]
    chance = [re.sub(r"q\d+", lambda m: f"q{rng.randrange(3000)}", t) for t in texts[:20]]
    docs = frame(spark, texts + chance)
    got = by_id(language_model.score(docs, *language_model.fit(docs.where("doc_id < 300"))))
    # In pairs that training saw, every second word follows for certain; others are one in thousands.
    assert all(got[i].score / 100 > -4.5 and got[i].score > got[300 + i].score + 250 for i in range(20))


def test_url_rules_and_model(spark):
    urls = [f"https://good{i}.site.com/en/{i}" for i in range(60)] + [f"http://bad{i}.site.net/fr/{i}" for i in range(60)]
    urls += ["http://WWW.example.com/en/1", "x.example.com/en/", "http://example.com/en/1?a", "http://a.org/good/site/com", "http://xcom/", None, "", "http://" + "n" * 5000, "http://com"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [(got[i].rule, got[i].verdict) for i in (0, 60, 120, 122)] == [("com/", "allow"), ("net/fr/", "block"), ("www.example.com/en/", "allow"), ("example.com/en/", "block")]
    assert (got[120].host, got[120].path, got[121].host, got[125].host) == ("www.example.com", "/en/1", "", "")
    assert all(got[i].rule is None and got[i].verdict in ("allow", "block") for i in (121, 123, 124, 125, 126, 127, 128))


def test_empty_tables(spark):
    none = frame(spark, ["x"], source=["a"], lang=["b"]).where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert near_duplicates.find_classes(none).isEmpty() and byte_bpe.encode_texts(none, f"{TOKENIZERS}/byte_bpe_50k.tiktoken").isEmpty()
    assert toxicity.score(none, toxicity.fit(none, labels)).isEmpty()
    assert site_quality.judge(none, site_quality.fit_classifier(none, labels)).isEmpty()
    assert language_id.identify(none, language_id.fit(none)).isEmpty()
    assert language_model.score(none, *language_model.fit(none)).isEmpty()
    assert decontamination.find_items(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert url_filter.judge(none.selectExpr("doc_id AS page_id", "text AS url")).isEmpty()
    assert token_counts.count_tokens(none, f"{TOKENIZERS}/word_bpe_49k.json").isEmpty()
    assert compression_rules.judge(compression_rules.measure(none)).isEmpty()
