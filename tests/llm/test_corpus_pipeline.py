"""All pipeline stages over small tables made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN = "n_words string, ratio string, kept string, items string, hits string, text_score string, document string, row string, _row string, _host string"


@pytest.fixture
def folder(spark):
    return corpus_pipeline.work_folder(spark, "test-corpus")


def written(spark, folder, docs, labels, items):
    tables = {
        "documents": (docs, f"doc_id bigint, text string, lang string, source string, {OWN}"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": (items, "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_stages_reject_and_keep_the_columns_of_documents(spark, folder):
    rng = random.Random(8)
    words = [a + b for a in "ba ko li mu re sta tri".split() for b in "den ver mo la shi nor tu".split()]
    good = [" ".join(rng.choice(words) for _ in range(150)) for _ in range(40)]
    bad = [" ".join(f"{rng.choice(words).upper()}!!{rng.randrange(10)}" for _ in range(150)) for _ in range(20)]
    item = " ".join(good[5].split()[20:35])
    texts = [*good, *bad, good[0], good[1] + " more", "too short", None, ""]
    own = tuple(f"own {k}" for k in range(OWN.count("string")))
    docs = [(i if i != 41 else None, t, "en", f"host{i % 2}", *own) for i, t in enumerate(texts)] + [(2, good[2], None, None, *own)]
    written(spark, folder, docs, [(i, int(i < 40), 0) for i in range(60)], [("one", item), (None, None)])
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", *[c.split()[0] for c in OWN.split(", ")], "token_ids", "n_tokens"]
    rows = result.collect()
    assert {r[4:14] for r in rows} == {own}
    assert sorted(r.text.removesuffix(" more") for r in rows) == sorted(t for t in good if t != good[5])
    assert all(r.n_tokens == len(r.token_ids) // 4 > 0 for r in rows)


def test_empty_tables_give_no_rows(spark, folder):
    written(spark, folder, [], [], [])
    assert corpus_pipeline.run(spark, folder).where(F.lit(True)).count() == 0
