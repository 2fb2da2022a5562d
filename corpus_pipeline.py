"""Turn raw documents into token ids for training a language model.

``STAGES`` lists (name, function); each function takes (spark, docs, folder) and
returns a DataFrame, which is written as Parquet and read again as the next one's
``docs``. All but the last keep the columns of the documents table:

1. quality rules: rejects documents that are too short, repetitive or incompressible;
2. quality classifier: rejects documents of poor quality by their text and site;
3. near-duplicates: keeps one document of each class;
4. benchmark decontamination: drops documents that hold a passage of a test item;
5. token ids: byte-level BPE ids and their number, beside the documents' own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm import byte_bpe, compression_rules, decontamination, near_duplicates, site_quality
from stockmart.llm.common import read_table, settled
from stockmart.session import work_folder


def packed(docs: DataFrame, *read: str) -> DataFrame:
    """``text``, the columns ``read``, and all columns but the text in ``document``.

    There an operator that adds columns of its own can't overwrite them.
    """
    return docs.select("text", *read, F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return unpacked(compression_rules.judge(compression_rules.measure(packed(docs))).where("kept"), docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    weights = site_quality.fit_classifier(docs.select("doc_id", "text"), read_table(spark, folder, "labels"))
    return unpacked(site_quality.judge(packed(docs, "source", "lang"), weights).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each class. Ids do not matter: repeated and null ones are rows like any other."""
    rows = settled(packed(docs).withColumn("row", F.monotonically_increasing_id()))
    copies = near_duplicates.find_classes(rows, "row").where("not kept").select("row")
    return unpacked(rows.join(copies, "row", "left_anti"), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = decontamination.find_items(packed(docs), read_table(spark, folder, "benchmark"))
    return unpacked(found.where(F.size("hits") == 0), docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``, which replace columns of the same names."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs, ranks_file)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``, each written to a new work folder and read again."""
    docs = read_table(spark, folder, "documents")
    target = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
