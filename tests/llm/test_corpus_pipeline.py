"""The stages of the corpus pipeline on made-up documents with nulls, repeats and extra columns."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, component_id int, label string, score double"
SYLLABLES = {"aa": ["the", "ing", "er", "on", "and", "th"], "bb": ["der", "sch", "ung", "ein", "ich", "keit"]}


def text(rng, language, words=80):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "x", 0.5) for i, t, lang in rows], SCHEMA)


def kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(1)
    one, two, three, four = (text(rng, "aa", 500) for _ in range(4))
    rows = [(5, one), (3, one + " more"), (3, two), (9, two), (7, three), (7, three), (None, three), (None, four), (None, four),
            (8, None), (2, "")]
    docs = table(spark, [(*row, "aa") for row in rows])
    found = pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == sorted([(3, one + " more"), (3, two), (7, three), (None, four), (2, "")], key=str)
    unique = docs.where("doc_id in (5, 9, 2)")
    assert kept(pipeline.drop_near_copies(spark, unique, "")) == kept(unique)
    assert pipeline.drop_near_copies(spark, docs.where("false"), "").count() == 0


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Two invented languages; every fourth document holds made-up insults and is labelled toxic."""
    rng, rows = random.Random(4), []
    for i in range(400):
        language = ("aa", "bb")[i // 4 % 2]
        words = text(rng, language).split()
        if i % 4 == 0:
            words[10:60:10] = ["zgrthe", "zgring", "zgrand", "zgron", "zgrer"]
        rows.append((i, " ".join(words), language))
    rows += [(1000, rows[1][1], "aa"), (1001, None, "aa"), (1002, "", None), (1003, "12 ½ !?", None), rows[2]]
    folder = str(tmp_path_factory.mktemp("tables"))
    table(spark, rows).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)] + [(1, None, None), (None, 1, 1)],
                                   "doc_id long, toxic int, quality int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_drop_what_they_should(spark, corpus):
    packed = pipeline.run(spark, corpus)
    per_document = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert all(row.n == row.tokens for row in per_document)
    found = {row.doc_id for row in per_document}
    clean = {i for i in range(400) if i % 4}
    assert len(found & clean) >= 0.97 * len(clean)
    assert len(found - clean) <= 3 and not found & {1000, 1001, 1002, 1003}


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet")).where("false")
    assert all(stage(spark, docs, corpus).count() == 0 for _, stage in pipeline.STAGES)
