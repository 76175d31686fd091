"""From raw documents to packed training sequences: language, toxicity, near-copies, packing.

Each stage takes the documents that the one before it kept and is written before the next one
reads it, so a failed run can be taken up again and no stage's work is done twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from waypoint.llm.jobs import table, tokenizer_path
from waypoint.llm.language import UNDETERMINED, language_of, learn_languages
from waypoint.llm.packing import pack_documents
from waypoint.llm.simhash import near_copies
from waypoint.llm.toxicity import learn_toxicity, toxicity_of
from waypoint.session import new_work_dir

LEAST_CERTAIN = 0.5
TOXIC_FROM = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, or whose language is less likely than not."""
    found = language_of(F.col("text"), learn_languages(docs, tokenizer_path("piece_bpe_32k.model")))
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= LEAST_CERTAIN))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxic window."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity_of(F.col("text"), learn_toxicity(docs, labels)) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies: that with the smallest doc_id.

    Ties go to the smaller hash of the text, and rows without a doc_id come last. Texts that share a
    doc_id are judged each on its own, and of rows that repeat both, one stays.
    """
    rows = near_copies(docs).groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("times"))
    first = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_hash", "times")).alias("first")
    kept = rows.groupBy("group").agg(first).select("first.*").checkpoint()
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    found = docs.join(kept, same, "left_semi")
    return found if kept.where("times > 1").isEmpty() else found.dropDuplicates(["doc_id", "text"])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the documents' tokens lie in sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the stages' results stay in the shared folder."""
    folder, docs = new_work_dir(spark, "corpus"), table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
