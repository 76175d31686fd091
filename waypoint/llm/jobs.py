"""Ready-made jobs over a folder of `<name>.parquet` tables: documents, embeddings, labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from waypoint.session import new_work_dir

from .bpe import round_trip_digests
from .katz import katz_scores
from .language import language_of, learn_languages
from .onebit import nearest
from .packing import pack_documents
from .prefix_trie import hashed_turns, prefix_trie
from .quality import learn_quality, quality_of
from .resampling import resample
from .samples import id_remainder
from .simhash import near_copies
from .token_files import read_token_files, write_token_files
from .topk import top_products
from .toxicity import learn_toxicity, toxicity_of


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, see `pack_documents`."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat token files in the shared folder and read them back."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), folder, end_id=0)
    return read_token_files(spark, folder)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    digests = round_trip_digests(F.col("text"), tokenizer_path("word_bpe_49k.json"))
    return table(spark, tables_dir, "documents").select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out), tokenizer_path("piece_bpe_32k.model"))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-copies it belongs to."""
    return near_copies(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by one-bit codes."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)


def top_integer_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, on components in steps of 1/64."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x)).cast("double"))
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", scaled.alias("embedding"))
    return top_products(vectors.where("vec_id % 20 = 0"), vectors)


def _scored(spark: SparkSession, tables_dir: str, label: str, learn, score, threshold: float) -> DataFrame:
    """Every document's score, learned from the labelled ones that aren't held out."""
    docs, held_out = table(spark, tables_dir, "documents"), id_remainder(F.col("doc_id"), 5) == 0
    model = learn(docs, table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col(label).alias("label")))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; those from 0.3 count as good."""
    return _scored(spark, tables_dir, "quality", learn_quality, quality_of, 0.3)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; those from 0.5 count as toxic."""
    return _scored(spark, tables_dir, "toxic", learn_toxicity, toxicity_of, 0.5)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a language model of nine tenths of them."""
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scores = katz_scores(table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of the conversations' prefixes, see `prefix_trie`."""
    return prefix_trie(hashed_turns(table(spark, tables_dir, "conversations")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words are like the benchmark's likeliest."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=10, seed=2024)
