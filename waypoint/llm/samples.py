"""Bounded samples of labelled texts to learn from, and the rule that holds rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MOST_CHARACTERS = 5_000_000


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`; splits rows into learned and held-out ones."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int,
                   most_characters: int = MOST_CHARACTERS) -> list[tuple[str, object]]:
    """Up to `per_label` whole texts of each label, with it, for training on the driver.

    `docs` has doc_id and text, `labels` has doc_id and label. Texts are taken by a hash of doc_id, so the
    sample is the same on every run, until a label's texts have `most_characters`; the one that reaches
    this is still taken whole. Null labels and null and empty texts take no place. Of rows with one
    doc_id, the first text and label in their own order are learned from.
    """
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    # From 0 to 1, evenly. Only rows below a cut that leaves about twice as many as needed are numbered.
    chance = F.call_function("shiftrightunsigned", F.xxhash64("doc_id"), F.lit(1)) / float(1 << 63)
    usable = (labels.select("doc_id", "label").where("label is not null")
              .join(texts.select("doc_id", F.length("text").alias("size")), "doc_id").withColumn("chance", chance))
    cuts = usable.groupBy("label").agg((F.lit(2 * per_label + 50) / F.approx_count_distinct("doc_id")).alias("cut"))
    sized = (usable.join(cuts, "label").where("chance < cut").groupBy("doc_id")
             .agg(F.min("label").alias("label"), F.min("chance").alias("chance"), F.max("size").alias("size")))
    order = Window.partitionBy("label").orderBy("chance", "doc_id")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = (sized.withColumn("place", F.row_number().over(order)).withColumn("before", before)
              .where((F.col("place") <= per_label) & (F.col("before") < most_characters)).select("doc_id", "label"))
    # At most per_label rows for each label.
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect()
    return [(row["text"], row["label"]) for row in sorted(found, key=lambda row: row["doc_id"])]
