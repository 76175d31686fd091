"""Language-model scores against probabilities worked out token by token. Texts are made up for the test."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from waypoint.llm import katz

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, train boolean"


def keeps(counts):
    rare = [sum(c == r for c in counts.values()) for r in range(katz.RARE + 2)]
    kept = katz.good_turing(rare)
    return {key: kept[c] if c <= katz.RARE else c for key, c in counts.items()}


class Model:
    """The same model with plain counters."""

    def __init__(self, texts):
        self.words = Counter(word for text in texts for word in text)
        self.pairs = Counter(pair for text in texts for pair in zip([""] + text[:-1], text))
        self.total, self.shares = self.words.total(), keeps(self.pairs)
        self.alone = {word: kept / (self.total + 1) for word, kept in keeps(self.words).items()}
        self.unknown = 1 - sum(self.alone.values())

    def probability(self, before, word):
        if (before, word) in self.pairs:
            return self.shares[before, word] / (self.words[before] + 1)
        weight = 1
        if before in self.words:
            seen = [second for first, second in self.pairs if first == before]
            left = 1 - sum(self.shares[before, second] for second in seen) / (self.words[before] + 1)
            weight = left / (1 - sum(self.alone[second] for second in seen))
        return weight * self.alone.get(word, self.unknown)


def test_scores_equal_plain_katz_and_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 200)
    random.seed(1)
    vocabulary = "a b c d e f g H é 1 zz".split()
    rows = [(i, None if i == 3 else "" if i == 4 else " ".join(random.choices(vocabulary[:3 + i % 9], k=random.randint(1, 40))) + "\n" * (i % 2), i % 4 != 0)
            for i in range(60)]
    rows += [(None, "a b new", False), (7, "a a", True), (8, "x" * 5000, None)]
    texts = [(doc_id, (text or "").translate(LOWER).split() + [""], train) for doc_id, text, train in rows]
    model = Model([text for _, text, train in texts if train])
    for before in [*model.words, "never"]:
        assert math.isclose(sum(model.probability(before, word) for word in [*model.words, "never"]), 1)

    def wanted(text):
        base = sum(math.log10((model.words[w] + 0.1) / (model.total + 0.1 * (len(model.words) + 1))) for w in text)
        return round(base, 6), round(sum(math.log10(model.probability(*pair)) for pair in zip([""] + text[:-1], text)), 6)

    docs = spark.createDataFrame(rows, DOCS).withColumn("block", F.lit("clash")).repartition(3)
    found = Counter((*tuple(row)[:4], round(row.base_score, 6), round(row.score, 6)) for row in katz.katz_scores(docs, F.col("train")).collect())
    assert found == Counter((doc_id, len(text), sum(w in model.words for w in text), model.total, *wanted(text)) for doc_id, text, _ in texts)


def test_without_training_texts_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", False)], DOCS)
    assert [tuple(row) for row in katz.katz_scores(docs, F.col("train")).collect()] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert katz.katz_scores(docs.limit(0), F.col("train")).count() == 0
