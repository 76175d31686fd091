"""Language, quality and toxicity models: held-out accuracy on made-up texts, and odd rows."""

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from waypoint.llm.language import PieceModel, language_of, learn_languages
from waypoint.llm.quality import learn_quality, quality_of
from waypoint.llm.samples import labelled_texts
from waypoint.llm.toxicity import STRIDE, WINDOW, ToxicityModel, learn_toxicity, toxicity_of, windows
from waypoint.llm.words import code_points, substring_hashes

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SYLLABLES = {"aa": ["the", "ing", "er", "on", "and", "th"], "bb": ["der", "sch", "ung", "ein", "ich", "keit"]}
ODD_TEXTS = [None, "", "12 !? ½ 10²", "word", "x" * 100_000]


def text(rng, language, words=120):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, count, spoil, share=2):
    """Made-up texts in two invented languages; every `share`-th is spoilt and labelled 1."""
    rng = random.Random(8)
    rows = []
    for i in range(count):
        own, language = None, ("aa", "bb")[i // share % 2]
        own = text(rng, language)
        rows.append((i, spoil(rng, own) if i % share == 0 else own, language, int(i % share == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")


def accuracy(scored):
    return scored.where("doc_id >= 200").agg(F.avg(((F.col("found") >= 0.5).cast("int") == F.col("label")).cast("int"))).first()[0]


def scores_of_odd_texts(spark, score):
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(score(F.col("text"))).collect()
    assert all(0 <= row[0] <= 1 for row in rows)


def test_languages(spark):
    docs = documents(spark, 300, lambda rng, t: t)
    model = learn_languages(docs.where("doc_id < 200"), PIECES)
    found = docs.select("lang", language_of(F.col("text"), model).alias("found"))
    assert found.where("lang != found.lang").count() == 0
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(language_of(F.col("text"), model).alias("f")).collect()
    assert [r.f.lang for r in odd[:3]] == ["und"] * 3 and all(r.f.lang in SYLLABLES for r in odd[3:])
    nothing = learn_languages(docs.where("false"), PIECES)
    assert docs.limit(1).select(language_of(F.col("text"), nothing)["lang"]).first()[0] == "und"


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "▁", "▁a"]
    model = PieceModel(["l"], np.concatenate([list(substring_hashes(code_points([p]), 3))[-1][1][:, 0] for p in pieces]), 3)
    word, total = "▁ababa", 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts, last = [], 0
        for at in [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]:
            parts.append(word[last:at])
            last = at
        total += all(p in pieces for p in parts) * len(pieces) ** -len(parts)
    assert model.run_scores([word])[0, 0] == pytest.approx(math.log(total))


def test_quality(spark):
    docs = documents(spark, 300, lambda rng, t: t[:300] + " ".join(w + "$$$" for w in t[300:].split()))
    model = learn_quality(docs.where("doc_id < 200"), docs.select("doc_id", "label"))
    assert accuracy(docs.withColumn("found", quality_of(F.col("text"), model))) >= 0.97
    scores_of_odd_texts(spark, lambda c: quality_of(c, model))
    scores_of_odd_texts(spark, lambda c: quality_of(c, learn_quality(docs.where("false"), docs.select("doc_id", "label"))))


def insulted(rng, own):
    words = own.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), "zgr" + rng.choice(SYLLABLES["aa"]))
    return " ".join(words)


def test_toxicity(spark):
    docs = documents(spark, 300, insulted)
    model = learn_toxicity(docs.where("doc_id < 200"), docs.select("doc_id", "label"))
    assert accuracy(docs.withColumn("found", toxicity_of(F.col("text"), model))) >= 0.95
    scores_of_odd_texts(spark, lambda c: toxicity_of(c, model))


def test_windows_cover_every_word():
    rows = [np.arange(n, dtype=np.int32) for n in (0, 1, WINDOW, WINDOW + 1, 500)]
    words, sizes, text_of = windows(rows)
    for i, own in enumerate(rows):
        seen = [w[:n] for w, n, t in zip(words, sizes, text_of) if t == i]
        assert set(np.concatenate(seen)) == set(own)
        assert all(b[0] == a[0] + STRIDE for a, b in zip(seen, seen[1:]))


def test_passages_of_half_a_window_lie_whole_in_one():
    words, sizes, _ = windows([np.arange(500, dtype=np.int32)])
    for start in range(500 - WINDOW // 2 + 1):
        assert any(w[0] <= start and start + WINDOW // 2 <= w[0] + n for w, n in zip(words, sizes)), start


def test_toxic_passage_is_found_at_every_position(spark):
    docs, rng = documents(spark, 200, insulted), random.Random(5)
    model = learn_toxicity(docs, docs.select("doc_id", "label"))
    clean = text(rng, "aa", 300).split()
    passage = text(rng, "aa", 30).split()
    passage[::10] = ["zgrthe", "zgring", "zgrand"]  # made-up insults
    rows = [(" ".join(clean[:at] + passage + clean[at:]),) for at in range(301)]
    found = spark.createDataFrame(rows, "text string").select(toxicity_of(F.col("text"), model).alias("found"))
    assert found.where("found < 0.5").count() == 0


def test_sample_places_go_to_usable_texts(spark):
    long = "word " * 5000
    rows = [(i, None if i % 3 == 0 else "" if i % 3 == 1 else long, "aa") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    assert labelled_texts(docs, docs, 15) == [(long, "aa")] * 15
    assert labelled_texts(docs, docs, 15, most_characters=2 * len(long) + 1) == [(long, "aa")] * 3


def test_repeated_ids_take_one_place(spark):
    rows = [(i % 10, f"text {i}", "aa") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = labelled_texts(docs, docs, 1000)
    assert len(found) == 10 and set(found) <= {row[1:] for row in rows}
    # Many rows of one label: the cut leaves enough to fill every place.
    many = spark.range(20_000).selectExpr("id as doc_id", "concat('t', id) as text", "1 as label")
    assert len(labelled_texts(many, many, 300)) == 300


def test_toxicity_gradients():
    model, rng = ToxicityModel(), np.random.default_rng(0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    inputs, sizes, label = rng.normal(size=(3, WINDOW, 4)), np.array([WINDOW, 5, 20]), np.array([1.0, 0, 1])

    def run(keep=None):
        table = model.projected(inputs.reshape(-1, 4))
        return model.forward(table, np.arange(len(table)).reshape(3, WINDOW), sizes, keep)

    kept = {}
    slopes = model.slopes(inputs.transpose(1, 0, 2), kept, run(kept) - label)
    for name, slope in slopes.items():
        weight, losses = model.weights[name], []
        for step in (1e-2, -2e-2):
            weight.flat[0] += step
            score = run()
            losses.append(-(label * np.log(score) + (1 - label) * np.log(1 - score)).sum())
        weight.flat[0] += 1e-2
        assert slope.flat[0] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.05, abs=2e-3), name
