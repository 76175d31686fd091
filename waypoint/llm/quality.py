"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its shares of characters by kind and
its repeated words; gated attention, learned from document labels alone, weighs the passages, and
the weighted sum is scored. One spoilt passage can thus decide over a long document.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .samples import labelled_texts
from .training import Adam, sigmoid

PASSAGE_BYTES = 512
TEXTS_PER_LABEL = 1000
HIDDEN, ATTENTION = 16, 8
STEPS, RATE, DECAY = 250, 0.02, 1e-4
PASSAGES_AT_ONCE = 2048

# Kinds of bytes: each ASCII punctuation mark is its own, then white space, digits, letters, others.
KIND = np.full(256, 5, np.int64)
KIND[[9, 11, 12, 13, 32]] = 0
KIND[10] = 1
KIND[list(string.digits.encode())] = 2
KIND[list(string.ascii_uppercase.encode())] = 3
KIND[list(string.ascii_lowercase.encode())] = 4
KIND[list(string.punctuation.encode())] = 6 + np.arange(len(string.punctuation))
KINDS = 6 + len(string.punctuation)
FEATURES = KINDS + 3
ODD = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.r_[1, np.full(PASSAGES_AT_ONCE * PASSAGE_BYTES, ODD, np.uint64)].astype(np.uint64))
INVERSES = np.cumprod(np.r_[1, np.full(PASSAGES_AT_ONCE * PASSAGE_BYTES, pow(ODD, -1, 1 << 64), np.uint64)].astype(np.uint64))


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of every text.

    Passages are stretches of PASSAGE_BYTES bytes. Null and empty texts have one empty passage.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    count = np.maximum(1, -(-np.diff(ends) // PASSAGE_BYTES))
    first = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(texts)), count)
    start = ends[owner] + PASSAGE_BYTES * (np.arange(len(owner)) - first[owner])
    stop = np.minimum(start + PASSAGE_BYTES, ends[owner + 1])
    parts = [_features(data[start[at]:stop[min(at + PASSAGES_AT_ONCE, len(start)) - 1]], (stop - start)[at:at + PASSAGES_AT_ONCE])
             for at in range(0, len(start), PASSAGES_AT_ONCE)]
    return np.concatenate([np.empty((0, FEATURES), np.float32), *parts]), first


def _features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares of byte kinds, of words that repeat one of the two before them, and of word starts."""
    passage, kind = np.repeat(np.arange(len(sizes)), sizes), KIND[data]
    found = np.zeros((len(sizes), FEATURES), np.float32)
    found[:, :KINDS] = np.bincount(passage * KINDS + kind, minlength=len(sizes) * KINDS).reshape(len(sizes), KINDS)
    inside = kind > 1
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    # A word's hash is the same wherever it stands: differences of running sums, shifted to zero.
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * POWERS[:len(data)], dtype=np.uint64)]
    word, at = (sums[stops] - sums[starts]) * INVERSES[starts], passage[starts]
    words = np.bincount(at, minlength=len(sizes))
    for back in (1, 2):
        same = (word[back:] == word[:-back]) & (at[back:] == at[:-back])
        found[:, KINDS + back - 1] = np.bincount(at[back:][same], minlength=len(sizes)) / np.maximum(words, 1) * np.maximum(sizes, 1)
    found[:, -1] = words
    return found / np.maximum(sizes, 1)[:, None]


class QualityModel:
    """Passage encoder, gated attention and score; weights start from a fixed seed."""

    def __init__(self, shift: np.ndarray, scale: np.ndarray):
        random = np.random.default_rng(3)
        shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "attend": (ATTENTION,), "score": (HIDDEN,), "score_bias": (1,)}
        self.weights = {k: random.normal(0, 0 if "bias" in k else shape[0] ** -0.5, shape) for k, shape in shapes.items()}
        self.shift, self.scale = shift, scale

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, owner = self.weights, np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(features)]))
        x = np.clip((features - self.shift) / self.scale, -6, 6)
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(code @ w["content"]), sigmoid(code @ w["gate"])
        weight = np.exp((content * gate) @ w["attend"])  # content and gate are at most 1, so this stays small
        weight /= np.add.reduceat(weight, first)[owner]
        bag = np.add.reduceat(weight[:, None] * code, first)
        return {"x": x, "owner": owner, "code": code, "content": content, "gate": gate, "weight": weight, "bag": bag,
                "score": sigmoid(bag @ w["score"] + w["score_bias"])}

    def slopes(self, found: dict[str, np.ndarray], first: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its slope in each document's logit."""
        w, code, weight, content, gate = self.weights, found["code"], found["weight"], found["content"], found["gate"]
        to_bag = (error[:, None] * w["score"])[found["owner"]]
        pull = weight * (to_bag * code).sum(1)
        attention = (pull - weight * np.add.reduceat(pull, first)[found["owner"]])[:, None]
        to_content = attention * w["attend"] * gate * (1 - content**2)
        to_gate = attention * w["attend"] * content * gate * (1 - gate)
        to_code = (weight[:, None] * to_bag + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - code**2)
        return {"encode": found["x"].T @ to_code, "encode_bias": to_code.sum(0), "content": code.T @ to_content, "gate": code.T @ to_gate,
                "attend": ((content * gate) * attention).sum(0), "score": found["bag"].T @ error, "score_bias": error.sum(keepdims=True)}


def learn_quality(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> QualityModel:
    """Learn from `text` of `docs` and `label` (0 or 1) of `labels`, joined by doc_id.

    At most `texts_per_label` texts of each label are learned from, both labels with equal weight.
    Without any usable row all scores are near one half.
    """
    sample = labelled_texts(docs, labels, texts_per_label)
    features, first = passages(pa.array([text for text, _ in sample], pa.string()))
    label = np.array([label for _, label in sample], float)
    if not len(sample):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES))
    model = QualityModel(features.mean(0), features.std(0) + 1e-3)
    share = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    adam = Adam(model.weights, RATE)
    for _ in range(STEPS):
        found = model.forward(features, first)
        slopes = model.slopes(found, first, (found["score"] - label) * share)
        adam.apply({k: v + DECAY * model.weights[k] for k, v in slopes.items()})
    return model


def quality_of(text: Column, model: QualityModel) -> Column:
    """The quality of each text from 0 to 1; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.forward(*passages(texts))["score"] if len(texts) else [], pa.float64())

    return score(text)
