"""Toxicity with a bidirectional gated recurrent network over overlapping windows of words.

Every word has a word input and character inputs: how much likelier the word, and its character
groups, are in toxic texts of the sample. The network reads a window's words both ways, attention
pools its states, and the pooled state is scored. All of a text is read, in windows that share half
their words with the next, so a passage of up to half a window lies whole in one of them, and of a
longer one at least three quarters. A text's score is that of its most toxic window.
"""

from __future__ import annotations

import copy
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .samples import labelled_texts
from .training import Adam, sigmoid
from .words import WordRows, code_points, in_steps, kept_rows, substring_hashes

WINDOW, STRIDE = 64, 32
HIDDEN, ATTENTION, INPUTS = 8, 8, 4
GROUP_LENGTHS = 4, 5, 6
TABLE_BITS = 20
TEXTS_PER_LABEL = 1000
ROUNDS, EPOCHS, LEAST_STEPS, BATCH, RATE = 3, 2, 60, 128, 0.01
WINDOWS_AT_ONCE = 2048
CHARACTERS_AT_ONCE = 1 << 16
MOST_WORDS = 300_000
SMOOTHING = 3
CLEAN_SHARE = 0.75  # of the loss; a text has many windows, and each is a chance of a false alarm
NOT_LETTERS = re.compile(r"[\W\d_]+")


def word_keys(words: list[str]):
    """Yield, for stretches of words: their positions, word keys, and character group keys with owners."""
    bare = ["^" + NOT_LETTERS.sub("", word.lower()) + "$" for word in words]
    order, at = sorted(range(len(bare)), key=lambda i: len(bare[i])), 0
    while at < len(order):
        some = order[at:at + max(1, CHARACTERS_AT_ONCE // len(bare[order[min(at + 2047, len(order) - 1)]]))][:2048]
        at += len(some)
        own = [bare[i] for i in some]
        ends = np.array(list(map(len, own)))
        groups, owners = [], []
        for length, hashes in substring_hashes(code_points(own), max(GROUP_LENGTHS)):
            if length in GROUP_LENGTHS:
                owner, start = np.nonzero(np.arange(hashes.shape[1]) <= (ends - length)[:, None])
                groups.append(hashes[owner, start] >> np.uint64(64 - TABLE_BITS))
                owners.append(owner)
        none = [np.empty(0, np.int64)]
        yield (np.array(some), np.array([zlib.crc32(word.encode("utf-8", "surrogatepass")) >> 32 - TABLE_BITS for word in own]),
               np.concatenate(groups or none).astype(np.int64), np.concatenate(owners or none))


def occurrences(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts of each label hashed words and character groups occur, and texts by label."""
    rows = WordRows(lambda words: np.empty((len(words), 0)), most=1 << 40)
    found = rows.rows(texts)
    words, groups = np.zeros(len(rows), np.int64), [np.empty(0, np.int64)] * len(rows)
    for some, keys, group, owner in word_keys(list(rows)):
        words[some] = keys
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(some)))
        group = group[order]
        for i, start, end in zip(some, np.r_[0, ends], ends):
            groups[i] = group[start:end]
    seen = np.zeros((2, 2, 1 << TABLE_BITS), np.float32)
    for own, label in zip(found, toxic.astype(int)):
        own = np.unique(own)
        seen[0, label, np.unique(words[own])] += 1
        seen[1, label, np.unique(np.concatenate([groups[i] for i in own] or [words[:0]]))] += 1
    return seen, np.bincount(toxic.astype(int), minlength=2)


class Odds:
    """How much likelier hashed words and character groups are in toxic texts, as logarithms."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        seen, count = occurrences(texts, toxic)
        # Smoothing in proportion to the texts of each label: keys that never occurred say nothing.
        totals = (count + 1)[:, None]
        added = SMOOTHING * totals / totals.mean()
        self.words, self.groups = (np.diff(np.log((s + added) / totals), axis=0)[0].astype(np.float16) for s in seen)

    def averaged(self, other: Odds) -> Odds:
        """Odds as large as those of either sample, but with less chance in them."""
        mean = copy.copy(self)
        mean.words, mean.groups = (self.words + other.words) / 2, (self.groups + other.groups) / 2
        return mean

    def inputs(self, words: list[str]) -> np.ndarray:
        """The word's own odds, then the highest, mean and lowest of its character groups."""
        inputs = np.zeros((len(words), INPUTS), np.float32)
        for some, keys, group, owner in word_keys(words):
            odds, count = self.groups[group].astype(np.float32), np.maximum(np.bincount(owner, minlength=len(some)), 1)
            highest, lowest = np.zeros(len(some), np.float32), np.zeros(len(some), np.float32)
            np.maximum.at(highest, owner, odds)
            np.minimum.at(lowest, owner, odds)
            inputs[some] = np.stack([self.words[keys], highest, np.bincount(owner, odds, len(some)) / count, lowest], axis=1)
        return inputs


def windows(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlapping windows of texts given as word rows: the words, their count, and the text.

    Windows start every STRIDE words until one reaches the text's end. Empty texts have an empty one.
    """
    sizes = np.array(list(map(len, rows)), np.int64)
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(rows)), count)
    start = STRIDE * (np.arange(len(text)) - (np.cumsum(count) - count)[text])
    joined = np.concatenate([*rows, np.zeros(WINDOW, np.int32)])
    at = (np.cumsum(sizes) - sizes)[text] + start
    return np.lib.stride_tricks.sliding_window_view(joined, WINDOW)[at], np.minimum(sizes[text] - start, WINDOW), text


class ToxicityModel:
    """The network's weights; `inputs` are a word's four numbers."""

    def __init__(self):
        random = np.random.default_rng(5)
        shapes = {"attend": (2 * HIDDEN, ATTENTION), "attention": (ATTENTION,), "score": (2 * HIDDEN,), "score_bias": (1,)}
        for way in ("ahead", "back"):
            shapes |= {f"{way}_in": (INPUTS, 3 * HIDDEN), f"{way}_bias": (3 * HIDDEN,), f"{way}_state": (HIDDEN, 3 * HIDDEN)}
        self.weights = {k: random.normal(0, 0 if "bias" in k else shape[0] ** -0.5, shape).astype(np.float32) for k, shape in shapes.items()}
        self.odds, self.name = None, uuid.uuid4().hex

    def projected(self, inputs: np.ndarray) -> np.ndarray:
        """What a word adds to the gates, for both reading directions."""
        return np.concatenate([inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in ("ahead", "back")], axis=1)

    def read(self, way: str, table: np.ndarray, words: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each word in one direction; `words` are rows of the projections in `table`, by place and window."""
        state, weight = np.zeros((words.shape[1], HIDDEN), np.float32), self.weights[f"{way}_state"]
        states = np.empty((len(words), words.shape[1], HIDDEN), np.float32)
        for t in range(len(words)) if way == "ahead" else range(len(words) - 1, -1, -1):
            before, held, word = state, state @ weight, table[words[t]]
            gates = sigmoid(word[:, :2 * HIDDEN] + held[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(word[:, 2 * HIDDEN:] + reset * held[:, 2 * HIDDEN:])
            state = states[t] = (before + update * (fresh - before)) * there[t]
            if keep is not None:
                keep.append((t, before, held[:, 2 * HIDDEN:], update, reset, fresh))
        return states

    def forward(self, table: np.ndarray, words: np.ndarray, sizes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of each window, given all words' projections and the windows' word rows."""
        there = (np.arange(WINDOW)[:, None] < sizes)[:, :, None].astype(np.float32)
        table = table if len(table) else np.zeros((1, 6 * HIDDEN), np.float32)
        steps = {way: None if keep is None else [] for way in ("ahead", "back")}
        states = np.concatenate([self.read(way, table[:, i * 3 * HIDDEN:(i + 1) * 3 * HIDDEN], words.T, there, steps[way])
                                 for i, way in enumerate(steps)], axis=2)
        seen = np.tanh(states @ self.weights["attend"])
        weight = np.exp(seen @ self.weights["attention"]) * there[:, :, 0]
        weight /= np.maximum(weight.sum(0), 1e-30)
        pooled = np.einsum("tw,twh->wh", weight, states)
        if keep is not None:
            keep |= {"there": there, "steps": steps, "states": states, "seen": seen, "weight": weight, "pooled": pooled}
        return sigmoid(pooled @ self.weights["score"] + self.weights["score_bias"])

    def slopes(self, inputs: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients through time; `inputs` are the words' numbers by place and window."""
        w, states, weight, seen = self.weights, kept["states"], kept["weight"], kept["seen"]
        found = {"score": kept["pooled"].T @ error, "score_bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["score"]
        pull = weight * (states * to_pooled).sum(2)
        attention = pull - weight * pull.sum(0)
        to_seen = attention[:, :, None] * w["attention"] * (1 - seen**2)
        found["attention"] = np.einsum("tw,twa->a", attention, seen)
        found["attend"] = np.einsum("twh,twa->ha", states, to_seen)
        to_states = weight[:, :, None] * to_pooled + to_seen @ w["attend"].T
        for i, way in enumerate(("ahead", "back")):
            own, later, state_slope = to_states[:, :, i * HIDDEN:(i + 1) * HIDDEN], 0, np.zeros_like(w[f"{way}_state"])
            into = np.zeros((*inputs.shape[:2], 3 * HIDDEN), np.float32)
            for t, before, held, update, reset, fresh in reversed(kept["steps"][way]):
                slope = (own[t] + later) * kept["there"][t]
                to_fresh = slope * update * (1 - fresh**2)
                to_update = slope * (fresh - before) * update * (1 - update)
                into[t] = np.concatenate([to_update, to_fresh * held * reset * (1 - reset), to_fresh], axis=1)
                to_held = into[t].copy()
                to_held[:, 2 * HIDDEN:] *= reset
                state_slope += before.T @ to_held
                later = slope * (1 - update) + to_held @ w[f"{way}_state"].T
            found |= {f"{way}_state": state_slope, f"{way}_bias": into.sum((0, 1)), f"{way}_in": np.einsum("twi,twg->ig", inputs, into)}
        return found

    def window_scores(self, inputs: np.ndarray, sizes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of each window, given its words' numbers."""
        scores = []
        for at in range(0, len(inputs), WINDOWS_AT_ONCE):
            table = self.projected(inputs[at:at + WINDOWS_AT_ONCE].reshape(-1, INPUTS))
            scores.append(self.forward(table, np.arange(len(table)).reshape(-1, WINDOW), sizes[at:at + WINDOWS_AT_ONCE], keep))
        return np.concatenate(scores)

    def text_scores(self, inputs: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
        """The highest window score of each text, given all words' numbers and the texts' word rows."""
        words, sizes, text = windows(rows)
        inputs, scores = inputs if len(inputs) else np.zeros((1, INPUTS), np.float32), []
        for at in range(0, len(words), WINDOWS_AT_ONCE):
            # Projections are twelve times as large as the numbers, so only those of these windows' words are held.
            own, place = np.unique(words[at:at + WINDOWS_AT_ONCE], return_inverse=True)
            scores.append(self.forward(self.projected(inputs[own]), place.reshape(-1, WINDOW), sizes[at:at + WINDOWS_AT_ONCE]))
        return np.maximum.reduceat(np.concatenate(scores), np.searchsorted(text, np.arange(len(rows))))


def highest(text: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The position of each text's window with the highest score."""
    order = np.lexsort((-score, text))
    return order[np.unique(text[order], return_index=True)[1]]


def fit(model: ToxicityModel, adam: Adam, random: np.random.Generator, inputs: np.ndarray, targets: np.ndarray, sizes: np.ndarray) -> None:
    """Train on windows for some epochs, more if they are few."""
    share = np.where(targets == 1, (1 - CLEAN_SHARE) / max(targets.sum(), 1), CLEAN_SHARE / max((1 - targets).sum(), 1)) * len(targets)
    for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // len(targets)))):
        order = random.permutation(len(targets))
        for at in range(0, len(order), BATCH):
            some, kept = order[at:at + BATCH], {}
            error = (model.window_scores(inputs[some], sizes[some], kept) - targets[some]) * share[some] / len(some)
            adam.apply(model.slopes(inputs[some].transpose(1, 0, 2), kept, error.astype(np.float32)))


def border(score: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that best parts clean texts' scores from toxic ones', in the middle of its gap."""
    order = np.argsort(score)
    logit, toxic = np.log(score[order] + 1e-9) - np.log(1 - score[order] + 1e-9), toxic[order]
    missed = np.r_[0, np.cumsum(toxic)] / max(toxic.sum(), 1) * (1 - CLEAN_SHARE)
    alarms = np.r_[np.cumsum((1 - toxic)[::-1])[::-1], 0] / max((1 - toxic).sum(), 1) * CLEAN_SHARE
    edges = np.r_[min(logit[0], 0), logit, max(logit[-1], 0)]
    best = np.argmin(missed + alarms - 1e-6 * np.diff(edges))
    return float(edges[best] + edges[best + 1]) / 2


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Learn from `text` of `docs` and `label` (0 or 1) of `labels`, joined by doc_id.

    At most `texts_per_label` texts of each label are learned from. The network is trained on each
    half of them with odds from the other half, so that it sees words as it will in new texts: on
    every text's window with the highest odds, on one more of each clean text, and then on the clean
    windows that it gets most wrong. Last, scores are shifted so that 0.5 parts the labels best. Without any usable row all scores are near one half.
    """
    sample, model, random = labelled_texts(docs, labels, texts_per_label), ToxicityModel(), np.random.default_rng(11)
    sample.sort(key=lambda row: row[1])  # so that each half has texts of both labels
    texts, toxic = [text for text, _ in sample], np.array([label for _, label in sample], np.float32)
    halves = [Odds(texts[half::2], toxic[half::2]) for half in (0, 1)]
    model.odds = halves[0].averaged(halves[1])
    pools = []
    for half in (0, 1):
        rows = WordRows(halves[1 - half].inputs, most=1 << 40)
        own = rows.rows(texts[half::2])
        if own:
            words, sizes, text = windows(own)
            there = (np.arange(WINDOW) < sizes[:, None])[:, :, None]
            inputs, label = rows.table[words] * there, toxic[half::2][text]
            strength = (inputs[:, :, :2].sum(2) ** 3).sum(1)
            chosen = np.concatenate([highest(text, strength), highest(text, random.random(len(text)) * (label == 0))])
            pools.append((inputs, sizes, text, label, chosen))
    adam = Adam(model.weights, RATE)
    for last in [False] * (ROUNDS - 1) + [True] if pools else []:
        fit(model, adam, random, *(np.concatenate([pool[i][pool[4]] for pool in pools]) for i in (0, 3, 1)))
        tops = []
        for i, (inputs, sizes, text, label, chosen) in enumerate(pools):
            some = np.flatnonzero((label == 0) | last)
            score = model.window_scores(inputs[some], sizes[some])
            top = highest(text[some], score)
            tops.append((score[top], label[some[top]]))
            pools[i] = inputs, sizes, text, label, np.concatenate([chosen, some[top]])
    if pools:
        model.weights["score_bias"] -= border(*map(np.concatenate, zip(*tops)))
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of each text from 0 to 1; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        words = kept_rows(model.name, lambda: WordRows(model.odds.inputs, MOST_WORDS))
        scores = [model.text_scores(words.table, rows) for rows in map(words.rows, in_steps(texts))]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)
