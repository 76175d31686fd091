"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability
in a language is the sum over all ways to cut it into pieces, which a forward pass over its
characters adds up; a text's is the product over its words. Piece probabilities are learned by
expectation-maximisation, with expected piece counts over the same segmentations.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from .samples import labelled_texts
from .words import WordRows, code_points, in_steps, kept_rows, substring_hashes

UNDETERMINED = "und"
WORD_START = "▁"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_RUN = 32
TEXTS_PER_LANGUAGE = 200
ROUNDS = 2
UNKNOWN_LETTER = 1e-7
SMOOTHING = 0.1
WORDS_AT_ONCE = 4096


def letter_runs(word: str) -> list[str]:
    """The lower-case runs of letters of a word, cut into stretches of LONGEST_RUN."""
    runs = LETTERS.findall(word.lower())
    if not all(map(str.isalpha, runs)):  # the pattern takes number signs such as ½ for letters
        runs = "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()
    return [WORD_START + run[at:at + LONGEST_RUN] for run in runs for at in range(0, len(run), LONGEST_RUN)]


class PieceModel:
    """Piece probabilities per language over a vocabulary given as hashes of its pieces."""

    def __init__(self, languages: list[str], pieces: np.ndarray, longest: int):
        self.languages, self.longest, self.name = languages, longest, uuid.uuid4().hex
        self.pieces = np.sort(pieces)
        # After the pieces: a letter that is no piece, and no piece at all.
        self.probability = np.full((len(pieces) + 2, len(languages)), 1 / len(pieces), np.float64)
        self.probability[-2:] = [[UNKNOWN_LETTER], [0]]

    @functools.cached_property
    def slots(self) -> np.ndarray:
        """For each value of a hash's top 20 bits, the first piece at or after it."""
        return np.searchsorted(self.pieces, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "slots"}

    def find(self, hashes: np.ndarray, single: bool) -> np.ndarray:
        """The number of the piece with each hash, or that of an unknown letter or no piece."""
        at, none = self.slots[hashes >> np.uint64(44)], len(self.pieces) + (not single)
        found = np.full(hashes.shape, none, np.int32)
        for step in range(self.crowding):
            near = np.minimum(at + step, len(self.pieces) - 1)
            np.copyto(found, near, where=self.pieces[near] == hashes)
        return found

    @functools.cached_property
    def crowding(self) -> int:
        """The most pieces that share a slot."""
        return int(np.bincount((self.pieces >> np.uint64(44)).astype(np.int64)).max())

    def lattice(self, runs: list[str]):
        """Per length: the pieces at each start; and where each run ends."""
        points = code_points(runs)
        ends = (points != 0).sum(1)
        return points.shape[1], ends, {n: self.find(h, n == 1) for n, h in substring_hashes(points, self.longest)}

    def forward(self, runs: list[str]) -> tuple:
        """Probability of every prefix of every run, over all of its segmentations."""
        width, ends, pieces = self.lattice(runs)
        reach = np.zeros((width + 1, len(runs), len(self.languages)))
        reach[0] = 1
        for end in range(1, width + 1):
            for length in range(1, min(end, self.longest) + 1):
                found = pieces[length][:, end - length]
                real = np.flatnonzero(found < len(self.pieces) + 1)
                reach[end, real] += reach[end - length, real] * self.probability[found[real]]
        return reach, ends, pieces

    def run_scores(self, runs: list[str]) -> np.ndarray:
        """Log probability of each run in each language."""
        scores = np.zeros((len(runs), len(self.languages)))
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        for at in range(0, len(runs), WORDS_AT_ONCE):
            some = order[at:at + WORDS_AT_ONCE]
            reach, ends, _ = self.forward([runs[i] for i in some])
            scores[some] = np.log(reach[ends, np.arange(len(some))])
        return scores

    def learn(self, runs: list[str], counts: np.ndarray) -> None:
        """One round of expectation-maximisation on runs and their counts per language."""
        expected = np.full_like(self.probability, SMOOTHING)
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        for at in range(0, len(runs), WORDS_AT_ONCE):
            some = order[at:at + WORDS_AT_ONCE]
            reach, ends, pieces = self.forward([runs[i] for i in some])
            row = np.arange(len(some))
            rest = np.zeros_like(reach)
            rest[ends, row] = counts[some] / reach[ends, row]
            used, shares = [], []
            for start in range(len(reach) - 2, -1, -1):
                for length in range(1, min(len(reach) - 1 - start, self.longest) + 1):
                    found = pieces[length][:, start]
                    real = np.flatnonzero(found < len(self.pieces) + 1)
                    onward = self.probability[found[real]] * rest[start + length, real]
                    rest[start, real] += onward
                    used.append(found[real])
                    shares.append(reach[start, real] * onward)
            used, shares = np.concatenate(used), np.concatenate(shares)
            for k in range(len(self.languages)):
                expected[:, k] += np.bincount(used, shares[:, k], len(expected))
        self.probability[:-2] = expected[:-2] / expected[:-2].sum(0)

    def word_features(self, words: list[str]) -> np.ndarray:
        """Per word: its log probability in each language, and its number of letter runs."""
        runs = [letter_runs(word) for word in words]
        features = np.zeros((len(words), len(self.languages) + 1), np.float32)
        features[:, -1] = list(map(len, runs))
        owner = np.repeat(np.arange(len(words)), features[:, -1].astype(int))
        if len(owner):
            scores = self.run_scores([run for own in runs for run in own])
            for k in range(len(self.languages)):
                features[:, k] = np.bincount(owner, scores[:, k], len(words))
        return features


def learn_languages(docs: DataFrame, vocabulary_path: str, texts_per_language: int = TEXTS_PER_LANGUAGE) -> PieceModel:
    """Learn piece probabilities from `text` and `lang` of at most `texts_per_language` texts each.

    `vocabulary_path` is a sentencepiece model file; only its list of pieces is used. Without any
    usable row the model knows no language and calls every text undetermined.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    pieces = [p for i in range(vocabulary.get_piece_size())
              if LETTERS.fullmatch((p := vocabulary.id_to_piece(i)).removeprefix(WORD_START) or "a")]
    longest = max(map(len, pieces))
    hashes = np.concatenate([h[:, 0] for n in range(1, longest + 1)
                             for k, h in substring_hashes(code_points([p for p in pieces if len(p) == n]), n) if k == n])
    sample = labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), texts_per_language)
    languages = sorted({language for _, language in sample})
    model = PieceModel(languages, hashes, longest)
    counts: dict[str, np.ndarray] = {}
    for k, language in enumerate(languages):
        for word, times in Counter(word for text, own in sample if own == language for word in text.split()).items():
            for run in letter_runs(word):
                counts.setdefault(run, np.zeros(len(languages)))[k] += times
    for _ in range(ROUNDS if counts else 0):
        model.learn(list(counts), np.array(list(counts.values())))
    return model


def language_of(text: Column, model: PieceModel) -> Column:
    """struct<lang: string, score: double>: the likeliest language and its posterior probability.

    Null texts and texts without a letter are `und`, with score 0. Languages count as equally
    likely beforehand; ties go to the first in alphabetical order.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        words = kept_rows(model.name, lambda: WordRows(model.word_features))
        names, scores = [], []
        for rows in (own for some in in_steps(texts) for own in words.rows(some)):
            total = words.table[rows].sum(0, dtype=np.float64)
            if total[-1] == 0 or not model.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            best = int(total[:-1].argmax())
            names.append(model.languages[best])
            scores.append(float(1 / np.exp(np.minimum(total[:-1] - total[best], 0)).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return identify(text)
