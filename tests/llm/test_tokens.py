"""Encoding, packing and token files against the tokenizers library, on made-up texts."""

import hashlib
import os
import weakref
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waypoint.llm.bpe import PrefixEncoder, bpe_ids, bpe_text, round_trip_digests
from waypoint.llm.packing import OpenWindows, best_fit, pack_documents
from waypoint.llm.token_files import read_token_files, write_token_files
from waypoint.llm.tokens import TextEncoder, encoder
from waypoint.llm.words import forget_rows, kept_rows
from waypoint.session import new_work_dir

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
TEXTS = ["", None, " ", "a", "it's  we'll\n\nI'D", "ΣΑΣ é ́ ß İ", "x<|endoftext|>y", "a\x1cb  c", "日本語 🙂👍🏽", "aaaaaaaaa", "the cat " * 5000, "the cat " * 5000]
LIBRARY = {path: Tokenizer.from_file(path) for path in (WORD, BYTE)}
ENCODERS = {path: TextEncoder(path) for path in LIBRARY}
PREFIXES = PrefixEncoder(WORD)


def library_ids(path, text):
    return LIBRARY[path].encode(text or "", add_special_tokens=False).ids


def documents(spark, texts=TEXTS):
    # Extra columns whose names the operators use themselves.
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, sequence_id int")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aAbtheé ́'s.,!\n\t  Σ1½🙂\x1c<|>"), max_size=40))
def test_cached_encoding_equals_the_library(text):
    for path, encoder in ENCODERS.items():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(path, text)


@pytest.mark.parametrize("text", ["the<|endoftext|> cat  <|startoftext|><|endoftext|>", "It's\x1c a\x1fcat \x1d", "<|endoftext|>\x1e A b<|end"])
def test_texts_with_special_tokens_are_encoded_by_units(text):
    for path in LIBRARY:
        encoder = TextEncoder(path)
        encoder.tokenizer = None  # whole texts can't be encoded now
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(path, text)


@settings(max_examples=300, deadline=None)
@given(st.text("abehinrstuABĠ!éĺ", min_size=1, max_size=24))
def test_prefix_encoding_equals_the_library(word):
    try:
        ids = PREFIXES.encode(word)
    except ValueError:
        return  # a character outside the byte-level alphabet
    assert ids == [token.id for token in LIBRARY[WORD].model.tokenize(word)]


def test_round_trip_digests(spark):
    rows = documents(spark).select("text", round_trip_digests(F.col("text"), WORD).alias("d"), bpe_ids(F.col("text"), WORD).alias("ids"))
    for row in rows.select("*", bpe_text(F.col("ids"), WORD).alias("decoded")).collect():
        ids = library_ids(WORD, row.text)
        decoded = LIBRARY[WORD].decode(ids, skip_special_tokens=False)
        assert (row.ids, row.decoded) == (ids, decoded)
        assert row.d.asDict() == {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                  "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest()}


def test_tightest_window_is_found():
    tree, random = OpenWindows(50), np.random.default_rng(1)
    rooms: list[int] = []
    for need in random.integers(1, 50, 2000):
        found = tree.take(int(need))
        fits = [room for room in rooms if room >= need]
        assert (found and found[1]) == (min(fits) if fits else None)
        if fits:
            rooms.remove(min(fits))
        rooms.append(int(random.integers(1, 50)))
        tree.add(0, rooms[-1])
    assert best_fit([10, 6, 5, 4, 3], 10) == ([0, 1, 2, 1, 2], [0, 0, 0, 6, 5])


@pytest.mark.parametrize("per_group", [3, 100])
def test_packing_places_every_token_once(spark, per_group):
    pieces = pack_documents(documents(spark), WORD, 2, sequence_tokens=4096, documents_per_group=per_group).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        ids, own = np.array([*library_ids(WORD, TEXTS[doc_id]), 2], "<u4"), own.sort_values("start")
        assert own.length.sum() == len(ids) and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
        assert (own.start == own.length.cumsum() - own.length).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 4096
    assert pieces.doc_id.nunique() == len(TEXTS)
    assert pack_documents(documents(spark, []), WORD, 2).count() == 0


def test_token_files_give_back_every_document(spark):
    folder = new_work_dir(spark, "tokens")
    write_token_files(documents(spark).repartition(5), BYTE, folder, end_id=0)
    start = 0
    for row in read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = np.array([*library_ids(BYTE, TEXTS[row.doc_id]), 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = new_work_dir(spark, "no-tokens")
    write_token_files(documents(spark, []), BYTE, empty, end_id=0)
    assert read_token_files(spark, empty).count() == 0


def test_a_worker_keeps_one_word_table():
    class Table(dict):
        def __init__(self):
            self.make = self.items  # refers back to the table, as an encoder's functions do

    first = weakref.ref(kept_rows("first", Table))
    assert kept_rows("first", Table) is first()
    encoder(WORD)
    assert first() is None
    second = weakref.ref(encoder(WORD))
    kept_rows("third", Table)
    assert second() is None
    forget_rows()
