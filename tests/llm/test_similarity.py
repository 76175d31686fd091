"""Vector searches, near-copies and the fixity audit against brute force, on made-up rows."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from waypoint.llm.components import connected_components
from waypoint.llm.fixity import differing_records
from waypoint.llm.onebit import nearest
from waypoint.llm.simhash import near_copies, near_fingerprints, text_fingerprint
from waypoint.llm.topk import top_products
from waypoint.llm import simhash, vectors as blocks


def vectors(spark, whole):
    random = np.random.default_rng(2)
    values = random.normal(0, 8, (300, 12))
    values[40:60] = values[40]  # repeated vectors, so scores tie
    values[7] = 0
    values = np.round(values) if whole else values
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    rows += [(300, None, 1), (301, [None] * 12, 1), (302, [float("nan")] * 12, 1), (303, [float("inf")] * 12, 1)]
    return values, spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")


@pytest.mark.parametrize("block_rows", [64, 8192])
@pytest.mark.parametrize(("search", "whole"), [(top_products, True), (nearest, False)])
def test_searches_equal_brute_force(spark, monkeypatch, search, whole, block_rows):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (block_rows,))
    values, table = vectors(spark, whole)
    found = search(table.where("vec_id % 20 = 0"), table, 20).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    for query in range(0, 300, 20):
        scores = values @ values[query]
        scores[[query] if whole else [query, 7]] = -np.inf
        best = np.lexsort((np.arange(300), -np.round(scores, 9)))[:20]
        own = found[found.query_id == query]
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, [values[v] @ values[query] for v in own.vec_id])
        hits, total = hits + len(set(own.vec_id) & set(best)), total + 20
    assert hits == total if whole else hits >= 0.9 * total
    assert set(found.query_id) == set(range(0, 300, 20))


def test_searches_with_few_or_no_candidates(spark):
    _, table = vectors(spark, True)
    for search in (top_products, nearest):
        assert search(table.where("vec_id = 1"), table.where("vec_id <= 3"), 20).count() == 3
        assert search(table.where("false"), table.where("false"), 20).count() == 0


def test_products_above_single_precision(spark):
    schema, score = "vec_id long, embedding array<double>", 64_000_001
    table = spark.createDataFrame([(i, [16_000_001.0] + [16_000_000.0] * 3) for i in (1, 2)], schema)
    found = top_products(spark.createDataFrame([(0, [1.0] * 4)], schema), table, 1).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, score)]


def test_every_block_of_queries_meets_every_block_of_vectors(spark, monkeypatch):
    # Small partitions are otherwise read together, which hides blocks that were sent to different ones.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        _, table = vectors(spark, True)
        queries = table.where("vec_id % 2 = 0")

        def pairs(left, right):
            return pa.table({"pairs": pa.array([len(left) * len(right)], pa.int64())})

        met = blocks.in_blocks(queries, table, pairs, "pairs bigint", block_rows=64).agg(F.sum("pairs")).first()[0]
        assert met == queries.count() * table.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_products_above_double_precision(spark):
    values = [[2.0**29 + i, 2.0**29 - 3 * i, 5.0 * i, 2.0**28] for i in range(60)]
    table = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    scores = {i: sum(int(a) * int(b) for a, b in zip(values[0], v)) for i, v in enumerate(values) if i}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:20]
    found = top_products(table.where("vec_id = 0"), table, 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, scores[i]) for i in best]


@pytest.mark.parametrize("scale", [1e-25, 1e25])
def test_nearest_at_any_scale(spark, scale):
    values = np.random.default_rng(3).normal(0, scale, (2000, 32))
    table = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id long, embedding array<double>")
    found = nearest(table.where("vec_id % 100 = 0"), table, 20).toPandas()
    scores = values[::100] @ values.T
    scores[np.arange(20), np.arange(0, 2000, 100)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = sum(len(set(found.vec_id[found.query_id == 100 * i]) & set(own)) for i, own in enumerate(best.tolist()))
    assert hits >= 0.98 * 400


def test_repeated_vectors_count_once(spark):
    _, table = vectors(spark, False)
    queries = table.where("vec_id % 20 = 0")
    once, twice = (sorted(map(tuple, nearest(queries, rows, 20).select("query_id", "rank").collect())) for rows in (table, table.union(table)))
    assert twice == once and len(once) == 15 * 20


def test_fingerprint_by_hand():
    def slow(text):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("One two", "a b c d e F", "x y z x y z x y z", "word " * 70_000):
        assert text_fingerprint(text) % (1 << 64) == slow(text)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


@pytest.mark.parametrize("most_per_key", [2, 1000])
def test_near_fingerprints_link_the_same_groups_as_all_pairs(spark, most_per_key):
    random = np.random.default_rng(4)
    centres = random.integers(-2**63, 2**63 - 1, 12)
    prints = {int(c) for c in centres}
    for centre in centres:
        for _ in range(12):
            flips = np.bitwise_or.reduce(np.left_shift(np.int64(1), random.integers(0, 64, random.integers(1, 6))))
            prints.add(int(centre ^ flips))
    prints = sorted(prints)
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if bin((a ^ b) % (1 << 64)).count("1") <= 3)
    links = near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), most_per_key)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == group


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 7L, 7L UNION ALL SELECT NULL, 3L"))
    found = connected_components(links).collect()
    assert len(found) == 61 and {r.component for r in found} == {0}
    assert connected_components(links.where("false")).count() == 0


def test_near_copies_of_odd_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, 1), (3, text.upper(), 1), (9, text + " more", 1), (4, None, 1), (2, "", 1), (8, "something else entirely", 1), (None, text, 1)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 9: 3, 4: 2, 2: 2, 8: 8, None: 3}
    assert next(r.fingerprint for r in found if r.doc_id == 2) == "0" * 16


def test_fixity_audit_finds_exactly_the_faults(spark):
    # Made-up archives; the faults are put in on purpose.
    ours = [(a, 700 * i, f"{a} {i}".encode(), "x") for a in ("one", "two", None) for i in range(400)]
    theirs = [row for row in ours if row[:2] != ("one", 1400)] + [("two", 5, b"new", "x"), ("three", 0, b"new", "x")]
    theirs = [(a, at, b"damaged" if (a, at) in {("two", 70000), (None, 0)} else r, x) for a, at, r, x in theirs]
    schema = "archive string, offset long, record binary, hash string"
    ours, theirs = spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema)
    found = differing_records(ours, theirs, range_bytes=2000, fanout=4, levels=3).collect()
    assert {tuple(r) for r in found} == {("one", 1400, "missing"), ("two", 70000, "changed"), (None, 0, "changed"), ("two", 5, "added"), ("three", 0, "added")}
    assert differing_records(ours, ours).count() == 0 and differing_records(ours.where("false"), ours.where("false")).count() == 0


def test_long_texts_have_the_same_shingles_in_stretches(monkeypatch):
    texts = ["", " ", "One", "one  Two", "one two three", "a b\tc\nd e \x1c f \xa0 g h " * 9]
    for size in (1, 2, 3, 5):
        whole = [list(simhash.text_shingles(text, size)) for text in texts]
        monkeypatch.setattr(simhash, "BYTES_AT_ONCE", 4)
        assert [list(simhash.text_shingles(text, size)) for text in texts] == whole
        monkeypatch.undo()
    assert list(simhash.text_shingles("A b c D", 3)) == [b"a b c", b"b c d"]
