"""The prefix trie against one built by following every prefix. Conversations are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from waypoint.llm.prefix_trie import hashed_turns, prefix_trie


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns) == depth))
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        found = [below(child) for child in children[prefix]]
        saved = (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
        return sum(leaves for leaves, _ in found) or 1, saved + sum(more for _, more in found)

    def ends(prefix):
        return hashlib.sha256(",".join(str(c) for c, last in sorted(members[prefix]) if last).encode()).hexdigest()
    return Counter((min(members[p])[0], len(p), min(members[p[:-1]])[0] if p else None, len(members[p]), len(children[p]), *below(p), ends(p))
                   for p in members)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_nodes_equal_a_plain_trie(spark, partitions):
    random.seed(partitions)
    said = [("user", "a"), ("user", "bb"), ("bot", "bb"), ("", "")]
    conversations = [(i, tuple(random.choices(said, k=random.choice([1, 2, 3, 3, 5])))) for i in range(150)]
    conversations += [(1000 + i, (("user", "a"), ("bot", "é" * 7), ("user", "bb"))) for i in range(60)]
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, turns in conversations for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id")], "conv_id long, turn long, role string, text string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert Counter(map(tuple, prefix_trie(hashed_turns(table)).collect())) == plain_trie(conversations)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_turnless_and_no_conversations(spark):
    turnless = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<struct<a:long,b:long,size:long>>")
    assert [tuple(row) for row in prefix_trie(turnless).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
    assert prefix_trie(turnless.limit(0)).count() == 0
