"""The tree of common beginnings against brute force. All turns are made up."""

import random
from hashlib import sha256

import pytest

from tradelens.llm.prefix_tree import prefix_nodes


def brute(conversations):
    members = {}
    for i, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((i, len(turns)))
    below = lambda top: [n for n in members if n[:len(top)] == top]
    children = {}
    for n in members:
        if n:
            children.setdefault(n[:-1], []).append(n)
    out = []
    for n, own in members.items():
        ends = ",".join(str(i) for i in sorted(i for i, size in own if size == len(n)))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below(n) if m)
        out.append((min(own)[0], len(n), min(members[n[:-1]])[0] if n else None, len(own), len(children.get(n, [])), sum(m not in children for m in below(n)), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, block_rows):
    table = spark.createDataFrame([(i, turns, "x", b"y") for i, turns in rows], "conv_id long, turns array<struct<role:string,text:string>>, path string, key binary")
    return sorted((tuple(r) for r in prefix_nodes(table.repartition(3), block_rows).collect()), key=str)


@pytest.mark.parametrize("block_rows", [8192, 7, 1])
def test_nodes_equal_brute_force(spark, block_rows):
    draw = random.Random(block_rows)
    rows = [(i, [(draw.choice("ua"), draw.choice(["", "é", "abc"])) for _ in range(draw.randrange(6))]) for i in range(250)]
    rows += [(300 + i, [("u", "same"), ("a", "for many")]) for i in range(2500)]  # more than one piece of ids
    rows += [(-5, None), (9000, [(None, None)] * 3), (9001, [("", "")] * 3), (9002, [("u", "long " * 50_000)]), (9002, [("u", "again")]), (9003, [("u", str(i % 3)) for i in range(400)])]
    assert found(spark, rows, block_rows) == brute(rows)


def test_odd_tables(spark):
    assert found(spark, [], 10) == []
    assert found(spark, [(None, [("u", "a")])], 10) == []
    assert found(spark, [(4, [])], 10) == brute([(4, [])])
