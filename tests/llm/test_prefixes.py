"""The tree of shared beginnings against a plain computation."""

import hashlib
import random

import pytest

from airq.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def plain_tree(turns):
    """Every beginning of every conversation, counted one by one."""
    found: dict[int, list] = {}
    for conversation, turn, role, text, *_ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        found.setdefault(conversation, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conversation, path in found.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conversation)
    below = {node: [other for other in members if other and other[:-1] == node] for node in members}
    sums: dict[tuple, tuple[int, int]] = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = (sum(sums[b][0] for b in below[node]) or 1, saved + sum(sums[b][1] for b in below[node]))
    ends = lambda node: ",".join(map(str, sorted(i for i in members[node] if len(found[i]) == len(node))))
    return sorted(
        (min(of), len(node), min(members[node[:-1]]) if node else -1, len(of), len(below[node]), *sums[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, of in members.items()
    )


def tree(spark, turns):
    found = prefixes.prefix_tree(prefixes.paths(spark.createDataFrame(turns, SCHEMA)))
    return sorted(tuple(-1 if value is None else value for value in row) for row in found.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_a_plain_count(spark, seed):
    # Made-up chat turns: few texts, so beginnings are shared by many; a third of the conversations are alike.
    chance = random.Random(seed)
    turns = [(i, t, chance.choice(["user", None]), chance.choice(["a", "bb", "", None]), "x") for i in range(60) for t in range(chance.randrange(1, 5))]
    turns += [(i, t, "user", f"same {t}", None) for i in range(100, 130) for t in range(4)]
    turns += [(200, None, "user", "first", None), (200, 0, "user", "next", None), (200, 0, "user", "next", None), (-5, 3, "user", "same 0", None)]
    assert tree(spark, turns) == plain_tree(turns)


def test_long_and_missing_conversations(spark):
    turns = [(i, t, "user", "again", None) for i in (1, 2) for t in range(300 + i)]
    assert tree(spark, turns) == plain_tree(turns)
    assert tree(spark, []) == []
    none = spark.createDataFrame([(3, [])], f"conv_id long, path {prefixes.PATH}")
    assert [tuple(r)[:7] for r in prefixes.prefix_tree(none).collect()] == [(3, 0, None, 1, 0, 1, 0)]
