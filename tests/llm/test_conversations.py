"""The prefix tree of conversations against one built from every prefix."""

import hashlib
import random
from collections import defaultdict

from dairycast.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def tree_by_prefixes(sequences):
    """All nodes of ``{conv_id: [(role, text)]}``, one prefix at a time."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        here = members[prefix]
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + ((len(here) - 1) * len(prefix[-1][1].encode()) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(here) if len(sequences[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(here), len(prefix), parent, len(here), len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def grown(paths, **options):
    return sorted((tuple(r) for r in conversations.prefix_tree(paths, **options).collect()), key=str)


def test_forests_of_any_size_grow_into_the_same_tree(spark):
    # Made-up chats from few turns, so that many openings are shared.
    rng = random.Random(5)
    sequences = {rng.choice([1, 9000]) * c: [(rng.choice("ua"), rng.choice(["x", "yy", "zé", ""])) for _ in range(rng.choice([1, 2, 3, 6]))] for c in range(1, 200)}
    sequences |= {c: [("u", "x")] * 40 for c in range(20000, 20050)} | {3: [("u", "x")] * 90}
    rows = [(c, t, r, x, "p", 0) for c, turns in sequences.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    paths = conversations.turn_paths(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(77777,)], "conv_id long"))
    want = tree_by_prefixes(sequences | {77777: []})
    for forest in (8, 40, 4096):
        assert grown(paths, forest=forest) == want


def test_odd_turns(spark):
    rows = [(1, None, None, None, None, 1), (1, 1, "u", "b", None, 1), (2, 5, "", "", None, 1), (None, 1, "u", "b", None, 1), (4, 2, "u", "b", None, 1), (4, 2, "u", "b", None, 1)]
    found = grown(conversations.turn_paths(spark.createDataFrame(rows, SCHEMA)))
    assert found == tree_by_prefixes({1: [("", ""), ("u", "b")], 2: [("", "")], 4: [("u", "b"), ("u", "b")]})
    assert grown(conversations.turn_paths(spark.createDataFrame([], SCHEMA))) == []
