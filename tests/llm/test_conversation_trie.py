"""The trie of conversation beginnings against one built turn by turn; all chat turns are made up for the test."""

import random
from collections import defaultdict

from martstar.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, id string, above string"


def by_hand(conversations):
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    subtree, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            subtree[path[:depth]][0] += not children[path]
            subtree[path[:depth]][1] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = {(len(p), min(c), min(members[p[:-1]]) if p else None, len(c), len(children[p]), *subtree[p]) for p, c in members.items()}
    ends = {(c, min(members[tuple(t)]), len(t)) for c, t in conversations.items()}
    return nodes, ends


def test_equals_a_trie_built_by_hand(spark):
    rng = random.Random(5)
    says = [("user", "hi"), ("user", "wie geht's? ü"), ("assistant", ""), ("assistant", "日本"), ("", "hi")]
    conversations = {c: [] for c in (3, 900)}
    for c in range(5, 120):
        start = conversations[rng.choice(list(conversations))]
        conversations[c] = start[: rng.randint(0, 12)] + [rng.choice(says) for _ in range(rng.randint(0, 4))]
    conversations[901] = [says[0]] * 300
    conversations[902] = conversations[901][:150] + [says[1]]
    rows = [(c, k - 1 if k else None, role or None, text or None, "", "", "") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "lost", "", "", "")]
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c, "x") for c in [*conversations, None]], "conv_id long, turn string"))
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes, ends = by_hand(conversations)
    got = [tuple(r) for r in trie.nodes.select(columns).collect()]
    assert len(got) == len(nodes) and set(got) == nodes
    assert {tuple(r) for r in trie.ends.collect()} == ends


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    trie = conversation_trie(none)
    assert trie.nodes.count() == trie.ends.count() == 0
    silent = conversation_trie(none, spark.createDataFrame([(4,), (2,), (2,)], "conv_id long"))
    assert [tuple(r) for r in silent.nodes.select("conv_id", "depth", "n_convs", "n_leaves", "saved_tokens").collect()] == [(2, 0, 2, 1, 0)]
    twice = conversation_trie(spark.createDataFrame([(1, 1, "user", "a", "", "", "")] * 2, SCHEMA))
    assert twice.nodes.count() == 3
