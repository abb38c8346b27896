import hashlib

from ledgerlake.llm import prefix_tree as pt


def _expected(conversations):
    """The tree by plain recursion over sorted conversations."""
    nodes = {}

    def visit(members, depth):
        top = min(members)
        groups = {}
        for c in members:
            if len(conversations[c]) > depth:
                groups.setdefault(conversations[c][depth], []).append(c)
        below = [visit(group, depth + 1) for group in groups.values()]
        last = len(conversations[top][depth - 1][1]) if depth else 0
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members) - 1) * last
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == depth)
        for group in groups.values():
            parents[(min(group), depth + 1)] = top
        nodes[(top, depth)] = (len(members), len(groups), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        return leaves, saved

    parents = {}
    visit(list(conversations), 0)
    return {node: (parents.get(node), *rest) for node, rest in nodes.items()}


def _tree(spark, conversations, ids=()):
    # Made-up chat turns.
    rows = [(c, n * 3, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    more = spark.createDataFrame([(c,) for c in ids], "conv_id long") if ids else None
    found = pt.prefix_tree(turns, more).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
           for r in found}
    assert len(got) == len(found)
    return got


def test_shared_openings_long_chains_and_copies(spark, monkeypatch):
    monkeypatch.setattr(pt, "TURNS_PER_PIECE", 4)
    monkeypatch.setattr(pt, "IDS_PER_TEXT", 3)
    long = [("user" if n % 2 else "assistant", f"turn {n % 5}") for n in range(30)]
    conversations = {7: long, 3: long[:11], 12: long[:20] + [("user", "aside")], 1: [("user", ""), ("", "é😀")]}
    conversations |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(20, 31)}
    conversations |= {40: [("user", "hello")], 41: [("user", "hello"), ("assistant", "yes")], 50: []}
    assert _tree(spark, conversations, ids=[50]) == _expected(conversations)


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (None, 0, "user", "x"),
            (3, 5, "user", "b"), (3, 5, "user", "b")]
    got = {(r.conv_id, r.depth): r.n_convs for r in pt.prefix_tree(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}
    assert pt.prefix_tree(spark.createDataFrame([], schema)).count() == 0
