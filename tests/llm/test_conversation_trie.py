"""The prefix trie equals one built by hand from whole turn sequences."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwright.llm.conversation_trie import BLOCK_TURNS, prefix_trie

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def by_hand(conversations):
    """The nodes of ``{conv_id: [(role, text), ...]}``: owner, depth, parent's owner, members, children, leaves, saved words."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = {node: sum(other[:-1] == node for other in members if other) for node in members}
    saved = {node: (len(m) - 1) * len(node[-1][1].split()) if node else 0 for node, m in members.items()}

    def below(node):
        return [other for other in members if other[:len(node)] == node]

    return sorted((m[0], len(node), members[node[:-1]][0] if node else -1, len(m), children[node],
                   sum(children[o] == 0 for o in below(node)), sum(saved[o] for o in below(node))) for node, m in members.items())


def nodes(found):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens) for r in found.collect())


# made-up turns from few choices, so that many conversations begin alike
_turns = st.lists(st.tuples(st.sampled_from(["user", ""]), st.sampled_from(["", "a b", "a  b c"])), max_size=2 * BLOCK_TURNS + 1)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(-3, 40), _turns, min_size=1, max_size=12))
def test_trie_equals_one_built_by_hand(spark, conversations):
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id BIGINT")
    found, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert nodes(found) == by_hand(conversations)
    at = defaultdict(set)
    for row in ends.collect():
        at[row.node].add(row.conv_id)
    same = defaultdict(set)
    for conv, turns in conversations.items():
        same[tuple(turns)].add(conv)
    assert sorted(map(sorted, at.values())) == sorted(map(sorted, same.values()))


def test_odd_conversations(spark):
    # made-up turns: no number, no conversation, a repeated row, and a column that isn't used
    rows = [(1, None, "user", "first"), (1, 0, "user", "second"), (None, 0, "user", "lost"), (2, 5, "user", "first"), (2, 5, "user", "first")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", node INT")
    found, _ = prefix_trie(turns)
    assert nodes(found) == by_hand({1: [("user", "first"), ("user", "second")], 2: [("user", "first")] * 2})
    nothing, ends = prefix_trie(turns.limit(0))
    assert nothing.count() == 0 and ends.count() == 0


def test_one_long_conversation(spark):
    turns = spark.range(9000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "'same words' as text")
    found = prefix_trie(turns)[0]
    assert found.count() == 9001
    assert found.selectExpr("max(depth)", "sum(n_children)", "max(n_leaves)", "max(saved_tokens)").first()[:] == (9000, 9000, 1, 0)
