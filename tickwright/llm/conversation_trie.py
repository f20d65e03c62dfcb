"""Prefix trie of conversations, to see how much of their text begins alike.

A node of depth d stands for one distinct sequence of d turns that a conversation starts with.  Turns are known by a
digest of role and text.  Conversations are laid out as rows of ``BLOCK_TURNS`` positional turn columns, and one SQL
``ROLLUP`` over these columns aggregates all prefixes together.  A long conversation goes on in further rows, keyed by
the node at which the row before ended, so its length has no limit and takes no further passes.

Sums over subtrees come from a second rollup.  Every node belongs to the smallest conversation that passes through it,
and a conversation that owns one node owns all its later ones.  So what a conversation's own nodes sum to is one
number, the conversations through a node give the sum for its subtree, and only the node's own conversation has to
leave out the nodes above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.positions import with_total_before
from tickwright.llm.text import cut_lineage, n_words

BLOCK_TURNS = 4
# Parents with more than this part of all nodes as children are joined apart; there can't be more of them than this.
MANY_PARENTS = 1000
_TURNS = [f"t{i}" for i in range(1, BLOCK_TURNS + 1)]
# Running totals go by stretches of this many places, so that no task gets a whole conversation.
_STRETCH_BITS = 12


def _stretch(place: str) -> Column:
    return F.coalesce(F.shiftright(F.col(place), _STRETCH_BITS), F.lit(-1 << 62))


def _path(block: Column, turns: list[Column]) -> Column:
    """A 90-bit digest of the turns of one block, to be summed up along a conversation."""
    half = F.lit(1 << 45)
    high, low = (F.pmod(F.xxhash64(F.lit(seed), block, *turns), half).cast("decimal(14,0)") for seed in (1, 2))
    return F.when(turns[0].isNull(), F.lit(0)).otherwise(high * half.cast("decimal(14,0)") + low).cast("decimal(28,0)")


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each ``BLOCK_TURNS`` turns of a conversation: ``conv_id``, ``block``, the turns, their digest ``step``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.lit(1).alias("one"),
        F.struct(F.unhex(F.md5(content.cast("binary"))).alias("digest"), n_words(text).cast("int").alias("words")).alias("said"))
    placed = with_total_before(known.withColumn("stretch", _stretch("turn")), "one", "stretch",
                               [F.col("turn").asc_nulls_first(), F.col("said")], "place", "conv_id")
    size = F.lit(BLOCK_TURNS)
    said = (placed.groupBy("conv_id", F.floor(F.col("place") / size).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("place") % size, "said"))).alias("turns"))
            .select("conv_id", "block", *(F.get("turns", F.lit(i))["said"].alias(t) for i, t in enumerate(_TURNS))))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = ids.join(known, "conv_id", "left_anti").withColumn("block", F.lit(0).cast("long"))
        said = said.unionByName(silent, allowMissingColumns=True)
    return said.withColumn("step", _path(F.col("block"), [F.col(t) for t in _TURNS]))


def _rolled(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` of the conversations through each node, with its ``level`` in its block (0: the root)."""
    turns = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, path, {turns}, {BLOCK_TURNS} - bit_count(grouping_id()) AS level, {aggregates} "
        f"FROM {{blocks}} GROUP BY block, path, ROLLUP({turns})", blocks=blocks)
    # Past its last turn a conversation has no nodes, and a later block starts at a node of the one before.
    last = F.element_at(F.array(*(F.col(t) for t in _TURNS)), F.greatest("level", F.lit(1)))
    return (rolled.where(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last.isNotNull()))
            .withColumn("node", F.col("path") + _path(F.col("block"), [F.col(t) for t in _TURNS]))
            .withColumn("words", F.when(F.col("level") > 0, last["words"]).otherwise(0)))


def _with_parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; parents of very many nodes are broadcast, the others shuffled."""
    owners = (nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
              .join(children, "parent"))
    is_many = F.col("n_children") > nodes.count() / MANY_PARENTS
    many = F.broadcast(owners.where(is_many).drop("n_children"))
    few = owners.where(~is_many).drop("n_children")
    below = nodes.where("depth > 0")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (root.unionByName(below.join(many, "parent"))
            .unionByName(below.join(many, "parent", "left_anti").join(few, "parent")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for each conversation the node at which it ends, as ``(conv_id, node)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  ``conversations`` may name further
    ids (``conv_id``) that have no turns and end at the root.  Turns go by ``turn``, null first; turns that share one go by
    their content's digest.  A null role or text is an empty one.  Rows without ``conv_id`` are in no conversation.  Repeated
    rows are turns of their own.  Without any conversation there is no node.

    A node has ``node`` (its digest), ``conv_id`` (the smallest conversation through it), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the words that storing every node of its
    subtree once would save.
    """
    stepped = _blocks(turns, conversations).withColumn("stretch", _stretch("block"))
    blocks = cut_lineage(with_total_before(stepped, "step", "stretch", [F.col("block")], "path", "conv_id")
                         .select("conv_id", "block", F.col("path").cast("decimal(38,0)").alias("path"), "step", *_TURNS))
    ends = blocks.groupBy("conv_id").agg(F.sum("step").cast("decimal(38,0)").alias("node"))

    above = F.when(F.col("level") > 1, _path(F.col("block"), [
        F.when(F.col("level") != i, F.col(t)) for i, t in enumerate(_TURNS, 1)])).otherwise(F.lit(0))
    nodes = cut_lineage(_rolled(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").select(
        F.col("node").cast("decimal(38,0)").alias("node"), F.when(F.col("block") + F.col("level") > 0, F.col("path") + above)
        .cast("decimal(38,0)").alias("parent"), (F.col("block") * BLOCK_TURNS + F.col("level")).alias("depth"),
        "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children"))

    counted = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    own = counted.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _rolled(blocks.join(own, "conv_id"), "sum(leaves) AS n_leaves, sum(saved) AS saved_through").select(
        F.col("node").cast("decimal(38,0)").alias("node"), "n_leaves", "saved_through")
    placed = with_total_before(_with_parents(nodes, children).withColumn("stretch", _stretch("depth")), "saved", "stretch",
                               [F.col("depth")], "saved_above", "conv_id")
    found = (placed.join(children.withColumnRenamed("parent", "node"), "node", "left").join(sums, "node")
             .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                     "n_leaves", (F.col("saved_through") - F.col("saved_above")).alias("saved_tokens")))
    return found, ends
