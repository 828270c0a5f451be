"""The trie of all conversation beginnings, by grouping turns with ROLLUP.

Conversations that start alike share a path from the root, so their common
turns need to be stored, or run through a model, only once. Turn ids stand side
by side in a few columns; rolling these up gives every beginning at once. Longer
conversations go on in further rows of the same columns, which are grouped
within the node that the row before them ended in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.llm.shared import Workspace

#: Turns that stand side by side in one row.
BLOCK_TURNS = 4

NODES_SQL = """
SELECT block, above, {turns}, {block_turns} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest, min(bytes_above) AS bytes_above{sums}
FROM {{blocks}}
GROUP BY block, above, ROLLUP ({turns})
"""


@dataclass
class ConversationTrie:
    """``nodes`` has one row per node, ``ends`` the node where each conversation ends.

    A node is named by its depth and the smallest conv_id that passes through it.
    """

    nodes: DataFrame
    ends: DataFrame


def _xor(a: Column, b: Column) -> Column:
    return F.struct(*(a[k].bitwiseXOR(b[k]).alias(k) for k in ("high", "low")))


def _path_part(turn: Column, position: Column) -> Column:
    """A turn's part in the id of every node at or below it; a node's id is the exclusive or of its path's parts."""
    high, low = F.xxhash64(turn["high"], turn["low"], position), F.xxhash64(position, turn["low"], turn["high"])
    return F.struct(*(F.when(turn.isNull(), 0).otherwise(part).alias(k) for k, part in (("high", high), ("low", low))))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows of BLOCK_TURNS turn ids in order, with the node above them and totals of the conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.xxhash64(role, text).alias("high"), F.xxhash64(text, role).alias("low"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.where("conv_id is not null").select("conv_id", F.lit(False).alias("past"), "turn", turn.alias("id"))
    if conversations is not None:
        # A last row without a turn stands for each conversation, in case it has no other.
        rows = rows.union(conversations.where("conv_id is not null").select("conv_id", F.lit(True), F.lit(None).cast(rows.schema["turn"].dataType), F.lit(None).cast(rows.schema["id"].dataType)))
    ordered = Window.partitionBy("conv_id").orderBy("past", F.col("turn").asc_nulls_first(), "id")
    rows = rows.withColumn("position", F.row_number().over(ordered) - 1)
    ordered = Window.partitionBy("conv_id").orderBy("position")
    part, before, whole = _path_part(F.col("id"), F.col("position")), ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("conv_id")

    def path(window) -> Column:
        return F.struct(*(F.coalesce(F.bit_xor(F.col("part")[k]).over(window), F.lit(0)).alias(k) for k in ("high", "low")))

    placed = rows.withColumn("part", part).select(
        "conv_id", "past", "position", (F.col("position") / BLOCK_TURNS).cast("int").alias("block"), path(before).alias("above"), path(whole).alias("end"),
        F.coalesce(F.sum("id.bytes").over(before), F.lit(0)).alias("bytes_above"), F.coalesce(F.sum("id.bytes").over(whole), F.lit(0)).alias("n_bytes"), F.count("id").over(whole).alias("n_turns"),
        *(F.lead("id", k).over(ordered).alias(f"turn{k}") for k in range(BLOCK_TURNS)),
    )
    return placed.where((F.col("position") % BLOCK_TURNS == 0) & (~F.col("past") | (F.col("position") == 0)))


def _rolled_up(blocks: DataFrame, sums: str = "") -> DataFrame:
    """One row per node, with what its conversations have in common and ``sums`` over them."""
    names = [f"turn{k}" for k in range(BLOCK_TURNS)]
    nodes = blocks.sparkSession.sql(NODES_SQL.format(turns=", ".join(names), block_turns=BLOCK_TURNS, sums=sums), blocks=blocks)
    # A block's own top is the last node of the block before; rows that end earlier in the block reach no further node.
    turns = F.array(*names)
    last = F.when(F.col("level") > 0, F.element_at(turns, F.greatest("level", F.lit(1)).cast("int")))
    reached = nodes.withColumn("last", last).where("last is not null or (level = 0 and block = 0)")
    parts = [_path_part(F.col(name), F.col("block") * BLOCK_TURNS + k) for k, name in enumerate(names)]
    path = F.col("above")
    for part in parts:
        path = _xor(path, part)
    depth = F.col("block") * BLOCK_TURNS + F.col("level")
    in_block = sum((F.coalesce(F.col(name)["bytes"], F.lit(0)) for name in names), F.lit(0))
    last_bytes = F.coalesce(F.col("last")["bytes"], F.lit(0))
    return reached.withColumns({"id": path, "parent": F.when(depth > 0, _xor(path, _path_part(F.col("last"), depth - 1))), "depth": depth.cast("long"), "bytes_above": F.col("bytes_above") + in_block - last_bytes})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """All different beginnings of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns go by ``turn``, null first. ``conversations`` (conv_id)
    may name further ones that have no turn at all. ``nodes`` has one row per
    sequence of first turns that occurs, from the root without turns on: depth,
    conv_id (the smallest conversation that starts so), parent_conv_id (the
    parent's conv_id; null for the root), n_convs, n_children, n_leaves (nodes
    without children in the subtree), and saved_tokens (bytes of text in the
    subtree that are stored once instead of once per conversation). ``ends`` has
    conv_id, node_conv_id and depth for every conversation.

    A null role or text counts as empty. Rows without a conv_id are ignored.
    Repeated rows are turns of their own; turns that share a number go by a
    hash of their content. Further columns are ignored. Without any
    conversation both results are empty.
    """
    work = Workspace(turns.sparkSession, "conversation-trie")
    blocks = work.write(_blocks(turns, conversations), "blocks")

    # A node belongs to its smallest conversation, which then owns all later nodes of its own path as well. What
    # stands above the first one it owns is shared with smaller conversations.
    owned = _rolled_up(blocks).groupBy("conv_id").agg(F.min("bytes_above").alias("shared_bytes"), F.max("depth").alias("last_depth"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("ends_a_branch"))
    owned = work.write(owned, "owners")
    shares = blocks.join(owned, "conv_id", "left").withColumns({"shared_bytes": F.coalesce("shared_bytes", "n_bytes"), "ends_a_branch": F.coalesce("ends_a_branch", F.lit(0))})
    nodes = work.write(_rolled_up(shares, ", sum(shared_bytes) AS shared, sum(ends_a_branch) AS n_leaves").select("id", "parent", "depth", "conv_id", "n_convs", "n_leaves", "shared", "bytes_above"), "nodes")

    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    # Every conversation of a node but its first saves what it shares from this node on.
    saved = F.col("shared") - F.col("shared_bytes") - (F.col("n_convs") - 1) * F.col("bytes_above")
    described = nodes.join(children, "id", "left").join(parents, "parent", "left").join(owned, "conv_id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_tokens")
    )
    ends = blocks.where("block = 0").select("conv_id", F.col("end").alias("id")).join(nodes.select("id", F.col("conv_id").alias("node_conv_id"), "depth"), "id")
    return ConversationTrie(described, ends.select("conv_id", "node_conv_id", "depth"))
