"""What conversations have in common from their start: a trie of turns, found block by block.

``BLOCK`` turns in a row make a block. Conversations are first grouped by the digests of their successive
blocks, so a whole block that all of them share is one row, however many they are. Only where different
blocks follow the same beginning are their turns looked at one by one, to find where they part.

A node stands for its whole prefix. Its digest is the exclusive or of one digest for each turn and its place,
so the digests of long conversations are computed in stretches by different tasks.

The measures of subtrees need no walk over the trie: a conversation saves the words that it shares with a
smaller one, and a leaf is counted at its smallest conversation, so both are sums over a node's members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.mixing import word_count
from orderlens.llm.storage import settled

BLOCK = 8
#: Turn numbers, or blocks, of one conversation that are put in order by one task.
STRETCH = 1024
#: The stretch of turns without a number.
FIRST = -(1 << 62)
#: Conversation ids, by value, whose text is put together by one task.
IDS = 4096


def _running(rows: DataFrame, at: Column, order: list[Column], **values: tuple) -> DataFrame:
    """``rows`` with running totals of ``values`` (a column, its aggregate, and how two of these combine) along
    each conversation. Stretches of ``at`` are totalled apart, so a long conversation is shared among tasks."""
    rows = rows.withColumn("stretch", F.coalesce(F.floor(at / STRETCH), F.lit(FIRST)))
    totals = rows.groupBy("conv_id", "stretch").agg(*[total(column).alias(name) for name, (column, total, _) in values.items()])
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "stretch", *[F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n, (_, total, _) in values.items()])
    here = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(before, ["conv_id", "stretch"])
    sums = [both(F.col(f"{n}_before"), total(column).over(here)).alias(n) for n, (column, total, both) in values.items()]
    return found.select(*[c for c in rows.columns if c != "stretch"], *sums)


def _add(a: Column, b: Column) -> Column:
    return a + b


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def numbered_turns(turns: DataFrame, text: str = "text") -> DataFrame:
    """``turns`` (conv_id, turn, role and ``text``) with ``place``: 1, 2 ... along each conversation.

    Turns without a number come first; those with the same number follow each other by role, then text.
    """
    return _running(turns, F.col("turn"), [F.col("turn"), F.col("role"), F.col(text)], place=(F.lit(1), F.sum, _add))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each block of each conversation, and one, block -1, for its start.

    ``from_x``, ``from_y`` and ``from_words`` belong to the prefix before the block, ``to_x`` and ``to_y`` to the
    one that ends with it, and ``turns`` holds the block's turns in order.
    """
    slim = settled(
        turns.where("conv_id IS NOT NULL").select(
            "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), word_count(F.col("text")).alias("words")
        )
    )
    placed = numbered_turns(slim, "digest").withColumn("x", F.xxhash64("place", "role", "digest")).withColumn("y", F.xxhash64(F.lit(1), "place", "role", "digest"))
    turn = F.struct("place", "x", "y", "words")
    blocks = placed.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("words").alias("words"), F.array_sort(F.collect_list(turn)).alias("turns")
    )
    along = _running(blocks, F.col("block"), [F.col("block")], to_x=(F.col("x"), F.bit_xor, _xor), to_y=(F.col("y"), F.bit_xor, _xor), to_words=(F.col("words"), F.sum, _add))
    found = along.select("conv_id", "block", _xor(F.col("to_x"), F.col("x")).alias("from_x"), _xor(F.col("to_y"), F.col("y")).alias("from_y"), (F.col("to_words") - F.col("words")).alias("from_words"), "to_x", "to_y", "turns")
    ids = slim.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast(slim.schema["conv_id"].dataType)).where("conv_id IS NOT NULL"))
    root = F.expr("array(struct(0L AS place, 0L AS x, 0L AS y, 0L AS words))")
    none = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", F.lit(-1).cast("long"), none, none, none, none, none, root)
    return settled(found.union(starts))


def _nodes(blocks: DataFrame, **sums: str) -> DataFrame:
    """A row for each prefix: depth, x and y (its digest), up_x and up_y (its parent's), before (words before its
    last turn), words (of that turn), n_convs, first (smallest member), and sums over its members."""
    path, totals = ["from_x", "from_y", "to_x", "to_y"], {"n_convs": "count(*)", **sums}
    groups = settled(
        blocks.groupBy("block", *path).agg(
            F.min("conv_id").alias("first"), F.any_value("turns").alias("turns"), F.any_value("from_words").alias("from_words"), *[F.expr(e).alias(n) for n, e in totals.items()]
        )
    )
    beginnings = groups.groupBy("block", "from_x", "from_y").agg((F.count("*") > 1).alias("parts"))
    marked = groups.join(beginnings, ["block", "from_x", "from_y"])

    def prefix(name: str, turns: Column, both: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(turns, F.col(f"from_{name}"), lambda a, t: both(a, t[name]))

    def node(turn: Column, i: Column) -> Column:
        up = F.slice("turns", F.lit(1), i)
        x, y = prefix("x", up, _xor), prefix("y", up, _xor)
        return F.struct(
            turn["place"].alias("depth"), _xor(x, turn["x"]).alias("x"), _xor(y, turn["y"]).alias("y"), x.alias("up_x"), y.alias("up_y"), prefix("words", up, _add).alias("before"), turn["words"].alias("words")
        )

    every = marked.select("parts", "first", *totals, F.explode(F.transform("turns", node)).alias("node")).select("parts", "node.*", "first", *totals)
    shared = every.where("NOT parts").drop("parts")
    apart = every.where("parts").groupBy("depth", "x", "y").agg(
        *[F.any_value(c).alias(c) for c in ("up_x", "up_y", "before", "words")], F.min("first").alias("first"), *[F.sum(n).alias(n) for n in totals]
    )
    return settled(shared.unionByName(apart))


def _ends(blocks: DataFrame) -> DataFrame:
    """conv_id with depth, x and y of the node at which it ends."""
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct(F.element_at("turns", -1)["place"].alias("depth"), F.col("to_x").alias("x"), F.col("to_y").alias("y")), "block").alias("end"))
    return settled(last.select("conv_id", "end.*"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """depth, x, y and the SHA-256 of the ids that end there, ascending and parted by commas.

    Ids are joined in stretches first; their texts are then fed to each digest one after the other.
    """
    stretches = ends.groupBy("depth", "x", "y", F.floor(F.col("conv_id") / IDS).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in batch.itertuples(index=False, name=None):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "x", "y", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["depth", "x", "y", "ends_sha256"])

    ordered = stretches.repartition("depth", "x", "y").sortWithinPartitions("depth", "x", "y", "stretch")
    return ordered.select("depth", "x", "y", "ids").mapInPandas(digest, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text), a row for each distinct beginning of a conversation.

    conv_id: its smallest member; depth: its turns, 0 for the root; parent_conv_id: conv_id of its parent, NULL for
    the root; n_convs: its members; n_children; n_leaves: nodes without children in its subtree, itself included;
    saved_tokens: words that needn't be processed again in its subtree when each node's last text is processed
    once; ends_sha256: digest of the ids of the members that end there.

    Conversations without turns belong to the root; ``conversations`` (conv_id) names them. NULL roles and texts
    count as empty, turns without a conversation are left out, repeated turns count each time, and without any
    conversation there is no node.
    """
    node = ["depth", "x", "y"]
    blocks = _blocks(turns, conversations)
    ends = _ends(blocks)
    nodes = _nodes(blocks)

    # A conversation owns the nodes of which it is the smallest member, always the last ones of its path.
    ended = ends.groupBy(*node).agg(F.count("*").alias("n_ended"))
    owned = nodes.join(ended, node, "left").groupBy(F.col("first").alias("conv_id")).agg(
        F.sum("words").alias("own_words"), F.sum(F.when(F.col("n_ended") == F.col("n_convs"), 1).otherwise(0)).alias("leaves")
    )
    total = blocks.groupBy("conv_id").agg(F.sum(F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t["words"])).alias("all_words"))
    measures = settled(
        total.join(owned, "conv_id", "left").select(
            F.col("conv_id").alias("c"), (F.col("all_words") - F.coalesce("own_words", F.lit(0))).alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaf")
        )
    )
    summed = _nodes(blocks.join(measures, F.col("conv_id") == F.col("c")), leaves="sum(leaf)", shared="sum(shared)")

    children = summed.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    above = summed.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("first").alias("parent_conv_id"))
    own = measures.select(F.col("c").alias("first"), F.col("shared").alias("first_shared"))
    found = summed.join(children, node, "left").join(_id_digests(ends), node, "left").join(own, "first").join(above, ["depth", "up_x", "up_y"], "left")
    return found.select(
        F.col("first").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
