"""A Merkle tree over a corpus: one digest stands for all documents, and each document's proof leads to it.

Documents are leaves in the order of their ids, in a tree for each language; the roots of these trees are the
leaves of the last one. ``FAN`` digests in a row are hashed to their parent.

Leaves are appended one by one. A leaf's witness, the siblings on its way to the root, starts empty and grows
whenever a run of siblings is full. Tasks append aligned blocks of ``FAN`` ** ``HEIGHT`` leaves, each on its own;
the blocks' roots are appended in the same way, and what they gain extends the witnesses below.

A step of a proof is the text of a run's digests with ``*`` in the place of the one that is proved.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from orderlens.llm.storage import settled
from orderlens.operators.relational import global_row_index

FAN, HEIGHT = 8, 4
BLOCK = FAN**HEIGHT
HERE = "*"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 in hex of the fields as text, each with its number of UTF-8 bytes in front, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf's digest and its proof lead."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(HERE), digest), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 in hex of a proof's siblings, from the leaf to the root."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(HERE), F.lit("")), 256)


class Witnesses:
    """A tree to which digests are appended; ``steps`` holds the witness of each, complete once ``close`` has been called."""

    def __init__(self):
        self.steps: list[list[str]] = []
        #: For each level its open run: digests, and the witnesses below each of them.
        self.runs: list[list[tuple[str, list[list[str]]]]] = []

    def append(self, digest: str) -> None:
        self.steps.append([])
        self._add(0, digest, [self.steps[-1]])

    def _add(self, level: int, digest: str, below: list[list[str]]) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, below))
        if len(self.runs[level]) == FAN:
            self._finish(level)

    def _finish(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = "".join([*digests[:i], HERE, *digests[i + 1 :]])
            for steps in below:
                steps.append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), [steps for _, below in run for steps in below])

    def close(self, height: int) -> str:
        """Finish runs that aren't full up to ``height`` levels and return the root."""
        for level in range(height):
            if self.runs[level]:
                self._finish(level)
        return self.runs[height][0][0]


def _height(n: int) -> int:
    """Levels above the leaves of a block in a tree of n; blocks of a larger tree all have the same."""
    height = 0
    while height < HEIGHT and FAN**height < n:
        height += 1
    return height


def _appended(block: pa.Table) -> tuple[pa.Table, str, list[list[str]]]:
    """A block's rows in order, its root and the rows' witnesses up to it."""
    rows, tree = block.sort_by("place"), Witnesses()
    for digest in rows["digest"].to_pylist():
        tree.append(digest)
    return rows, tree.close(_height(rows["n"][0].as_py())), tree.steps


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The roots of the blocks of ``nodes`` (tree, place, n, digest), which are numbered along each tree in turn."""

    def root(block: pa.Table) -> pa.Table:
        rows, digest, _ = _appended(block)
        tree, place, n = (rows[c][0].as_py() for c in ("tree", "place", "n"))
        return pa.table({"tree": [tree], "place": [place // BLOCK], "n": [-(-n // BLOCK)], "digest": [digest]})

    blocks = nodes.select("tree", "place", "n", "digest", F.floor(F.col("place") / BLOCK).alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(root, "tree long, place long, n long, digest string")


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their proofs: the steps within the block, then those of its root, a row of ``above``."""

    def extend(block: pa.Table, parent: pa.Table) -> pa.Table:
        rows, _, witnesses = _appended(block)
        (steps,) = parent["proof"].to_pylist()
        proofs = pa.array([[*own, *steps] for own in witnesses], pa.list_(pa.string()))
        return rows.drop_columns(["block"]).append_column("proof", proofs)

    blocks = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
    parents = above.select("tree", F.col("place").alias("block"), "proof").groupBy("tree", "block")
    return blocks.cogroup(parents).applyInArrow(extend, StructType([*nodes.schema.fields, StructField("proof", ArrayType(StringType()))]))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those, and so on until each tree has one root."""
    levels = [nodes, settled(_block_roots(nodes))]
    while not levels[-1].where("n > 1").isEmpty():
        levels.append(settled(_block_roots(levels[-1])))
    return levels


def _proved(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with its proofs, given those of the trees' ``roots`` (tree, place, proof)."""
    for nodes in reversed(levels[:-1]):
        roots = _extended(nodes, roots)
    return roots


def merkle_manifest(docs: DataFrame, **further: Column) -> DataFrame:
    """doc_id, leaf, subroot, root and proof (array<string>, from leaf to root) for each row of ``docs``.

    ``docs`` has doc_id, source, lang, n_chars and text, which a leaf covers, and maybe others; ``further`` are more
    values to return, by name. Rows of one lang are leaves of one tree in the order of doc_id, NULL first, then of
    their digest; trees follow each other by lang, NULL first. A run that isn't full is hashed as it is, and a lone
    digest is its tree's root.
    """
    leaf = leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    leaves = docs.select("doc_id", "lang", leaf.alias("digest"), *[value.alias(name) for name, value in further.items()])
    ordered = global_row_index(leaves, [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "digest")], "index")
    # A tree is named by the place of its first leaf, so trees are in the order of lang.
    trees = ordered.groupBy(F.col("lang").alias("of")).agg(F.min("index").alias("tree"), F.count("*").alias("n"))
    placed = ordered.join(trees, F.col("lang").eqNullSafe(F.col("of")))
    leaves = settled(placed.select("tree", (F.col("index") - F.col("tree")).alias("place"), "n", "digest", "doc_id", *further))
    levels = _levels(leaves)

    subroots = levels[-1].select(F.col("tree").alias("of"), "digest")
    placed = global_row_index(subroots, [F.col("of").asc()], "place").select(F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("n"), "digest", "of")
    top = _levels(settled(placed))
    root = top[-1].first()
    proofs = settled(_proved(top, top[-1].withColumn("proof", F.array().cast("array<string>")))).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "proof")

    rooted = leaves.join(proofs.select("tree", F.col("digest").alias("subroot")), "tree").withColumn("root", F.lit(root and root["digest"]).cast("string"))
    proved = _proved([rooted, *levels[1:]], proofs)
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *further)
