"""A Merkle manifest of a dataset: one root for all rows, and a witness that ties each row to it.

Rows are the leaves of one tree per source, in order of their ids; the trees'
roots, in order of the sources, are the leaves of the tree above.  A tree's
nodes are hashed in runs of three until one is left.

Leaves are appended in order.  A leaf's witness holds its siblings at every
level so far; whenever a run closes, the witnesses below each of its nodes are
extended by that node's siblings.  Tasks do this for aligned blocks of leaves,
and the blocks' roots are appended in the same way one level of blocks higher,
so no task ever holds more than a block, whatever the size of a source.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickerflow.llm.tables import written

ARITY = 3
# Levels that one task builds: blocks of up to ARITY ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 6

STEPS = ArrayType(StructType().add("before", "string").add("after", "string"))
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(fields: list[Column]) -> Column:
    """SHA-256 in hex over all fields, each as its length in bytes and its value, or ``-`` if null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class OpenTree:
    """The unfinished right edge of a tree of ``levels`` levels, with the witnesses of all leaves so far."""

    def __init__(self, levels: int):
        self.runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._place(0, digest, len(self.witnesses) - 1, len(self.witnesses))

    def close(self) -> str:
        """Ends every open run, however short, and returns the root."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._end_run(level)
        return self.runs[-1][0][0]

    def _place(self, level: int, digest: str, first: int, last: int) -> None:
        self.runs[level].append((digest, first, last))
        if len(self.runs[level]) == ARITY and level < len(self.runs) - 1:
            self._end_run(level)

    def _end_run(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, *_ in run]
        for place, (_, first, last) in enumerate(run):
            step = ("".join(digests[:place]), "".join(digests[place + 1 :]))
            for witness in self.witnesses[first:last]:
                witness.append(step)
        self._place(level + 1, _hash(digests), run[0][1], run[-1][2])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` within ``tree`` from 0, and the tree's ``size``.

    Rows are sorted by ranges, so a large tree spreads over many tasks.  Each
    range then needs to know only how many rows of its tree lie before it.
    """
    # The upper bits of the row number are the range's number.
    part = F.shiftright("row", 33)
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.withColumn("row", F.monotonically_increasing_id()), "ordered")
    spans = ranged.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    spans = spans.select("tree", "part", (F.col("first_row") - before).alias("shift"), F.sum("n").over(tree).alias("size"))
    found = ranged.withColumn("part", part).join(spans, ["tree", "part"])
    return found.withColumn("place", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Builds every block of ``nodes`` (tree, place, size, node, ...): adds its number, its root and the nodes' witnesses in it."""
    span = ARITY**BLOCK_LEVELS

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size, levels = table["size"][0].as_py(), 0
        while levels < BLOCK_LEVELS and ARITY**levels < size:
            levels += 1
        block = OpenTree(levels)
        for digest in table["node"]:
            block.append(digest.as_py())
        # The root goes with the block's first node alone.
        roots = pa.array([block.close()] + [None] * (len(table) - 1), pa.string())
        steps = [[{"before": before, "after": after} for before, after in witness] for witness in block.witnesses]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return table.append_column("root", roots).append_column("witness", pa.array(steps, kind))

    placed = nodes.withColumn("block", (F.col("place") / span).cast("long"))
    schema = StructType([*placed.schema.fields]).add("root", "string").add("witness", STEPS)
    return written(placed.groupBy("tree", "block").applyInArrow(build, schema), "witnesses")


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees' roots (tree, root), and all ``nodes`` with the witness of each up to its tree's root."""
    built = _in_blocks(nodes)
    span = ARITY**BLOCK_LEVELS
    tops = built.where("root is not null")
    roots = tops.where(F.col("size") <= span).select("tree", "root")
    more = tops.where(F.col("size") > span)
    witnessed = built.drop("root")
    if not more.isEmpty():
        size = F.ceil(F.col("size") / span).alias("size")
        blocks = more.select("tree", F.col("block").alias("place"), size, F.col("root").alias("node"))
        further_roots, above = _grown(blocks)
        roots = roots.unionByName(further_roots)
        above = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("further"))
        witness = F.coalesce(F.concat("witness", "further"), "witness")
        witnessed = witnessed.join(above, ["tree", "block"], "left").withColumn("witness", witness).drop("further")
    return roots, witnessed.drop("block")


def manifest(
    rows: DataFrame,
    fields: tuple[str, ...] = LEAF_FIELDS,
    tree: str = "source",
    key: str = "doc_id",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every row's leaf digest, the roots above it and its witness.

    Returns one row per input row with ``key``, the columns named by ``keep`` and

    - ``leaf``: digest of the row's ``fields``
    - ``subroot``: root of the rows with the same ``tree`` value; a null is a value of its own, before all others
    - ``root``: root of the whole dataset
    - ``witness``: per level from the leaf to the root the digests ``before`` and ``after``
      it in its run, joined (see ``folded``)

    Leaves ascend by ``key``, a null first; rows with the same key ascend by
    digest, so repeated rows are leaves of their own and the root is always the
    same.  An empty table gives no rows.  Other columns are not used.
    """
    name = F.when(F.col(tree).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree).cast("string")))
    node = digest_of([F.col(f) for f in fields])
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), node.alias("node"), F.struct(key, *keep).alias("row_values"))
    # Written first, as sorting by ranges reads its input twice.
    subroots, leaves = _grown(_numbered(written(leaves, "leaves"), ["key", "node"]))
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"))
    top, above = _grown(_numbered(written(subroots, "subroots"), ["name"]))
    tops = above.join(top, "tree").select(
        F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", F.col("witness").alias("further")
    )
    return leaves.join(tops, "tree").select(
        "row_values.*", F.col("node").alias("leaf"), "subroot", "root", F.concat("witness", "further").alias("witness")
    )


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; any other leaf leads to another root."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 in hex over all digests of a witness, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
