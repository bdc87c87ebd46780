"""A Merkle tree over a data set, built by butterfly exchange.

Every document is a leaf; leaves form one tree per source, and the sources' roots
one more.  Runs of leaves are folded into blocks within tasks.  Then blocks swap
nodes: in each round, groups of as many aligned blocks as the tree's fanout exchange
the roots of their subtrees, and each block hashes the common ancestor by itself.
After the last round every block has all upper siblings of its leaves, without a
second pass from the root down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import scratch_path

FANOUT = 16
#: Levels of the tree that a block covers.
BLOCK_LEVELS = 2
#: Most blocks of a tree that share one row of the table of upper trees when both are joined.
JOINED_BLOCKS = 1024
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROVED = "doc_id bigint, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values: ``-`` for a null, else the UTF-8 byte count, a colon and the value."""
    held = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in held]), 256)


def numbered_rows(frame: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds ``number``, each row's place in its group from 0, also where one group holds most rows.

    Rows are cut into ranges of the whole order, and a row's number is the count of its group's rows in earlier ranges plus its rank.
    """
    held = scratch_path(frame.sparkSession, "ranges")
    frame.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()).write.parquet(held)
    rows = frame.sparkSession.read.parquet(held)
    before = F.sum("here").over(Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("here")).select(group, "part", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return rows.withColumn("rank", rank).join(offsets, [group, "part"]).withColumn("number", F.col("before") + F.col("rank") - 1).drop("part", "rank", "before")


def exchange(blocks: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The upper tree as every block sees it: tree, block, ``path`` (nodes left and right of its own at each level) and ``top``, the root.

    ``blocks`` has columns tree, block (from 0 without gaps), blocks (of the tree) and node.
    A block's partners in a round have the same place in the subtrees next to its own.  Where the
    last subtree has fewer blocks than the others, those that exist also answer for the missing ones.
    """
    state = blocks.select("tree", "block", "blocks", F.col("node").alias("top"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    width, most = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while width < most:
        subtree = F.floor(F.col("block") / width)
        first = subtree * width
        size = F.least(F.lit(width), F.col("blocks") - first)
        place = F.col("block") - first
        alone = F.col("blocks") <= width  # the tree has come to its root
        answers = F.when(alone | (size == width), F.array(place)).otherwise(F.sequence(place, F.lit(width - 1), size))
        sent = state.withColumn("subtree", subtree).withColumn("own", place).withColumn("place", F.explode(answers))
        run = Window.partitionBy("tree", F.floor(F.col("subtree") / fanout), "place").orderBy("subtree")
        nodes = F.collect_list("top").over(run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        swapped = sent.withColumn("nodes", nodes).where("place = own")
        index = F.pmod("subtree", F.lit(fanout)).cast("int")
        level = F.struct(
            F.array_join(F.slice("nodes", F.lit(1), index), "").alias("left"), F.array_join(F.slice("nodes", index + 2, F.lit(fanout)), "").alias("right")
        )
        state = swapped.select(
            "tree", "block", "blocks", F.when(alone, F.col("top")).otherwise(F.sha2(F.array_join("nodes", ""), 256)).alias("top"),
            F.when(alone, F.col("path")).otherwise(F.concat("path", F.array(level))).alias("path"),
        )
        width *= fanout
    return state.select("tree", "block", "blocks", "path", "top")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def block_levels(leaves: Sequence[str], whole: bool, fanout: int, levels: int) -> list[list[str]]:
    """All levels of a block's subtree, leaves first.  A tree that is one ``whole`` block ends where a single node is left."""
    out = [list(leaves)]
    while len(out) <= levels and not (whole and len(out[-1]) == 1):
        out.append([_digest("".join(out[-1][i : i + fanout])) for i in range(0, len(out[-1]), fanout)])
    return out


def _block_nodes(batches: Iterator[pd.DataFrame], fanout: int, levels: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        nodes = [block_levels(leaves, n == 1, fanout, levels)[-1][0] for leaves, n in zip(batch["leaves"], batch["blocks"])]
        yield pd.DataFrame({"tree": batch["tree"], "block": batch["block"], "blocks": batch["blocks"], "node": nodes})


def _prove(batches: Iterator[pd.DataFrame], fanout: int, levels: int) -> Iterator[pd.DataFrame]:
    """Every leaf's proof, and the root that follows from its changed form and the original siblings."""
    for batch in batches:
        out = []
        for row in batch.itertuples():
            inner = block_levels([x["leaf"] for x in row.members], row.blocks == 1, fanout, levels)[:-1]
            upper = [(x["left"], x["right"]) for x in [*row.path, *row.upper]]
            for i, member in enumerate(row.members):
                path = []
                for nodes in inner:
                    first = i - i % fanout
                    path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
                    i //= fanout
                path += upper
                folded = member["changed"]
                for left, right in path:
                    folded = _digest(left + folded + right)
                proof = _digest("".join(left + right for left, right in path))
                out.append((member["doc_id"], row.tree[1:] if row.tree else None, member["leaf"], row.top, row.root, proof, folded))
        names = ["doc_id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
        yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})


def merkle_manifest(leaves: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Root, source root and proof of every leaf.

    ``leaves`` has columns doc_id, source, leaf (a hex digest) and changed (the digest of
    the document as it is now).  Per source, leaves ascend by doc_id (null first, ties by
    digest); as long as several nodes remain, every ``fanout`` consecutive ones become the
    digest of their concatenation.  The sources' roots, ordered by source in UTF-8 with null first,
    form the last tree in the same way.  Returns doc_id, source, leaf, subroot, root,
    proof_sha256 (of all siblings from the leaf up) and folded_root, which equals root
    exactly if the document is unchanged.  Repeated rows are leaves each; an empty table has
    no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")  # sorts like source, null first
    numbered = numbered_rows(leaves.select(tree, F.col("doc_id").cast("bigint"), "leaf", "changed"), "tree", ["doc_id", "leaf", "changed"])
    size = fanout**levels
    members = F.array_sort(F.collect_list(F.struct("number", "doc_id", "leaf", "changed")))
    held = scratch_path(leaves.sparkSession, "blocks")
    numbered.groupBy("tree", F.floor(F.col("number") / size).alias("block")).agg(members.alias("members")).write.parquet(held)
    blocks = leaves.sparkSession.read.parquet(held)

    totals = blocks.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks"))
    parts = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / JOINED_BLOCKS))))
    part = F.floor(F.col("block") / JOINED_BLOCKS).alias("part")
    sized = blocks.select("tree", "block", part, F.col("members.leaf").alias("leaves")).join(parts, ["tree", "part"])
    nodes = sized.select("tree", "block", "blocks", "leaves").mapInPandas(
        lambda batches: _block_nodes(batches, fanout, levels), "tree string, block bigint, blocks bigint, node string"
    )
    seen = exchange(nodes, fanout).checkpoint()

    roots = numbered_rows(seen.where("block = 0").select("tree", "blocks", "top", F.lit(0).alias("all")), "all", ["tree"])
    top = exchange(roots.select(F.col("all").alias("tree"), F.col("number").alias("block"), F.lit(roots.count()).alias("blocks"), F.col("top").alias("node")), fanout)
    above = roots.join(top.select(F.col("block").alias("number"), F.col("path").alias("upper"), F.col("top").alias("root")), "number")
    above = above.select("tree", "upper", "root", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / JOINED_BLOCKS))).alias("part"))
    known = seen.withColumn("part", part).join(above, ["tree", "part"]).drop("part")
    return blocks.join(known, ["tree", "block"]).mapInPandas(lambda batches: _prove(batches, fanout, levels), PROVED)


def audit(documents: DataFrame, found_text: str, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Checks documents as they were found against the manifest of what they should be.

    ``found_text`` names the column with the text that was found; the other ``fields`` are
    taken as recorded.  Columns: those of ``merkle_manifest`` and verified, true if document, siblings
    and root agree.  A null counts as a value of its own, other than an empty text.
    """
    leaf = leaf_digest([F.col(name) for name in fields])
    found = leaf_digest([F.col(found_text if name == "text" else name) for name in fields])
    same = F.col(found_text).eqNullSafe(F.col("text"))
    held = scratch_path(documents.sparkSession, "leaves")
    documents.select("doc_id", "source", leaf.alias("leaf"), F.when(~same, found).alias("changed")).write.parquet(held)
    leaves = documents.sparkSession.read.parquet(held).withColumn("changed", F.coalesce("changed", "leaf"))
    return merkle_manifest(leaves).withColumn("verified", F.col("folded_root") == F.col("root"))
