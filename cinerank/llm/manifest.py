"""A Merkle manifest of a dataset: a digest of every row, one root, and a proof that ties each row to it.

The leaves of a tree lie in order, cut into aligned blocks. A block's own levels are hashed where its
leaves are. The levels above come from a butterfly exchange: in each round the blocks swap the roots of
their subtrees in groups as wide as the fanout, one member of each neighbouring subtree to a group, and
every member hashes the parent for itself. So each block ends with the root and its whole upper proof,
and nothing has to be sent back down the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.tables import ascii_lower, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# What one level adds to a proof: the digests of the node's run before and after it.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, ``:`` and its text, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` (from 0) and the tree's ``size``.

    Rows are sorted over all partitions, and only the counts of a tree in each partition are added up, so no
    task holds a tree. Rows equal in tree and order come in any order."""
    sorted_rows = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                         .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    partition = F.shiftright("at", 33)
    by_tree = Window.partitionBy(tree)
    runs = (sorted_rows.groupBy(F.col(tree).alias("tree_"), partition.alias("partition_"))
            .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
            .withColumnRenamed("tree_", tree)
            .select(F.col(tree).alias("tree_"), "partition_",
                    (F.sum("n").over(by_tree.orderBy("partition_")) - F.col("n") - F.col("first")).alias("shift"),
                    F.sum("n").over(by_tree).alias("size")))
    return (sorted_rows.join(runs, F.col(tree).eqNullSafe(F.col("tree_")) & (partition == F.col("partition_")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "tree_", "partition_", "shift"))


def exchange_roots(nodes: DataFrame, fanout: int) -> DataFrame:
    """Give every node its tree's root and the proof that leads there.

    ``nodes`` has ``tree``, ``place`` (0 to ``size`` - 1), ``size`` and ``digest``. Returns ``tree``, ``place``,
    ``digest`` (now the root) and ``proof``. A tree of one node is its own root. No group of the exchange has
    more than ``fanout`` rows, whatever the size of a tree."""
    held = nodes.select("tree", "place", "size", "digest", F.array().cast(PROOF).alias("proof"))
    largest, width = nodes.agg(F.max("size")).first()[0] or 0, 1
    while width < largest:
        # Nodes below the same ancestor hold the same digest; the one in slot s swaps with slot s of the
        # neighbours. The last ancestor may have fewer nodes than slots: each then fills several.
        slot, parent = F.col("place") % width, F.floor(F.col("place") / (width * fanout))
        present = F.least(F.lit(width), F.col("size") - (F.col("place") - slot))
        slots = F.when(F.col("size") > width, F.sequence(slot, F.lit(width - 1).cast("long"), present)).otherwise(F.array(slot))
        sent = held.withColumn("own", slot).withColumn("parent", parent).withColumn("slot", F.explode(slots))
        groups = sent.groupBy("tree", "size", "parent", "slot").agg(F.sort_array(F.collect_list(F.struct(
            "place", "digest", "proof", (F.col("own") == F.col("slot")).alias("real")))).alias("run"))
        joined = lambda where: F.array_join(F.transform(F.filter("run", where), lambda n: n["digest"]), "")
        members = groups.select("tree", "size", "run", F.explode("run").alias("node")).where("node.real")
        level = F.struct(joined(lambda n: n["place"] < F.col("node.place")).alias("before"),
                         joined(lambda n: n["place"] > F.col("node.place")).alias("after"))
        grown = F.col("size") > width
        held = stored(members.select(
            "tree", F.col("node.place").alias("place"), "size",
            F.when(grown, F.sha2(joined(lambda n: F.lit(True)), 256)).otherwise(F.col("node.digest")).alias("digest"),
            F.when(grown, F.array_append("node.proof", level)).otherwise(F.col("node.proof")).alias("proof")), "exchange")
        width *= fanout
    return held.select("tree", "place", "digest", "proof")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, fanout: int, height: int) -> Iterator[list[str]]:
    """The levels of a block from its leaves up. They end at ``height`` or where the tree has one node."""
    yield digests
    for _ in range(height):
        if size <= 1:
            return
        digests = [_sha("".join(digests[i:i + fanout])) for i in range(0, len(digests), fanout)]
        size = -(-size // fanout)
        yield digests


def merkle_manifest(docs: DataFrame, changed_text: Column, fanout: int = 8, height: int = 4) -> DataFrame:
    """Digest every row of ``docs``, and check it against the root with ``changed_text`` in place of its text.

    A row's leaf is the digest of the columns in ``FIELDS``. Each ``lang`` is a tree of its leaves by doc_id:
    every ``fanout`` consecutive nodes (the last run may have fewer) are hashed into one while there are
    several. The trees' roots by language, NULL first, form the top tree in the same way.

    Returns one row for each row: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``,
    ``proof_sha256`` (of the siblings on the way to the root), ``folded_root`` (from the leaf of the changed
    text) and ``verified`` (whether that is the root). Where ``changed_text`` is NULL the row stands as it is.

    NULL ids come first in their tree; repeated rows are leaves of their own, and rows that share an id lie in
    the order of their digests. No rows give no rows. Other columns are not read. A task holds up to
    ``fanout ** height`` leaves.
    """
    fields = [F.col(c) for c in FIELDS]
    changed = F.when(changed_text.isNotNull() & ~changed_text.eqNullSafe(F.col("text")), row_digest(*fields[:-1], changed_text))
    leaves = stored(docs.select("doc_id", "lang", F.unhex(row_digest(*fields)).alias("leaf"), F.unhex(changed).alias("changed")),
                    "leaves")
    trees = numbered(leaves.select("lang").distinct().withColumn("all", F.lit(0)), "all", "lang")
    trees = stored(trees.select("lang", F.col("place").alias("tree"), F.col("size").alias("trees")), "trees")
    named = leaves.withColumnRenamed("lang", "lang_").join(
        F.broadcast(trees) if trees.count() <= 10_000 else trees, F.col("lang_").eqNullSafe(F.col("lang")))
    placed = stored(numbered(named.select("tree", "doc_id", "leaf", "changed"), "tree", "doc_id", "leaf")
                    .withColumn("block", F.floor(F.col("place") / fanout**height)), "leaves-in-order")

    def block_root(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        digests = [d.hex() for d in block.sort_values("place")["leaf"]]
        *_, top = _levels(digests, first["size"], fanout, height)
        return pd.DataFrame({"tree": [first.tree], "place": [first.block], "size": [-(-first["size"] // fanout**height)],
                             "digest": top})

    blocks = stored(placed.select("tree", "block", "place", "size", "leaf").groupBy("tree", "block")
                    .applyInPandas(block_root, "tree long, place long, size long, digest string"), "block-roots")
    upper = exchange_roots(blocks, fanout)
    tops = exchange_roots(
        upper.where("place = 0").join(trees, "tree")
        .select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("size"), "digest"), fanout)
    upper = (upper.withColumnRenamed("digest", "subroot")
             .join(tops.select(F.col("place").alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("top")), "tree")
             .select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("proof", "top").alias("proof")))

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        leaves = [d.hex() for d in block["leaf"]]
        *levels, _ = _levels(leaves, block["size"].iloc[0], fanout, height)
        higher = [(p["before"], p["after"]) for p in above["proof"]]
        siblings, folded = [], []
        for i, (leaf, other) in enumerate(zip(leaves, block["changed"])):
            proof = []
            for level in levels:
                run = i - i % fanout
                proof.append(("".join(level[run:i]), "".join(level[i + 1:run + fanout])))
                i //= fanout
            proof += higher
            digest = leaf if other is None else other.hex()
            for before, after in proof:
                digest = _sha(before + digest + after)
            siblings.append(_sha("".join(before + after for before, after in proof)))
            folded.append(digest)
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": leaves, "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": siblings, "folded_root": folded, "verified": [f == above["root"] for f in folded]})

    return (placed.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block"))
            .applyInPandas(prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                  "folded_root string, verified boolean"))


def lower_cased_sample(doc_id: Column, text: Column) -> Column:
    """A change to test a manifest with: A-Z in lower case in the texts of about a third of the ids."""
    return F.when(F.crc32(doc_id.cast("string")) % 3 == 0, ascii_lower(text))
