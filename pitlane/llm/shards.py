"""Sharding with a hierarchical weighted hash tree.

A document descends from the root over regions and racks to a shard. At each
level every child draws a number from the document's key and the child's name,
scaled by the child's weight, and the smallest draw wins. A child's draws
don't depend on its siblings, so documents only move into subtrees whose
weight grew and out of subtrees whose weight shrank.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows numbered in one task.
ROWS_PER_BUCKET = 50_000


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; shards have a number and no children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Node:
    """A tree of equal shards, numbered from 0."""

    def rack(number: int) -> Node:
        own = range(number * shards, (number + 1) * shards)
        return Node(f"rack {number}", tuple(Node(f"shard {s}", shard=s) for s in own))

    def region(number: int) -> Node:
        return Node(f"region {number}", tuple(rack(k) for k in range(number * racks, (number + 1) * racks)))

    return Node("root", tuple(region(r) for r in range(regions)))


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own, so that rows move into that shard only."""
    leaf = Node(f"shard {shard}", shard=shard, own_weight=weight)
    region = Node(f"region of {shard}", (Node(f"rack of {shard}", (leaf,)),))
    return Node(tree.name, (*tree.children, region))


def place(tree: Node, key: Column) -> Column:
    """The shard that a hashed key descends to."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return place(tree.children[0], key)

    def draw(child: Node) -> Column:
        # 52 bits of the hash as a number between 0 and 1, never either.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 12) + 0.5) / float(1 << 52)
        return -F.log(uniform) / child.weight

    draws = [F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(tree.children)]
    chosen = F.least(*draws)["child"]
    last = place(tree.children[-1], key)
    return reduce(
        lambda rest, i: F.when(chosen == i, place(tree.children[i], key)).otherwise(rest),
        reversed(range(len(tree.children) - 1)), last,
    )


def shard_key(id_column: str, text: str) -> Column:
    """What decides a row's shard: its id, or its text where it has none."""
    own_text = F.coalesce(F.col(text), F.lit(""))
    return F.when(F.col(id_column).isNull(), F.xxhash64(own_text)).otherwise(F.xxhash64(id_column))


def assign_shards(docs: DataFrame, tree: Node, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, shard and place of every document, without its text.

    ``slot`` numbers the rows of a shard without gaps from 0. Rows are
    numbered in buckets of bounded size, and each bucket starts where the
    counts of those before it end. The id alone decides the shard; rows
    without an id go by their text. A null text has size 1, like an empty one.
    """
    own_text = F.coalesce(F.col(text), F.lit(""))
    n_buckets = docs.count() // (ROWS_PER_BUCKET * 8) + 1
    placed = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(own_text) + 1).cast("bigint").alias("size"),
        F.crc32(own_text).alias("text_crc32"),
        shard_key(id_column, text).alias("key"),
    )
    placed = placed.withColumn("shard", place(tree, F.col("key")))
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(n_buckets)))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot")
    )
    inside = Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32")
    numbered = placed.withColumn("n", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("first_slot") + F.col("n"))


def write_shards(
    docs: DataFrame, tree: Node, path: str, files_per_shard: int, id_column: str = "doc_id", text: str = "text"
) -> None:
    """Write documents to one folder per shard, as :func:`assign_shards` places them, each by several tasks.

    The folders add the column ``shard``, so documents that have one of that name are refused.
    """
    if "shard" in map(str.lower, docs.columns):
        raise ValueError("the documents already have a column named shard")
    key = shard_key(id_column, text)
    # Text and id choose the file, so that rows that repeat an id are spread too.
    part = F.pmod(F.xxhash64(key, text), F.lit(files_per_shard))
    docs.withColumn("shard", place(tree, key)).repartition("shard", part).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies among 16 shards, and among 17."""
    tree = balanced_tree()
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), tree)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        place(with_new_shard(tree, 16), F.col("key")).alias("grown_shard"),
    )
