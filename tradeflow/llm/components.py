"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.storage import shared_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two long columns ``a`` and ``b``. The result has one row per
    node: ``node`` and ``root``, the smallest node of its component. Null ends
    and loops are ignored; no links give no rows.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Chains
    halve each time, so the number of steps grows with the logarithm of the
    longest one. Each step is written to the shared checkpoint folder.
    """
    shared_checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _hand_over_smaller(_hand_over_larger(edges)).checkpoint()
    roots = edges.select(F.col("root").alias("node"), "root")
    return edges.union(roots).groupBy("node").agg(F.min("root").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("node"), "root").distinct()


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    handed = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return handed.where("node <> root").union(least.toDF("node", "root")).distinct()
