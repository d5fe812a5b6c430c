"""Connected components of links between numbered rows.

Alternates two steps until nothing changes: every node first hangs its larger
neighbours, then its smaller ones, on the smallest node it knows.  Chains
shrink by a factor each time, so few rounds are needed.  A node with very many
links is summed up before the shuffle, and the joins back on it can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm.common import written


def _hang(links: DataFrame) -> DataFrame:
    """For links ``(node, other)``, hang all others and the node on the smallest of them."""
    lowest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    hung = links.join(lowest, "node")
    return hung.select(F.col("other").alias("node"), "root").union(lowest).where("node > root").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, over any
    path; roots themselves and nodes without links are not listed.

    ``links`` has two columns of numbers.  Nulls link nothing.
    """
    one, other = links.columns
    known = links.where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other)))
    links = written(known.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root")).distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if seen == state:
            return links
        state = seen
        up = links.select("node", F.col("root").alias("other"))
        both = up.union(up.select("other", "node"))
        # Larger neighbours hang on the smallest one; then each node's smaller neighbours do.
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "root")
        links = written(_hang(larger.select("node", F.col("root").alias("other")).distinct()), "links")
