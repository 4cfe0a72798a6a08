"""Connected components of a graph held in a table, by randomised contraction
(Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagwatch.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of ``edges`` (bigint columns ``a`` and
    ``b``, in one direction or both). Nodes of a component share their root,
    which is one of them.

    In each round every node joins its smallest neighbour under a new random
    order, and the edges between the joined nodes make the next, smaller graph.
    A component of two or more nodes loses at least one each round, about half of
    them on average. No step gathers a node's neighbours in one place.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    graph, joined = stored(both, "graph"), []
    while not graph.isEmpty():
        order = F.lit(xxh64_intdigest(str(len(joined))) - 2 ** 63)
        smallest = F.least(F.min(F.col("b").bitwiseXOR(order)), F.col("a").bitwiseXOR(order))
        joined.append(stored(graph.groupBy("a").agg(smallest.bitwiseXOR(order).alias("to"))
                             .select(F.col("a").alias("node"), F.col("to").alias("root")), "joined"))
        ends = [joined[-1].select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
                for end in "ab"]
        graph = stored(graph.join(ends[0], "a").join(ends[1], "b")
                       .where("a_root <> b_root")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(),
                       "graph")
    if not joined:
        return both.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joined.pop()
    while joined:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = (joined.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return roots
