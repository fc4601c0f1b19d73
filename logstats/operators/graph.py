"""Graph algorithms as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.session import checkpoint


def stationary_rank(edges: DataFrame, vertices: DataFrame, damping: float = 0.85,
                    tolerance: float = 1e-10, check_every: int = 10, max_rounds: int = 500) -> DataFrame:
    """PageRank with dangling vertices spread evenly: ``(cms_id, rank)``, ranks summing to 1.

    The target is ``r(v) = (1 - d)/V + d * (sum over u->v of r(u) w(u,v)/W(u)
    + sum over dangling u of r(u)/V)``.  When the jump and the dangling mass
    both go to all vertices evenly, ``r`` is proportional to the solution of
    ``x(v) = (1 - d)/V + d * sum over u->v of x(u) w(u,v)/W(u)``, in which
    dangling mass simply leaks away.  So each round is one join of the edges
    with the current in-flows and one aggregation by target, with no global
    sum inside the loop; the values are normalized once at the end.

    Every ``check_every`` rounds the values are checkpointed (cutting the
    lineage) and the L1 change of the last round is measured; iteration stops
    when it falls below ``tolerance``.
    """
    v = checkpoint(vertices.select(F.col("cms_id").alias("id")).distinct())
    n = v.count()
    if n == 0:
        return v.select(F.col("id").alias("cms_id"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    )
    jump = (1 - damping) / n

    # Values are kept sparse: ``flow`` holds the in-flow of vertices that have
    # one, and x(u) = jump + d * flow(u) with a missing flow meaning 0.  A round
    # is then one join of the links with the flow and one aggregation.
    def value(col):
        return F.lit(jump) + F.lit(damping) * F.coalesce(col, F.lit(0.0))

    flow = checkpoint(
        links.groupBy("dst").agg(F.sum(F.lit(1.0 / n) * F.col("p")).alias("f")).withColumnRenamed("dst", "id")
    )
    for i in range(1, max_rounds + 1):
        prev = flow
        flow = (
            links.join(prev, links["src"] == prev["id"], "left")
            .groupBy("dst")
            .agg(F.sum(value(F.col("f")) * F.col("p")).alias("f"))
            .withColumnRenamed("dst", "id")
        )
        if i % check_every == 0 or i == max_rounds:
            flow = checkpoint(flow)
            old = prev.withColumnRenamed("f", "_old")
            change = flow.join(old, "id", "full").agg(
                F.sum(F.abs(F.coalesce("f", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0))))
            ).first()[0]
            if change is not None and damping * change < tolerance:
                break
    else:
        raise RuntimeError(f"the ranks have not settled after {max_rounds} rounds")
    x = v.join(flow, "id", "left").select("id", value(F.col("f")).alias("x"))
    total = x.agg(F.sum("x")).scalar()
    return x.select(F.col("id").alias("cms_id"), (F.col("x") / total).alias("rank"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``links (a, b)``; a component is known by its smallest id.

    Each round hangs every vertex's larger neighbours, then its smaller ones, on the smallest
    vertex of its neighbourhood, until all that is left are stars around the smallest ids.
    Every step is an aggregation with partial sums and a join whose hot keys Spark can split,
    and every round ends in a checkpoint.
    """
    edges = checkpoint(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v != u").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        hung = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("v != u").distinct()
        lowest = hung.groupBy("v").agg(F.min("u").alias("m"))
        edges = checkpoint(
            hung.join(lowest, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
            .union(lowest.select("v", F.col("m").alias("u"))).distinct()
        )
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
    stars = edges.select(F.col("v").alias("id"), F.col("u").alias("component"))
    return stars.union(edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct())
