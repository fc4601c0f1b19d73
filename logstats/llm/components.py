"""Connected components of a graph given as links, as iterated joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.operators.graph import connected_components
from logstats.session import checkpoint

STAR_ROUNDS = 3


def connected_groups(held: DataFrame, plausible: Callable[[Column, Column], Column],
                     compare: Callable[[DataFrame], DataFrame], star_rounds: int = STAR_ROUNDS,
                     regroup: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components of items that may be linked within groups: ``(id, component)``.

    ``held`` has rows ``(group_id, id, searches, ...)``; two items of a group are compared if
    either searches and ``plausible`` holds for their rows.  ``compare`` returns those of the
    pairs ``(a, b)`` that are links.

    Links matter only between items that aren't connected yet.  So each group is first compared
    with one of its members, in the next rounds with others, and only what is then still apart
    is compared pair by pair.  No link that would join two components is missed.

    ``regroup`` turns the ids that are still apart before the last such round into new rows like
    those of ``held``, whose groups are smaller but still bring all linked items together.
    """
    carried = [c for c in held.columns if c != "group_id"]
    apart = held.withColumn("component", F.col("id"))
    row = F.struct(*carried, "component")
    links = tested = None
    components = held.select("id", F.col("id").alias("component")).distinct()
    for turn in range(star_rounds + 1):
        if regroup is not None and turn == star_rounds - 1:
            mixed = apart.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
            held = checkpoint(regroup(apart.join(mixed.select("group_id"), "group_id", "left_semi").select("id").distinct()))
            apart = held.withColumn("component", F.col("id")) if links is None else held.join(components, "id", "left").withColumn(
                "component", F.coalesce("component", "id"))
        draw = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
        open_groups = apart.groupBy("group_id").agg(
            F.min_by(row, draw).alias("other"), F.min("component").alias("low"), F.max("component").alias("high")
        ).where("low != high").select("group_id", "other")
        if turn == star_rounds:
            searching = apart.where("searches").select("group_id", row.alias("other"))
            open_groups = searching.join(open_groups.select("group_id"), "group_id", "left_semi")
        pairs = apart.join(open_groups, "group_id").where(
            (F.col("component") != F.col("other.component")) & (F.col("searches") | F.col("other.searches")) & plausible(row, F.col("other"))
        ).select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()
        pairs = checkpoint(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        tested = pairs if tested is None else tested.union(pairs)
        found = checkpoint(compare(pairs))
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        components = checkpoint(connected_components(links))
        if turn < star_rounds:
            apart = checkpoint(held.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")))
    return components
