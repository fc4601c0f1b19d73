"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight that changes in a straight line over the training run.  The
weight's integral is the source's share of all words; a share never exceeds a given
number of passes over its source, and what is cut off goes to the others by weight.
Within a source, documents stand in a repeatable random order; the words before a
document, set against the source's demand over time, say when the run needs it, and
the mix is sorted by that position.  A source's last pass ends where the next document would
exceed its target; a few documents from further on fill what is missing then.

Sizes are words.  Null texts have size 0, null sources form a source of their own,
after all others.  Documents of size 0 are never taken.  An empty table gives an
empty mix.  ``doc_id`` must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.llm.columns import free_name
from logstats.operators.joins import broadcast_if_small
from logstats.session import checkpoint, input_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights at the start and the end of the run; sources in order of their names take them in turn.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MOST_PASSES = 3
_ROWS_PER_SLICE = 5_000
#: Documents of each size class, by powers of two, that may fill what a source misses of its target.
_FILLERS = 4


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, curriculum: tuple[tuple[float, float], ...] = CURRICULUM,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source, from rows ``(source, size)``.

    Filling up sources in order of how soon their limit is reached gives the share per
    unit of weight at which no further source is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(curriculum)))
    start, end = (F.element_at(F.array(*(F.lit(float(w[k])) for w in curriculum)), F.col("turn") + 1) for k in (0, 1))
    ranked = sources.withColumn("turn", turn).select(
        "source", "source_size", "n_docs", start.alias("start"), end.alias("end"),
        ((start + end) / 2).alias("weight"), (F.col("source_size") * F.lit(float(most_passes))).alias("limit"),
    )
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = ranked.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return shared.withColumn("target", target).select("source", "source_size", "n_docs", "start", "end", "target")


def _position(demand: Column) -> Column:
    """The time, 0 to 1, at which a source's words taken so far come to ``demand`` of its target."""
    area = demand * (F.col("start") + F.col("end")) / 2
    slope = F.col("end") - F.col("start")
    root = F.sqrt(F.greatest(F.lit(0.0), F.col("start") * F.col("start") + 2 * slope * area))
    return F.when(demand <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * area / (F.col("start") + root)))


def _fillers(placed: DataFrame) -> DataFrame:
    """``(doc_id)`` of documents beyond the cut that bring their source closest to its target.

    What is missing is less than the document at the cut.  It is filled from large to small with a few documents of each
    size class, or by one document that is larger, whichever comes closer.  So each source is settled by a short list.
    """
    taken = F.sum(F.when(F.col("in_cut"), F.col("size")).otherwise(0))
    missing = broadcast_if_small(placed.groupBy(F.col("source").alias("f_source")).agg((F.first("cut") - taken).alias("missing")))
    beyond = placed.where("not in_cut and size > 0").join(missing, F.col("source").eqNullSafe(F.col("f_source"))).where("missing > 0")
    fits = F.col("size") <= F.col("missing")
    order = Window.partitionBy("source", "fits", F.floor(F.log2("size"))).orderBy(F.when(fits, F.col("draw")).otherwise(F.col("size")), "doc_id")
    few = beyond.withColumn("fits", fits).withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= _FILLERS)
    lists = few.groupBy("source").agg(
        F.first("missing").alias("missing"), F.min(F.when(~F.col("fits"), F.struct("size", "doc_id"))).alias("larger"),
        F.sort_array(F.collect_list(F.when(F.col("fits"), F.struct("size", "doc_id"))), asc=False).alias("documents"))
    filled = lists.withColumn("filled", F.expr("""
        aggregate(documents, named_struct('missing', missing, 'ids', cast(array() as array<bigint>)), (so_far, d) ->
            if(d.size <= so_far.missing, named_struct('missing', so_far.missing - d.size, 'ids', so_far.ids || array(d.doc_id)), so_far))"""))
    closer = F.coalesce(F.col("larger.size") - F.col("missing") < F.col("filled.missing"), F.lit(False))
    return filled.select(F.explode(F.when(closer, F.array("larger.doc_id")).otherwise(F.col("filled.ids"))).alias("doc_id"))


def plan_mix(docs: DataFrame, seed: int = 0, curriculum: tuple[tuple[float, float], ...] = CURRICULUM,
             most_passes: int = MOST_PASSES) -> DataFrame:
    """How often and when each document is used, from rows ``(doc_id, source, size)``.

    Returns ``(doc_id, size, source_size, target, positions)``, one position per use.
    """
    sized = checkpoint(docs.select("doc_id", "source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("draw")))
    targets = checkpoint(source_targets(sized, curriculum, most_passes))
    known = broadcast_if_small(targets.withColumnRenamed("source", "_source"))
    # A source is cut into slices of the random order, so that a large one is summed up by many tasks.
    slices = F.ceil(F.col("n_docs") / _ROWS_PER_SLICE)
    share = F.col("draw") / F.lit(2.0**64) + 0.5
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "slice", F.least(slices - 1, F.floor(share * slices))
    )
    of_source = Window.partitionBy("s_source").orderBy("s_slice")
    slice_starts = rows.groupBy(F.col("source").alias("s_source"), F.col("slice").alias("s_slice")).agg(
        F.sum("size").alias("in_slice")
    ).withColumn("slice_start", F.sum("in_slice").over(of_source) - F.col("in_slice")).drop("in_slice")
    in_slice = Window.partitionBy("source", "slice").orderBy("draw", "doc_id")
    placed = rows.join(
        slice_starts, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("slice") == F.col("s_slice"))
    ).withColumn("before", F.col("slice_start") + F.sum("size").over(in_slice) - F.col("size"))
    passes = F.try_divide("target", "source_size")
    cut = (passes - F.floor(passes)) * F.col("source_size")
    placed = checkpoint(placed.withColumn("cut", cut).withColumn("in_cut", F.col("before") + F.col("size") <= F.col("cut")))
    placed = placed.join(broadcast_if_small(_fillers(placed)).withColumn("fills", F.lit(True)), "doc_id", "left")
    once_more = (F.col("in_cut") | F.col("fills").isNotNull()).cast("long")
    uses = F.when(F.col("size") > 0, F.floor(passes) + once_more).otherwise(0)

    def position(use: Column) -> Column:
        words = (use - 1) * F.col("source_size") + F.col("before") + F.col("size") / 2
        return _position(F.try_divide(words, F.col("target")))

    positions = F.when(F.col("uses") > 0, F.transform(F.sequence(F.lit(1).cast("long"), F.col("uses")), position))
    return placed.withColumn("uses", uses).select(
        "doc_id", "size", "source_size", "target",
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in training order, each document as often as the mix uses it."""
    plan = plan_mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), **options)
    position = free_name(docs, "position")
    uses = plan.select("doc_id", F.explode("positions").alias(position))
    return docs.join(uses, "doc_id").orderBy(position, "doc_id").select(*docs.columns)


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the curriculum takes from every document, in order of first use."""
    docs = input_table(spark, data_dir, "documents")
    plan = plan_mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return plan.select(
        "doc_id", "size", "source_size", "target",
        (F.size("positions") * F.col("size")).cast("long").alias("taken"),
        F.try_element_at("positions", F.lit(1)).alias("first_position"),
    ).orderBy("first_position", "doc_id")
