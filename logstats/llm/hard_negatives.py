"""Hard negatives: for each anchor and positive, the best-scoring rows of other labels that are clearly worse.

Candidates are laid along a Hilbert curve through their most spread-out dimensions and stored as
Parquet blocks of one label each.  Beside its vectors a block keeps a zone map: the least and
greatest value of every dimension.  From it, interval arithmetic bounds the scores that an anchor
can have in the block.  A block is read only for anchors with a window of wanted scores that these
bounds reach, and not at all where another block is sure to hold enough better rows.  The search
for the positives is the same, with a window open at both ends.

Scores are exact integer inner products.  Blocks and groups have a fixed number of rows, so no
task grows with the data, however common a label or a vector is.

Rows with a null id, label or vector, or a vector with a null component, take no part.  Vectors may differ
in length; missing components count as 0.  Rows with the anchor's own id are never its results.
Of anchors that repeat an id, the one with the smallest label and vector asks; other repeated rows are
results of their own.  Ties go to the smaller id.  Empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logstats.session import checkpoint, run_folder

_ROWS_PER_BLOCK = 1024
_ZONES_AT_ONCE = 1024
_BLOCKS_PER_SLICE = 8
_MOST_TASKS = 20_000
_CURVE_DIMENSIONS = 8
_CURVE_BITS = 7
_BLOCKS_PER_TASK = 1 << 32
_ENDS = np.iinfo(np.int64)
_BLOCK = ("block long, part int, ids array<long>, labels array<int>, width int, weights array<long>, "
          "low array<long>, high array<long>")
_FOUND = "block long, at int, anchor_id long, ask int, positive_id long, positive_score long, id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whose values have ``bits`` bits.

    The product of ``bits`` and the number of columns may be 63 at most.
    """
    cells = cells.astype(np.int64).copy()
    dimensions = cells.shape[1]
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for d in range(dimensions):
            upper = (cells[:, d] >> level & 1).astype(bool)
            # The curve enters an upper half reflected, and a lower half with two axes exchanged.
            exchanged = np.where(upper, 0, (cells[:, 0] ^ cells[:, d]) & below)
            cells[:, 0] ^= np.where(upper, below, exchanged)
            cells[:, d] ^= exchanged
    for d in range(1, dimensions):
        cells[:, d] ^= cells[:, d - 1]
    turned = np.zeros(len(cells), np.int64)
    for level in range(1, bits):
        turned ^= np.where(cells[:, -1] >> level & 1, (1 << level) - 1, 0)
    cells ^= turned[:, None]
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for d in range(dimensions):
            keys = keys << 1 | cells[:, d] >> level & 1
    return keys


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Integer vectors as rows of a matrix, filled up with zeros, cut at ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), max([*lengths, 0]) if width is None else width), np.int64)
    within = column < out.shape[1]
    out[row[within], column[within]] = vectors.flatten().to_numpy(zero_copy_only=False)[within]
    return out


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` over the columns that both have, exact."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    greatest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if greatest < 2**53:  # every partial sum is a whole number that a double holds
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def on_curve(rows: DataFrame) -> DataFrame:
    """``rows (id, label, weights)`` with their place on the curve in column ``place``."""
    component = rows.select(F.posexplode("weights").alias("at", "x")).groupBy("at")
    spread = component.agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("spread"))
    axes = spread.orderBy(F.desc("spread"), "at").limit(_CURVE_DIMENSIONS).collect()
    at, low, high = (np.array([a[k] for a in axes], np.int64) for k in ("at", "low", "high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.int64)
            if len(at):
                values = as_matrix(batch["weights"], int(at.max()) + 1)[:, at].clip(low, high)
                share = (values - low) / np.maximum(1.0, high.astype(float) - low)
                keys = hilbert_keys((share * ((1 << _CURVE_BITS) - 1)).astype(np.int64), _CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "place"])

    return rows.mapInArrow(run, "id long, label int, weights array<long>, place long")


def _cut_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows that follow each other and agree in ``part``."""
    block = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for batch in batches:
        parts = batch["part"].to_numpy()
        ends = [*(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for begin, end in zip([0, *ends[:-1]], ends, strict=True):
            for at in range(begin, end, _ROWS_PER_BLOCK):
                rows = batch.slice(at, min(_ROWS_PER_BLOCK, end - at))
                weights = as_matrix(rows["weights"])
                values = (block, parts[at], rows["id"].to_numpy(), rows["label"].to_numpy(), np.int32(weights.shape[1]),
                          weights.ravel(), weights.min(axis=0), weights.max(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [f.split()[0] for f in _BLOCK.split(", ")])
                block += 1


def write_blocks(rows: DataFrame, path: str, part: Column) -> DataFrame:
    """Store ``rows (id, label, weights)`` along the curve in blocks of one value of ``part``; return the stored table."""
    # The id comes last, so that a vector shared by many rows does not have to stay in one task.
    in_order = on_curve(rows).withColumn("part", part.cast("int")).orderBy("part", "place", "id")
    in_order.select("id", "label", "weights", "part").mapInArrow(_cut_into_blocks, _BLOCK).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def score_bounds(weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner products of each row with any vector between ``low`` and ``high``, one a row."""
    up, down = weights.clip(min=0), weights.clip(max=0)
    return _product(up, low) + _product(down, high), _product(up, high) + _product(down, low)


def _choose_blocks(k: int, same_label: bool):
    """For blocks of anchors paired with lists of zone maps: the candidate blocks that an anchor must read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asking, asks = _anchors(batch, row)
                zones = dict(zip(("block", "part", "n", "low", "high"), batch["maps"][row].values.flatten(), strict=True))
                bounds = score_bounds(asking["weights"], as_matrix(zones["low"]), as_matrix(zones["high"]))
                low, high = (b[asks["at"]] for b in bounds)
                usable = (asking["labels"][asks["at"], None] == zones["part"].to_numpy()) == same_label
                least, most = asks["least"][:, None], asks["most"][:, None]
                # A block with more than k rows, all sure to lie in the window, rules out blocks of lower scores.
                enough = usable & (low >= least) & (high <= most) & (zones["n"].to_numpy() > k)
                least = np.maximum(least, np.where(enough, low, _ENDS.min).max(axis=1)[:, None])
                chosen = zones["block"].to_numpy()[(usable & (high >= least) & (low <= most)).any(axis=0)]
                anchors = np.full(len(chosen), batch["block"][row].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(chosen)], ["block", "found_block"])

    return run


def _anchors(batch: pa.RecordBatch, row: int) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """One block of anchors: their ids, labels and weights, and what they ask for."""
    ids, labels, weights, asks = (batch[c][row].values for c in ("ids", "labels", "weights", "asks"))
    width = batch["width"][row].as_py()
    asking = {"ids": ids.to_numpy(), "labels": labels.to_numpy(), "weights": weights.to_numpy().reshape(len(ids), width)}
    return asking, {f.name: asks.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(asks.type)}


def _search(k: int, same_label: bool):
    """For pairs of a block of anchors and a block of candidates: each window's best ``k`` rows."""
    names = [f.split()[0] for f in _FOUND.split(", ")]

    def best(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Only the ``k`` best for each window."""
        order = np.lexsort((found["id"], -found["score"], found["ask"], found["at"], found["block"]))
        found = {c: v[order] for c, v in found.items()}
        first = np.ones(len(order), bool)
        first[1:] = np.any([np.diff(found[c]) != 0 for c in ("block", "at", "ask")], axis=0)
        begins = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        return {c: v[np.arange(len(order)) - begins < k] for c, v in found.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c: [] for c in names}
            for row in range(batch.num_rows):
                asking, asks = _anchors(batch, row)
                ids = batch["found_ids"][row].values.to_numpy()
                scores = _product(asking["weights"], batch["found_weights"][row].values.to_numpy().reshape(len(ids), -1))
                scores[asking["ids"][:, None] == ids] = _ENDS.min
                scores[(asking["labels"] == batch["part"][row].as_py()) != same_label] = _ENDS.min
                scores = scores[asks["at"]]
                scores[(scores < asks["least"][:, None]) | (scores > asks["most"][:, None])] = _ENDS.min
                kth = max(0, len(ids) - k)
                ask, at = np.nonzero((scores >= np.partition(scores, kth, axis=1)[:, kth, None]) & (scores != _ENDS.min))
                block = np.full(len(ask), batch["block"][row].as_py(), np.int64)
                values = (block, *(asks[c][ask] for c in names[1:-2]), ids[at], scores[ask, at])
                for c, v in best(dict(zip(names, values, strict=True))).items():  # drops ties beyond k
                    found[c].append(v)
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(best({c: np.concatenate(v) for c, v in found.items()}))

    return run


def best_in_windows(anchors: DataFrame, asks: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each of ``asks``, the ``k`` best rows of ``blocks`` whose score lies in its window, with their ``rank``.

    ``anchors`` are stored in blocks, too; ``asks`` has one row for each of them, with a list of windows.
    Of ``blocks``, those with the anchor's label are searched, or all others.
    """
    asking = checkpoint(anchors.join(asks, "block").select("block", "ids", "labels", "width", "weights", "asks"))
    n_blocks = blocks.count()
    lists = max(1, -(-n_blocks // _ZONES_AT_ONCE))
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(lists)).alias("list")).agg(
        F.collect_list(F.struct("block", "part", F.size("ids").alias("n"), "low", "high")).alias("maps"))
    paired = asking.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1)))).join(zones, "list").drop("list")
    pairs = paired.mapInArrow(_choose_blocks(k, same_label), "block long, found_block long")
    candidates = blocks.select(
        F.col("block").alias("found_block"), "part", F.col("ids").alias("found_ids"), F.col("weights").alias("found_weights"))
    # Anchors meet the blocks they need in slices, so that even one block of anchors keeps many tasks busy.
    slices = max(1, n_blocks // _BLOCKS_PER_SLICE)
    tasks = min(slices * asking.count(), _MOST_TASKS) or 1
    needed = pairs.join(candidates, "found_block").withColumn("slice", F.pmod(F.xxhash64("found_block"), F.lit(slices)).cast("int"))
    copied = asking.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    met = needed.repartition(tasks, "block", "slice").join(copied.repartition(tasks, "block", "slice").hint("merge"), ["block", "slice"])
    found = met.drop("slice").mapInArrow(_search(k, same_label), _FOUND)
    order = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
         least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Negatives for ``anchors`` among ``rows``, both ``(id, label, weights)`` with integer ``weights``.

    An anchor's positives are the best ``positives`` rows of its label.  For each, the best
    ``negatives`` rows of other labels follow whose score is between ``least_percent`` and
    ``most_percent`` of the positive's.  Returns ``(anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)``, ranks from 1.
    """
    spark = rows.sparkSession
    whole = F.expr("id is not null and label is not null and weights is not null and not exists(weights, x -> x is null)")
    first = F.min(F.struct("label", "weights")).alias("first")
    asking = anchors.where(whole).groupBy("id").agg(first).select("id", "first.*")
    blocks = write_blocks(rows.where(whole), run_folder(spark, "candidate-blocks"), F.col("label"))
    groups = write_blocks(asking, run_folder(spark, "anchor-blocks"), F.lit(0))

    everything = f"""transform(ids, (id, at) -> named_struct('at', at, 'anchor_id', id, 'ask', 0, 'positive_id', id,
        'positive_score', 0L, 'least', {_ENDS.min + 1}L, 'most', {_ENDS.max}L))"""
    nearest = best_in_windows(groups, groups.select("block", F.expr(everything).alias("asks")), blocks, positives, True)
    # A window is empty where the positive's score is negative.
    wide = "cast(score as decimal(30))"
    windows = nearest.where("score >= 0").select("block", F.struct(
        "at", "anchor_id", F.col("rank").alias("ask"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({least_percent} * {wide} + 99) div 100").alias("least"), F.expr(f"{most_percent} * {wide} div 100").alias("most"),
    ).alias("ask"))
    found = best_in_windows(groups, windows.groupBy("block").agg(F.collect_list("ask").alias("asks")), blocks, negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
