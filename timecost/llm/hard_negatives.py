"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives are.

Scores are inner products of whole-numbered components.  Anchors are clustered by direction.  For each cluster the
vectors are sorted once by the highest score that their angle to its centre allows any of its anchors; every anchor
walks that list from the top until what is left can't change its result.  The lists are cut into blocks of vectors, so
that a task holds one block, whatever the number of anchors; the blocks' results are then merged.

Two walks give the result: one for the nearest vectors of the same label (the positives), one for the best vectors of
other labels within a range of each positive's score.

Edge cases: rows with a null id, label or vector, or with a null or non-finite component, take no part; of rows with the
same id one takes part; missing components of shorter vectors are 0; anchors without positives, or positives without
negatives in range, give no rows; equal scores are ordered by id; scores are exact below 2^42; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timecost.session import stage

#: Clusters of anchors; their centres are fitted on so many anchors at most, chosen by a hash of their ids.
CLUSTERS = 64
FITTED_ANCHORS = 16_384
#: Vectors in a block.  Small tables are cut into as many blocks as a shuffle has partitions.
BLOCK_ROWS = 1 << 16
#: Vectors of a list that are compared between two looks at who is done.
STEP = 512
_TIE_BITS = 20
_NONE = np.iinfo(np.int64).min
_NEVER = np.int64(1 << 60)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """id, label and ``vector``, each component x as floor(scale * x), of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("_row")
    return rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(one).select("id", "_row.*")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def fit_centres(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 10) -> np.ndarray:
    """Directions of cluster centres, by spherical k-means from evenly spaced vectors."""
    units = directions(vectors)
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums, axis=1, keepdims=True), directions(sums), centres)
    return centres


def angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions(vectors) @ centre, -1, 1))


class Block:
    """Vectors of one block and, for the cluster at hand, their order by the highest score they allow."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.cluster = None

    def sort_for(self, cluster: int, centre: np.ndarray, radius: float) -> None:
        if cluster != self.cluster:
            apart = np.maximum(angles(self.vectors, centre) - radius - 1e-6, 0)
            bound = self.lengths * np.cos(apart)
            self.cluster, self.order = cluster, np.argsort(-bound, kind="stable")
            self.bound = bound[self.order]

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> np.ndarray:
        """Per anchor and score range the ``k`` best vectors, as score << _TIE_BITS | place counted from the greatest id."""
        best = np.full((*low.shape, k), _NONE)
        lengths = np.linalg.norm(vectors, axis=1)
        live = np.arange(len(ids))
        last = len(self.ids) - 1
        for start in range(0, len(self.order), STEP):
            # A further vector counts if it reaches the range and isn't below the k-th best.
            needed = np.maximum(low[live], np.where(best[live, :, 0] == _NONE, _NONE, best[live, :, 0] >> _TIE_BITS)).min(axis=1)
            ceiling = self.bound[start] * lengths[live]
            live = live[ceiling + 1e-6 * np.abs(ceiling) + 1e-3 >= needed]
            if not len(live):
                break
            at = self.order[start:start + STEP]
            score = (vectors[live] @ self.vectors[at].T).astype(np.int64)
            allowed = (labels[live, None] == self.labels[at]) == same
            allowed &= ids[live, None] != self.ids[at]
            key = np.where(allowed, score << _TIE_BITS | (last - at), _NONE)
            for j in range(low.shape[1]):
                inside = np.where((score >= low[live, j, None]) & (score <= high[live, j, None]), key, _NONE)
                best[live, j] = np.partition(np.concatenate([best[live, j], inside], axis=1), -k, axis=1)[:, -k:]
                best[live, j] = np.sort(best[live, j], axis=1)
        return best


def _nearest(points: DataFrame, anchors: DataFrame, centres: np.ndarray, radius: dict[int, float], blocks: int,
             same: bool, k: int, shares: tuple[int, int] | None) -> DataFrame:
    """anchor, ``slot`` (place of the positive in ``scores``), other and score: each block's ``k`` best."""
    width = centres.shape[1]

    def ask(block: Block, cluster: int, part: pa.RecordBatch):
        block.sort_for(cluster, centres[cluster], radius[cluster])
        ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
        if shares:
            scores = matrix(part.column("scores"), max(1, int(np.diff(part.column("scores").offsets.to_numpy()).max()))).astype(np.int64)
            low, high = -(-shares[0] * scores // 100), shares[1] * scores // 100
            some = np.arange(scores.shape[1]) < np.diff(part.column("scores").offsets.to_numpy())[:, None]
            low = np.where(some & (low <= high), low, _NEVER)
        else:
            low, high = np.full((len(ids), 1), -_NEVER), np.full((len(ids), 1), _NEVER)
        best = block.walk(ids, labels, matrix(part.column("vector"), width), low, high, same, k)
        row, slot, place = np.nonzero(best != _NONE)
        key = best[row, slot, place]
        other = block.ids[len(block.ids) - 1 - (key & (1 << _TIE_BITS) - 1)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], slot, other, key >> _TIE_BITS)], ["anchor", "slot", "other", "score"])

    def run(batches):
        number, held, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("block", "cluster")])
            cuts = [0, *(np.flatnonzero(np.any(np.diff(keys), axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                part, (at, cluster) = batch.slice(a, b - a), keys[:, a].tolist()
                if at != number:
                    number, held, block = at, [], None
                if cluster < 0:
                    held.append((*(part.column(c).to_numpy() for c in ("id", "label")), matrix(part.column("vector"), width)))
                elif held or block:
                    block = block or Block(*map(np.concatenate, zip(*held)))
                    held = []
                    yield ask(block, cluster, part)

    to_all = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    scores = F.lit(None).cast("array<long>").alias("scores")
    listed = points.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("cluster"), "id", "label", "vector", scores)
    asking = anchors.select(to_all, "cluster", "id", "label", "vector", "scores" if shares else scores)
    together = listed.unionByName(asking).repartition(blocks, "block").sortWithinPartitions("block", "cluster", "id")
    return together.mapInArrow(run, "anchor long, slot long, other long, score long")


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the best ``negatives`` whose score lies in a range.

    ``vectors`` holds id, label and vector (see ``whole_vectors``).  The range is given in hundredths of the positive's
    score.  Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    points = stage(vectors)
    size = points.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    anchors = points.where(is_anchor)
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(FITTED_ANCHORS).select("vector").toArrow().column("vector").combine_chunks()
    if isinstance(sample, pa.ChunkedArray):
        sample = pa.concat_arrays(sample.chunks) if sample.num_chunks else pa.array([], pa.list_(pa.float64()))
    width = max(1, size.width)
    centres = fit_centres(matrix(sample, width)) if len(sample) else np.ones((1, width))

    def assign(batches):
        for batch in batches:
            units = directions(matrix(batch.column("vector"), width))
            cluster = np.argmax(units @ centres.T, axis=1)
            angle = np.arccos(np.clip(np.sum(units * centres[cluster], axis=1), -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int32()), pa.array(angle)], [*batch.schema.names, "cluster", "angle"])

    anchors = stage(anchors.select("id", "label", "vector").mapInArrow(assign, "id long, label long, vector array<double>, cluster int, angle double"))
    radius = {r.cluster: r.angle for r in anchors.groupBy("cluster").agg(F.max("angle").alias("angle")).collect()}
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size.rows // BLOCK_ROWS))

    near = stage(_ranked(_nearest(points, anchors, centres, radius, blocks, True, positives, None), ["anchor"], positives))
    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("_s")).select(F.col("anchor").alias("id"), F.col("_s.score").alias("scores"))
    far = _ranked(_nearest(points, anchors.join(scores, "id"), centres, radius, blocks, False, negatives, shares), ["anchor", "slot"], negatives)
    chosen = near.select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(chosen, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
