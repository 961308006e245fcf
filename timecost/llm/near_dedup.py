"""Near-duplicate documents by HyperMinHash signatures, confirmed on their full shingle sets.

1. Every whole text becomes a set of word shingles.  The set is dealt into buckets, and of each bucket's
   smallest hash a register keeps the number of leading zeros and the next mantissa bits (16 bits in all).
2. Documents with equal sets are represented by the one with the smallest id.
3. Bands of registers bring similar representatives together.  Within a band's group the share of equal
   registers, corrected for chance collisions, estimates the Jaccard similarity.  Pairs that may reach the
   threshold, and those of small sets whose sizes allow it, join clusters; only enough of them to keep a cluster
   connected leave the task.
4. Within each cluster all pairs are decided exactly, on full sets, by one matrix product.
5. Connected components of the confirmed links are the groups.

Groups too large for one task are cut into blocks, and every pair of blocks is compared in a task of its
own, so nothing is dropped.  With 50 bands of 5 registers a pair at similarity 0.8 is missed with a
probability below 1e-8.

Edge cases: texts with fewer words than a shingle are one shingle; null, empty and blank texts have none and
link to nothing; rows that repeat a ``doc_id`` share its verdict; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.llm.components import connected_components, in_blocks, spanning_links
from timecost.llm.words import Texts, Words, mix, shingles, slices, whole_groups
from timecost.session import stage

BANDS, ROWS = 50, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
_ID_BITS = 50  # a shingle's hash; the 14 bits above hold its text's place in a slice
#: How far an estimate may fall short: five standard deviations at similarity 0.8.
SLACK = 0.127

#: Below so many shingles registers borrow so much from each other that the estimate can't be relied on.
FEW = 32

_ONE = np.uint64(1)
_ID_MASK = (_ONE << np.uint64(_ID_BITS)) - _ONE
#: Where an empty register looks for a value, attempt by attempt (the same for all documents).
_DETOURS = (mix(np.arange(64 * REGISTERS, dtype=np.uint64) + np.uint64(12345)) % np.uint64(REGISTERS)).astype(np.int64).reshape(64, REGISTERS)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle hash) of the distinct shingles of each text, sorted."""
    words = Words.of(Texts.of(column, lower=True))
    hashes = words.hashes()
    ids, first = shingles(hashes, words.bounds, size)
    rows = words.rows[first]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        h = np.full(len(short), n, np.uint64)
        for k in range(n):
            h = h * np.uint64(0xD6E8FEB86659FD93) + hashes[words.bounds[short] + k]
        ids, rows = np.concatenate([ids, mix(h)]), np.concatenate([rows, short])
    keys = np.sort((rows.astype(np.uint64) << np.uint64(_ID_BITS)) | (ids >> np.uint64(64 - _ID_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & _ID_MASK


def _registers(rows: np.ndarray, ids: np.ndarray, n_rows: int) -> np.ndarray:
    """HyperMinHash registers of each set; empty ones borrow from others by the same detours everywhere."""
    spread = mix(ids + np.uint64(0x9E3779B97F4A7C15))
    least = np.full(n_rows * REGISTERS, ~np.uint64(0))
    np.minimum.at(least, rows * REGISTERS + (spread % np.uint64(REGISTERS)).astype(np.int64), mix(spread) >> _ONE)
    bits = np.maximum(least, _ONE).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    exponent = bits >> np.uint64(MANTISSA_BITS)
    packed = ((np.uint64(1023 + 63) - np.minimum(exponent, np.uint64(1023 + 63))) << np.uint64(MANTISSA_BITS)) | (bits & np.uint64((1 << MANTISSA_BITS) - 1))
    packed = packed.astype(np.uint16).reshape(n_rows, REGISTERS)
    filled = (least != ~np.uint64(0)).reshape(n_rows, REGISTERS)
    todo = np.flatnonzero(filled.any(1) & ~filled.all(1))
    source, known = packed[todo], filled[todo]
    result, done = source.copy(), known.copy()
    for detour in [*_DETOURS, *((np.arange(REGISTERS) + k) % REGISTERS for k in range(1, REGISTERS))]:
        use = ~done & known[:, detour]
        result[use] = source[:, detour][use]
        done |= use
        if (rest := ~done.all(1)).mean() < 0.5 if len(done) else True:
            packed[todo[~rest]] = result[~rest]
            todo, source, known, result, done = todo[rest], source[rest], known[rest], result[rest], done[rest]
            if not len(todo):
                break
    packed[todo] = result
    return packed


def sign(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set and its registers, for each whole text."""
    def run(batches):
        for part in slices(batches):
            rows, ids = shingle_sets(part.column("text"), size)
            n = part.num_rows
            ends = np.searchsorted(rows, np.arange(n + 1))
            prints = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(ids * _ONE + np.uint64(salt << 60)), dtype=np.uint64)])
                prints.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
            packed = _registers(rows, ids, n)
            registers = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * REGISTERS), n, [None, pa.py_buffer(packed.tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(ends)), *prints, registers.cast(pa.binary())],
                                             ["doc_id", "n_shingles", "print_a", "print_b", "registers"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, print_a long, print_b long, registers binary")


def _linked(rows: np.ndarray, ids: np.ndarray, n_rows: int, percent: int) -> np.ndarray:
    """Smallest linked row of each row of one group, through links of at least ``percent`` similarity."""
    shared, code, count = np.unique(ids, return_inverse=True, return_counts=True)
    n = np.bincount(rows, minlength=n_rows).astype(np.float32)
    common = np.zeros((n_rows, n_rows), np.float32)
    many = np.flatnonzero(count > 1)
    place = np.full(len(shared), -1)
    place[many] = np.arange(len(many))
    code = place[code]
    step = max(256, (16 << 20) // max(n_rows, 1))
    for at in range(0, len(many), step):
        inside = (code >= at) & (code < at + step)
        matrix = np.zeros((n_rows, min(step, len(many) - at)), np.float32)
        matrix[rows[inside], code[inside] - at] = 1
        common += matrix @ matrix.T
    links = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    label = np.full(n_rows, -1)
    for start in range(n_rows):
        if label[start] < 0:
            label[start] = start
            todo = [start]
            while todo:
                new = np.flatnonzero(links[todo].any(0) & (label < 0))
                label[new] = start
                todo = new.tolist()
    return label


def find_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (smallest doc_id reachable over links) and ``kept``.

    Two documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    signed = stage(sign(documents, shingle_words))
    same = ["print_a", "print_b", "n_shingles"]
    groups = stage(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")))
    reps = stage(signed.join(groups.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "registers"))

    band = 2 * ROWS
    keys = F.array(*(F.xxhash64(F.substring("registers", 1 + k * band, band), F.lit(k)) for k in range(BANDS)))
    bands = reps.select("doc_id", F.explode(keys).alias("band"))
    met = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = in_blocks(stage(bands.join(met, "band")), "band").join(reps, "doc_id")

    def likely(batches):
        for part in whole_groups(batches, "part"):
            doc_id = part.column("doc_id")
            registers = np.frombuffer(b"".join(part.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            n = part.column("n_shingles").to_numpy().astype(float)

            def similar(a, b):
                chance = 2.0 ** -MANTISSA_BITS * n[a] * n[b] / (n[a] + n[b]) ** 2
                near = ((registers[a] == registers[b]).mean(1) - chance) / (1 - chance) >= percent / 100 - SLACK
                less, more = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
                return near | (less < FEW) & (100 * less >= percent * more)

            a, b = spanning_links(part.column("part").to_numpy(), similar)
            yield pa.RecordBatch.from_arrays([doc_id.take(pa.array(a)), doc_id.take(pa.array(b))], ["a", "b"])

    maybe = members.select("part", "doc_id", "n_shingles", "registers").repartition("part").sortWithinPartitions("part")
    clusters = connected_components(maybe.mapInArrow(likely, f"a {kind}, b {kind}"))

    placed = in_blocks(clusters.select(F.col("node").alias("doc_id"), "component"), "component").select("doc_id", "part")
    texts = documents.select("doc_id", "text").join(placed, "doc_id").repartition("part").sortWithinPartitions("part")

    def confirmed(batches):
        for whole in whole_groups(batches, "part"):
            rows, ids = [], []
            done = 0
            for piece in slices([whole]):
                r, i = shingle_sets(piece.column("text"), shingle_words)
                rows.append(r + done)
                ids.append(i)
                done += piece.num_rows
            rows, ids = np.concatenate(rows), np.concatenate(ids)
            part = whole.column("part").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            label = np.arange(len(part))
            for a, b in zip(starts, [*starts[1:], len(part)]):
                x, y = np.searchsorted(rows, [a, b])
                label[a:b] = a + _linked(rows[x:y] - a, ids[x:y], b - a, percent)
            linked = np.flatnonzero(label != np.arange(len(part)))
            doc_id = whole.column("doc_id")
            yield pa.RecordBatch.from_arrays([doc_id.take(pa.array(label[linked])), doc_id.take(pa.array(linked))], ["a", "b"])

    labels = connected_components(texts.mapInArrow(confirmed, f"a {kind}, b {kind}"))
    members = signed.join(groups, same, "left").join(labels.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(documents: DataFrame, **options) -> DataFrame:
    """One document of each group, with all its columns."""
    dropped = find_groups(documents, **options).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return documents.join(dropped, documents["doc_id"] == F.col("_dropped"), "left_anti")


def run_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document under ``tables_dir``, on four-word shingles."""
    return find_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
