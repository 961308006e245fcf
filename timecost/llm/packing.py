"""Packing of tokenised documents into as few fixed-length sequences as possible.

Bins are filled by completion: the longest open piece is placed, and the undominated fillings of the room it
leaves are tried, fullest first.  A branch is given up when its waste rules out beating the best packing so far, which
the first descent, a best-fit packing, provides.  Pieces of one length are interchangeable, so the search
runs on counts per length: at most ``capacity`` numbers, whatever the size of the corpus.  Spark then deals
the pieces to the places found.

Edge cases: null and empty texts still hold their end token; texts over the capacity are cut so that all
pieces but the first are full; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecost.llm import byte_tokens
from timecost.llm.words import runs, slices
from timecost.session import stage

#: Pieces of one length that are numbered in one task.
PER_TASK = 500_000


def cut_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 2, ranks: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token pieces of each whole text: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    ranks = ranks or byte_tokens.default_ranks()

    def run(batches):
        for part in slices(batches):
            ids, counts = byte_tokens.encode_slice(part.column("text"), ranks)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            n = -(-counts // capacity)
            row, piece = np.repeat(np.arange(len(n)), n), runs(n)
            short = counts - (n - 1) * capacity
            start = np.where(piece == 0, 0, short[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, short[row], capacity)
            bounds = np.concatenate([[0], np.cumsum(length)])
            raw = memoryview(ids.astype("<u4").tobytes())
            crc = np.fromiter((zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())), np.int64, len(row))
            columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def _widen(sums: int, spare: int) -> int:
    """``sums`` (bit s: a sum of s) and all numbers up to ``spare`` above them."""
    done = 0
    while done < spare:
        step = min(done + 1, spare - done)
        sums |= sums << step
        done += step
    return sums


def fillings(counts: list[int], room: int) -> Iterator[tuple[int, ...]]:
    """All undominated ways to fill ``room`` from the lengths at hand, by growing waste, long pieces first.

    A filling is dominated if one longer piece left over could stand in for one or several of its pieces: those are
    easier to place elsewhere.
    """
    lengths = [n for n in range(1, room + 1) if counts[n]]
    reach, mask = [1], (1 << (room + 1)) - 1  # bit s of reach[i]: a sum of s from the i shortest lengths
    for n in lengths:
        bits, left, step = reach[-1], min(counts[n], room // n), 1
        while left:
            step = min(step, left)
            bits |= (bits << (step * n)) & mask
            left -= step
            step *= 2
        reach.append(bits)

    def extend(i: int, rest: int, chosen: tuple[int, ...], one: int, several: int, over: int, spare: int):
        """Fill ``rest`` from the i shortest lengths. Bits of ``one`` and ``several``: sums of one chosen piece and of more; of ``over``: lengths left over."""
        if not rest:
            if not _widen(1, spare) & over & ~1:
                yield chosen
            return
        for j in range(i - 1, -1, -1):
            n = lengths[j]
            if n > rest:
                continue
            single, sums, options = one | 1 << n, several, []
            for copies in range(1, min(counts[n], rest // n) + 1):
                sums |= (sums | one | (1 << n if copies > 1 else 0)) << n & mask
                left = over & ~(1 << n) if copies == counts[n] else over
                if _widen(sums, spare) & left:
                    break  # more copies have these sums too
                if reach[j] >> (rest - copies * n) & 1 and not (spare and _widen(single << 1, spare - 1) & left & -(2 << n)):
                    options.append((copies, sums, left))
            for copies, sums, left in reversed(options):
                yield from extend(j, rest - copies * n, chosen + (n,) * copies, single, sums, left, spare)

    if room and counts[room]:
        yield (room,)  # it could stand in for any other filling
        return
    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            yield from extend(len(lengths), total, (), 0, 0, sum(1 << n for n in lengths), room - total)


def pack_lengths(histogram: dict[int, int], capacity: int, effort: int = 3000) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (how often, lengths) that place every piece; ``effort`` bounds the completions tried after the first packing."""
    start = [0] * (capacity + 1)
    for length, n in histogram.items():
        start[length] = n
    total = sum(n * c for n, c in enumerate(start))
    least = max(math.ceil(total / capacity), sum(start[capacity // 2 + 1:]))
    best, best_bins, tried = None, math.inf, 0

    def options(counts: list[int]):
        longest = next(n for n in range(capacity, 0, -1) if counts[n])
        counts[longest] -= 1
        for filling in fillings(counts, capacity - longest):
            yield (longest, *filling)

    counts, path, bins, waste = start[:], [], 0, 0
    stack = [options(counts[:])] if total else []
    while stack:
        pattern = next(stack[-1], None)
        allowed = math.inf if best is None else (best_bins - 1) * capacity - total
        if pattern is None or (spare := capacity - sum(pattern)) + waste > allowed:
            stack.pop()  # later fillings waste more still
            if path:
                often, used = path.pop()
                bins, waste = bins - often, waste - often * (capacity - sum(used))
                for n in used:
                    counts[n] += often
            if best is not None and tried > effort:
                break
            continue
        tried += best is not None
        need = Counter(pattern)
        often = min(counts[n] // k for n, k in need.items())
        if spare and best is not None:
            often = min(often, max(1, int((allowed - waste) // spare)))
        for n in pattern:
            counts[n] -= often
        path.append((often, pattern))
        bins, waste = bins + often, waste + often * spare
        if any(counts):
            stack.append(options(counts[:]))
            continue
        if bins < best_bins:
            best, best_bins = path[:], bins
        if best_bins <= least or tried > effort:
            break
        often, used = path.pop()
        bins, waste = bins - often, waste - often * (capacity - sum(used))
        for n in used:
            counts[n] += often
    return best or []


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length and any other columns)."""
    spark = pieces.sparkSession
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # capacity rows at most
    full = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    histogram.pop(capacity, None)

    places, taken, sequence = [], Counter(), 0
    for often, lengths in pack_lengths(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + often, sequence - taken[length], offset))
            taken[length] += often
            offset += length
        sequence += often
    places = spark.createDataFrame(places, "length long, _from long, _to long, _shift long, offset long")

    shares = max(histogram.values(), default=0) // PER_TASK + 1
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares))
    short = pieces.where(F.col("length") < capacity).withColumn("_share", share)
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = short.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = (short.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece")) - 1)
              .join(sizes.drop("_n"), ["length", "_share"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    placed = (ranked.join(F.broadcast(places), "length").where("_rank >= _from and _rank < _to")
              .withColumn("sequence_id", F.col("_rank") + F.col("_shift")))
    return full.unionByName(placed.select(*full.columns))


def pack_documents(documents: DataFrame, capacity: int = 1024, **options) -> DataFrame:
    """One row per piece of each document with its place in a sequence."""
    return pack(stage(cut_documents(documents, capacity, **options)), capacity)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packing of every document under ``tables_dir`` into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
