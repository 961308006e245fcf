"""Token ids in binary files, each id in as few bits as the vocabulary needs.

Spark sorts the documents by ``doc_id``; each task encodes its share and writes files of whole documents, so that only
texts are shuffled and ids are stored once.  A file (little-endian) holds the header ``FIELDS``, the byte offset of each block of ids, the end of each document, its doc_id, a flag where
that is null, and the blocks.  Any stretch of ids can be read from the blocks that hold it, also from a memory map.
Files carry the number of the task that wrote them and its ids before the file, so the place of a document among all
ids follows from one total per task.

Edge cases: null and empty texts hold the end id alone; documents with a null doc_id come first and repeated ones stay;
an empty table gives no documents; other columns are ignored.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecost.llm.word_lexicon import Vocabulary, default_vocabulary, find_words, load
from timecost.llm.words import runs, slices
from timecost.session import new_run_dir, stage

#: A file is closed once it holds so many ids.
FILE_IDS = 4 << 20
#: Ids in a block: a multiple of 8, so that each block begins at a byte.
BLOCK_IDS = 1 << 16
#: Texts are encoded in slices of so many bytes.
SLICE = 4 << 20
#: A worker forgets its words once it knows so many.
KNOWN_WORDS = 500_000
FIELDS = ("width", "block_ids", "n_ids", "n_documents", "task", "ids_before")


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each id, one after the other."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: np.ndarray, width: int, first: int, n: int) -> np.ndarray:
    """``n`` ids from the one numbered ``first`` on: each is cut from the eight bytes that begin where it does."""
    bit = np.arange(first, first + n, dtype=np.int64) * width
    padded = np.concatenate([packed, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(packed) + 1, "<u8", padded, strides=(1,))
    return (eight[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")


def build_file(ids: np.ndarray, sizes: np.ndarray, doc_ids: pa.Array, width: int, block_ids: int, task: int, before: int) -> bytes:
    blocks = [pack(ids[k:k + block_ids], width) for k in range(0, len(ids), block_ids)]
    head = np.array([width, block_ids, len(ids), len(sizes), task, before])
    offsets = np.cumsum([0, *map(len, blocks)])
    numbers = doc_ids.fill_null(0).to_numpy(zero_copy_only=False)
    table = np.concatenate([head, offsets, np.cumsum(sizes), numbers]).astype("<i8")
    return b"".join([table.tobytes(), doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(), *blocks])


class TokenFile:
    """One file's documents and ids; ``content`` is anything that numpy reads as bytes, a memory map too."""

    def __init__(self, content):
        self.content = np.frombuffer(content, np.uint8)
        head = self.content[:8 * len(FIELDS)].view("<i8").tolist()
        self.width, self.block_ids, self.n_ids, n, self.task, self.before = head
        cuts = 8 * np.cumsum([len(FIELDS), -(-self.n_ids // self.block_ids) + 1, n, n])
        self.offsets, self.ends, doc_ids = (self.content[a:b].view("<i8") for a, b in zip(cuts[:-1], cuts[1:]))
        self.data = int(cuts[-1]) + n
        self.doc_ids = pa.array(doc_ids, pa.int64(), mask=self.content[cuts[-1]:self.data].view(bool))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids numbered ``start`` to ``stop`` (exclusive), from the blocks that hold them."""
        out = [np.empty(0, "<u4")]
        while start < stop:
            block, first = divmod(start, self.block_ids)
            n = min(stop - start, self.block_ids - first)
            packed = self.content[self.data + self.offsets[block]:self.data + self.offsets[block + 1]]
            out.append(unpack(packed, self.width, first, n))
            start += n
        return np.concatenate(out)


class Encoder:
    """Encodes texts as the vocabulary's own tokenizer does, merging each word once as long as it is remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.counts, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` behind it, and how many each has."""
        codes, words, distinct = find_words(texts, self.vocabulary)
        if len(self.place) > KNOWN_WORDS:
            self.forget()
        if new := [w for w in distinct if w not in self.place]:
            ids, counts = self.vocabulary.merge(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.counts, self.ids = np.concatenate([self.counts, counts]), np.concatenate([self.ids, ids])
        # Codes beyond the distinct words stand for special tokens; the last code ends a text.
        single = np.array([*self.vocabulary.special.values(), end_id])
        table, counts = np.concatenate([self.ids, single]), np.concatenate([self.counts, np.ones(len(single), np.int64)])
        place = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        place = np.concatenate([place, len(self.counts) + np.arange(len(single))])
        ends = np.cumsum(words)
        at = place[np.insert(codes, ends, len(place) - 1)]
        n = counts[at]
        ids = table[np.repeat((np.cumsum(counts) - counts)[at], n) + runs(n)]
        return ids, np.diff(np.cumsum(n)[ends + np.arange(len(ends))], prepend=0)


def write_token_files(documents: DataFrame, path: str, end_id: int, vocabulary: str | None = None,
                      file_ids: int = FILE_IDS, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of each whole ``text`` in doc_id order, with ``end_id`` behind each document."""
    vocabulary = vocabulary or default_vocabulary()

    def run(batches):
        task, before = TaskContext.get().partitionId(), 0
        encoder = Encoder(load(vocabulary))
        width = max(1, (len(encoder.vocabulary.tokens) - 1).bit_length())
        held: list[tuple] = []

        def close():
            ids, sizes, doc_ids = zip(*held)
            content = build_file(np.concatenate(ids), np.concatenate(sizes), pa.concat_arrays(doc_ids), width, block_ids, task, before)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["file"])

        for part in slices(batches, max_bytes=SLICE):
            ids, sizes = encoder.encode(part.column("text"), end_id)
            held.append((ids.astype(np.uint32), sizes, part.column("doc_id")))
            if (n := sum(len(h[0]) for h in held)) >= file_ids:
                yield close()
                before, held = before + n, []
        if held:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts the bytes of a value down as they are, with a line feed behind, which readers ignore.
    ordered.mapInArrow(run, "file binary").select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, ``task``, ``place`` among the task's ids, and ``ids`` with the end id."""
    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                if not content.as_buffer().size:
                    continue
                file = TokenFile(content.as_buffer())
                ends = np.concatenate([[0], file.ends])
                cut = sorted({0, *np.searchsorted(ends, range(BLOCK_IDS, file.n_ids, 8 * BLOCK_IDS)).tolist(), len(ends) - 1})
                for a, b in zip(cut[:-1], cut[1:]):
                    ids = file.ids(int(ends[a]), int(ends[b]))
                    bounds = pa.py_buffer((4 * (ends[a:b + 1] - ends[a])).astype(np.int32))
                    column = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, bounds, pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([file.doc_ids[a:b], pa.array(np.full(b - a, file.task)), pa.array(file.before + ends[a:b]), column],
                                                     ["doc_id", "task", "place", "ids"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "doc_id long, task long, place long, ids binary")


def summarize(documents: DataFrame) -> DataFrame:
    """Place among all ids, number of ids and checksum of each document read from files."""
    read = stage(documents.select("doc_id", "task", "place", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task.
    before = read.groupBy("task").agg(F.sum("n_tokens").alias("_n")).select("task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return read.join(F.broadcast(before), "task").select("doc_id", (F.col("_before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode the documents under ``tables_dir``, write their ids to files, and describe what the files hold."""
    path = os.path.join(new_run_dir(spark, "token_files"), "ids")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, end_id, vocabulary)
    return summarize(read_token_files(spark, path))
