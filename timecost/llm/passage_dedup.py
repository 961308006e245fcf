"""Removal of passages that repeat across documents, by exact matches of runs of words.

Texts are read as words (ASCII lower case, any white space between them).  A run of ``min_words`` words that
stands at two places is a repeat, wherever it starts.  The occurrence with the smallest (doc_id, place) stays and
all words of the others are cut, so a word is only cut if the same run of words is also found earlier.

A hash for every run of the corpus would take more room than the texts.  So each run first names the smallest hash
among the shorter runs inside it; neighbours mostly name the same one.  Equal runs name equal hashes, so only the runs
that name a hash found at two places are hashed in full.

Edge cases: null texts stay null and blank texts as they are; a passage repeated within one document is cut
there too; an empty table gives an empty result; other columns pass through untouched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecost.llm.words import Texts, Words, hash_runs, shingles, slices
from timecost.session import stage


def name_runs(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each run of ``min_words`` words, and first word and hash of the shorter run that it names."""
    size = min_words // 2 + 1
    inside = min_words - size + 1
    hashes, first = shingles(words.hashes(), words.bounds, size)
    n = max(len(hashes) - inside + 1, 0)
    least, at = hashes[:n].copy(), np.arange(n)
    for k in range(1, inside):
        less = np.flatnonzero(hashes[k:n + k] < least)
        least[less] = hashes[less + k]
        at[less] = less + k
    row = words.rows[first]
    whole = row[:n] == row[len(row) - n:]
    return first[:n][whole], first[at[whole]], least[whole]


def find_places(documents: DataFrame, min_words: int) -> DataFrame:
    """doc_id and the places of named hashes that repeat."""
    def run(batches):
        for part in slices(batches):
            words = Words.of(Texts.of(part.column("text"), lower=True))
            _, named, digest = name_runs(words, min_words)
            named, once = np.unique(named, return_index=True)
            row, digest = words.rows[named], digest[once]
            place = named - words.bounds[row]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(digest.view(np.int64))],
                                             ["doc_id", "place", "digest"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    named = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, place int, digest long")  # cheaper to read twice than to store
    again = named.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    return stage(named.join(again, "digest").groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def hash_places(documents: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """One row per run of ``min_words`` words that names one of the given places; ``span`` has its first character in the upper half and its end in the lower."""
    def run(batches):
        for part in slices(batches):
            texts = Texts.of(part.column("text"), lower=True)
            words = Words.of(texts)
            near = part.column("places")
            row = np.repeat(np.arange(part.num_rows), near.value_lengths().to_numpy())
            wanted = np.zeros(len(words.starts), bool)
            wanted[words.bounds[row] + near.flatten().to_numpy()] = True
            start, named, _ = name_runs(words, min_words)
            start = start[wanted[named]]
            row = words.rows[start]
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            origin = chars[texts.offsets[row]]
            span = (chars[words.starts[start]] - origin) << 32 | chars[words.ends[start + min_words - 1]] - origin
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(span), pa.array(hash_runs(words.hashes(), start, start + min_words).view(np.int64))],
                ["doc_id", "span", "digest"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").join(places, "doc_id").mapInArrow(
        run, f"doc_id {kind}, span long, digest long")


def find_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """One row per passage to cut: doc_id, ``first`` (characters before it) and ``after`` (its end)."""
    found = stage(hash_places(documents, find_places(documents, min_words), min_words))
    kept = stage(found.groupBy("digest").agg(F.min(F.struct("doc_id", "span")).alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "keep"))
    again = (found.join(kept, "digest").where(~F.struct("doc_id", "span").eqNullSafe(F.col("keep")))
             .select("doc_id", F.shiftright("span", 32).cast("int").alias("first"), F.col("span").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("after")))
    in_order = Window.partitionBy("doc_id").orderBy("first")
    apart = F.coalesce(F.col("first") > F.lag("after").over(in_order), F.lit(False))
    stretch = again.withColumn("_new", apart.cast("int")).withColumn("stretch", F.sum("_new").over(in_order))
    return stage(stretch.groupBy("doc_id", "stretch").agg(F.min("first").alias("first"), F.max("after").alias("after")).drop("stretch"))


def _with_cuts(documents: DataFrame, min_words: int) -> DataFrame:
    """``documents`` with ``_cuts``, the stretches to cut, and ``text`` without them."""
    spans = (find_repeats(documents, min_words).groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.sort_array(F.collect_list(F.struct("first", "after"))).alias("_cuts")))
    joined = documents.join(spans, documents["doc_id"] == F.col("_doc"), "left").drop("_doc")
    pieces = F.expr("""transform(sequence(0, size(_cuts)), i -> substring(text,
        if(i = 0, 0, get(_cuts, i - 1).after) + 1,
        if(i = size(_cuts), length(text), get(_cuts, i).first) - if(i = 0, 0, get(_cuts, i - 1).after)))""")
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")))


def cut_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``.

    Adds ``removed``, the cut stretches of the original text in characters, and ``removed_chars``; columns of the
    documents with these names are replaced.
    """
    none = F.expr("cast(array() as array<struct<first: int, after: int>>)")
    length = F.coalesce(F.expr("aggregate(_cuts, 0L, (n, x) -> n + x.after - x.first)"), F.lit(0).cast("long"))
    return _with_cuts(documents, min_words).withColumns({"removed": F.coalesce("_cuts", none), "removed_chars": length}).drop("_cuts")


def drop_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """``documents``, with all their columns as they are but for the repeated passages in ``text``."""
    return _with_cuts(documents, min_words).drop("_cuts")


def run_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document under ``tables_dir`` without the passages that an earlier one has."""
    return cut_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
