"""Quality rules whose limits follow each language and source.

Fixed cutoffs that suit prose from one site reject good pages of another.  Here every document is
measured, the measures of each (language, source) are summarised in mergeable quantile sketches, and
a document is rejected when a measure lies far outside the middle half of its own group.  Groups with
few documents use the merged sketches of their language, and small languages those of the corpus.

Edge cases: a null or empty text has no words and fails the fixed base rules; null languages and
sources are groups of their own; an empty table gives an empty result; extra columns are kept by
``filter_documents`` and ignored by ``judge``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.llm.words import SPACES, Texts, Words, shingles, slices
from timecost.session import stage

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

MEASURES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Ratio to watch, whether low values count too, and the least spread taken for the middle half, so
#: that a very even group doesn't reject ordinary variation.  Six times the one for repeated words stays below
#: the fixed cutoff of a fifth, so that a source without repeats has a stricter limit of its own.
RATIOS = {
    "word_length": ("try_divide(word_chars, n_words)", True, 0.5),
    "symbol_share": ("try_divide(n_symbols, n_words)", False, 0.02),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", False, 0.02),
    "dup_line_share": ("try_divide(n_dup_lines, n_words)", False, 0.01),
}


def _measure_slice(column: pa.Array) -> list[np.ndarray]:
    texts = Texts.of(column)
    words = Words.of(texts)
    solid = ~SPACES[texts.data]
    n_symbols = texts.sums(_SYMBOLS[texts.data])
    word_chars = texts.sums(solid & ((texts.data & 0xC0) != 0x80))

    starts, ends = texts.spans(texts.data != 10)
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    row = np.searchsorted(texts.offsets, starts, side="right") - 1
    lines = texts.strings(starts, ends)
    key = row * max(len(lines.dictionary), 1) + lines.indices.to_numpy(zero_copy_only=False)
    first = np.unique(key, return_index=True)[1]
    n_dup_lines = np.bincount(row, minlength=len(column)) - np.bincount(row[first], minlength=len(column))

    window, at = shingles(words.hashes(), words.bounds, 5)
    window ^= (words.rows[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(window)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.starts) + 1, np.int64)
    if len(repeated):
        place = np.minimum(np.searchsorted(repeated, window), len(repeated) - 1)
        hits = at[repeated[place] == window]
        np.add.at(covered, hits, 1)
        np.add.at(covered, hits + 5, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    n_repeat_words = total[words.bounds[1:]] - total[words.bounds[:-1]]
    return [words.counts, word_chars, n_symbols, n_dup_lines, n_repeat_words]


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the word, symbol and repetition counts of each whole text."""

    def run(batches):
        for part in slices(batches):
            counts = [pa.array(x, pa.int64()) for x in _measure_slice(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), part.column("source"), *counts],
                                             ["doc_id", "lang", "source", "n_words", *MEASURES])

    rows = documents.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang string, source string, n_words long, word_chars long, "
                                "n_symbols long, n_dup_lines long, n_repeat_words long")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in passages that the text repeats."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def limits(measured: DataFrame, reach: float = 6.0, min_documents: int = 200) -> DataFrame:
    """Per (lang, source): the lowest and highest accepted value of each ratio.

    One row per group. Each task summarises its rows in a sketch of fixed size, so a source with a third
    of all documents costs the merge no more than any other.
    """
    sound = measured.where(~base_failed())
    sketches = sound.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(F.expr(ratio)).alias(name) for name, (ratio, _, _) in RATIOS.items()))
    sketches = stage(sketches)
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in RATIOS)]
    by_language = sketches.groupBy("lang").agg(*merged)
    overall = sketches.agg(*merged)
    own, language, all_ = (t.select(*(c for c in ("lang", "source") if c in t.columns), *(F.col(c).alias(f"{p}_{c}") for c in ("n", *RATIOS)))
                           for t, p in ((sketches, "own"), (by_language, "lang"), (overall, "all")))
    both = own.join(language.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(all_))
    bounds = []
    for name, (_, low_too, least) in RATIOS.items():
        sketch = (F.when(F.col("own_n") >= min_documents, F.col(f"own_{name}"))
                  .when(F.col("lang_n") >= min_documents, F.col(f"lang_{name}")).otherwise(F.col(f"all_{name}")))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(q3 - q1, F.lit(least))
        bounds += [(q3 + reach * spread).alias(f"max_{name}"),
                   (q1 - reach * spread if low_too else F.lit(float("-inf"))).alias(f"min_{name}")]
    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *bounds)


def judge(documents: DataFrame, reach: float = 6.0, min_documents: int = 200) -> DataFrame:
    """One row per document: its measures, the base rules' verdict and ``kept``."""
    measured = stage(measure(documents))
    accepted = F.lit(True)
    for name, (ratio, _, _) in RATIOS.items():
        accepted &= F.expr(ratio).between(F.col(f"min_{name}"), F.col(f"max_{name}"))
    joined = measured.join(limits(measured, reach, min_documents),
                           F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select("doc_id", "n_words", *MEASURES, base_failed().alias("base_failed"),
                         (~base_failed() & F.coalesce(accepted, F.lit(True))).alias("kept"), "lang", "source")


def filter_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that pass, with all their columns; those with a null doc_id stay."""
    rejected = judge(documents, **options).where(~F.col("kept")).select(F.col("doc_id").alias("_rejected"))
    return documents.join(rejected, documents["doc_id"] == F.col("_rejected"), "left_anti")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document under ``tables_dir``."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
