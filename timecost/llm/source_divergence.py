"""How far the sources of a language differ in the terms that they use.

Terms are runs of letters and of all characters beyond ASCII, with A-Z in lower case.  A language keeps the terms of at
least three of its documents.  In each source a kept term has the share ``1 + 10^9 (count + 1) // (all counts + kept
terms)``; shares p and q differ by ``(p - q)^2 // q``.  A source is compared with every other one over all kept terms,
and with its whole language term by term.

Most terms are missing from most sources.  So a pair of sources starts from the difference of two missing terms, times
the number of terms; each count of one source alone corrects it, and so does each term that both have.  For the latter
the terms' source-ordered shares go into a frequent-pattern tree: terms that begin with the same shares lie on one
path, and a node adds its correction with each ancestor once, times the terms below it.

Edge cases: null text, lang and source count as empty; a source without terms is compared like any other; a language
without kept terms has differences of 0; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecost.llm.words import Texts, slices
from timecost.session import stage

#: A language keeps the terms that so many of its documents have.
LEAST_DOCUMENTS = 3
#: Places of the list of a source's own terms.
TOP_TERMS = 200
SHARE_UNIT = 1_000_000_000
#: Cells of the matrix of paths that is compared at once.
PATH_CELLS = 1 << 20

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_WIDE = "decimal(38,0)"


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, ``n`` occurrences and ``docs`` documents that have it."""
    def run(batches):
        for part in slices(batches):
            texts = Texts.of(part.column("text"), lower=True)
            starts, ends = texts.spans(_IN_TERM[texts.data])
            coded = texts.strings(starts, ends)
            size = max(1, len(coded.dictionary))
            rows = np.repeat(np.arange(part.num_rows), np.diff(np.searchsorted(starts, texts.offsets)))
            pair, n = np.unique(rows * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            names = {}
            group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()], np.int64)
            found, at = np.unique(group[pair // size] * size + pair % size, return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, at, n)
            lang, source = (pa.array([g[k] for g in names], pa.string()).take(pa.array(found // size)) for k in (0, 1))
            term = coded.dictionary.take(pa.array(found % size))
            yield pa.RecordBatch.from_arrays([lang, source, term, pa.array(total), pa.array(np.bincount(at, minlength=len(found)))],
                                             ["lang", "source", "term", "n", "docs"])

    schema = "lang string, source string, term string, n long, docs long"
    return documents.select("text", "lang", "source").mapInArrow(run, schema).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The share of a count among ``total``; null for a language without terms."""
    of_all = F.lit(SHARE_UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", of_all, F.when(terms > 0, total + terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    """(p - q)^2 // q, which fits a long as shares are at most one above their unit."""
    return F.call_function("div", (p - q) * (p - q), q).cast(_WIDE)


def correct_pairs(paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, from paths in sorted order.

    A batch holds ``lang``, ``path`` (source, share and share of a missing term for each source that has the term, in
    order of sources) and ``terms``, the number of terms on the path.  What a batch's tree shares with the next one's
    is added in two parts.
    """
    for batch in paths:
        longest = pc.max(pc.list_value_length(batch.column("path"))).as_py() or 1
        rows = max(1, PATH_CELLS // longest)
        for k in range(0, batch.num_rows, rows):
            yield from _correct(batch.slice(k, rows))


def _correct(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    path, times = batch.column("path"), batch.column("terms").to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(path).to_numpy(zero_copy_only=False)
    source, p, missing = path.flatten().flatten()
    lang = batch.column("lang").take(pa.array(np.repeat(np.arange(batch.num_rows), sizes)))
    places: dict[tuple, int] = {}
    item_source = np.array([places.setdefault(x, len(places)) for x in zip(lang.to_pylist(), source.to_pylist())], np.int64)
    p, missing = (x.to_numpy(zero_copy_only=False) for x in (p, missing))

    # Cell (i, k) of a matrix is level k of path i; -1 lies beyond its end.
    depth = int(sizes.max(initial=0))
    inside = np.arange(depth) < sizes[:, None]
    sources, shares, absent = (np.full(inside.shape, -1, np.int64) for _ in range(3))
    sources[inside], shares[inside], absent[inside] = item_source, p, missing
    opens = np.ones(inside.shape, bool)  # where a path leaves the one before it, a new node begins
    opens[1:] = np.logical_or.accumulate((sources[1:] != sources[:-1]) | (shares[1:] != shares[:-1]), axis=1)

    names = [pa.array(x, pa.string()) for x in zip(*places)]
    for k in range(1, depth):
        first = np.flatnonzero(opens[:, k])
        below = np.add.reduceat(times, first)
        first, below = first[inside[first, k]], below[inside[first, k], None]
        pair, at = np.unique(sources[first, :k] * len(places) + sources[first, k, None], return_inverse=True)
        one, other = (shares[first, :k], absent[first, :k]), (shares[first, k, None], absent[first, k, None])
        sums = []
        for p, q in ((one, other), (other, one)):
            both, left, right, none = ((x - y) ** 2 // y for x in p for y in q)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, at.ravel(), (below * (both - left - right + none)).ravel())
            sums.append(pa.array(total))
        earlier, later = pa.array(pair // len(places)), pa.array(pair % len(places))
        yield pa.RecordBatch.from_arrays([names[0].take(earlier), names[1].take(earlier), names[1].take(later), *sums],
                                         ["lang", "one", "other", "there", "back"])


def compare_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` lists every other source of the language by its difference over all kept terms.  Part ``term`` lists
    the terms that the source uses more than its language does, by their difference.
    """
    names = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")}
    documents = documents.select(*names.values())
    of_term, of_lang = Window.partitionBy("lang", "term"), Window.partitionBy("lang")
    kept = stage(count_terms(documents).withColumns({"docs": F.sum("docs").over(of_term), "in_lang": F.sum("n").over(of_term), "_first": F.min("source").over(of_term)})
                 .where(F.col("docs") >= least_documents)
                 .select("lang", "source", "term", "n", "in_lang", (F.col("source") == F.col("_first")).cast("long").alias("once")))

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("once").alias("once"))
    groups = (documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
              .withColumns({"terms": F.sum("once").over(of_lang), "lang_total": F.sum("total").over(of_lang)}))
    groups = stage(groups.select("lang", "source", "total", "terms", "lang_total", share(F.lit(0), F.col("total"), F.col("terms")).alias("missing")))

    items = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), "missing",
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))
    own = items.where(F.col("p") > F.col("q")).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))

    paths = items.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "missing"))).alias("path"))
    paths = stage(paths.where(F.size("path") > 1).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")))
    shared = (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
              .mapInArrow(correct_pairs, "lang string, one string, other string, there long, back long"))
    there = shared.select("lang", F.col("one").alias("source"), F.col("other").alias("item"), F.col("there").cast(_WIDE).alias("value"))
    back = shared.select("lang", F.col("other").alias("source"), F.col("one").alias("item"), F.col("back").cast(_WIDE).alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("item_missing"))
    different = F.col("source") != F.col("item")
    none = difference(F.col("missing"), F.col("item_missing"))
    start = groups.join(others, "lang").where(different).select("lang", "source", "item", F.coalesce(F.col("terms") * none, F.lit(0)).cast(_WIDE).alias("value"))
    alone = items.groupBy("lang", "source", "p", "missing").agg(F.count(F.lit(1)).alias("often")).join(others, "lang").where(different)
    rises = alone.select("lang", "source", "item", (F.col("often") * (difference(F.col("p"), F.col("item_missing")) - none)).cast(_WIDE).alias("value"))
    none = difference(F.col("item_missing"), F.col("missing"))
    falls = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                         (F.col("often") * (difference(F.col("item_missing"), F.col("p")) - none)).cast(_WIDE).alias("value"))
    pairs = start.unionByName(rises).unionByName(falls).unionByName(there).unionByName(back).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    listed = pairs.withColumn("rank", place).unionByName(own.withColumn("rank", place).where(F.col("rank") <= top_terms))
    return listed.withColumn("value", F.col("value").cast("long"))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents under ``tables_dir``."""
    return compare_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
