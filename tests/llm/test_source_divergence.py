"""Differences between sources, compared with sums over every term."""

import re
from collections import Counter, defaultdict

import numpy as np

from timecost.llm import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compare_term_by_term(rows, least=3, top=200):
    count, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        terms = TERM.findall(text.translate(LOWER))
        count[lang, source].update(terms)
        seen[lang].update(set(terms))
    kept = {lang: [t for t, n in seen[lang].items() if n >= least] for lang in seen}

    def share(counted, terms):
        total = sum(counted[t] for t in terms) + len(terms)
        return {t: 1 + 10**9 * (counted[t] + 1) // total for t in terms}

    shares = {group: share(c, kept[group[0]]) for group, c in count.items()}
    overall = {lang: share(sum((c for g, c in count.items() if g[0] == lang), Counter()), kept[lang]) for lang in kept}
    out = []
    for (lang, source), p in shares.items():
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in p), other.encode()) for (tongue, other), q in shares.items() if tongue == lang and other != source]
        q = overall[lang]
        own = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in p if count[lang, source][t] and p[t] > q[t]]
        for part, listed in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
            out += [(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(listed, 1)]
    return sorted(out)


def test_equal_to_a_sum_over_all_terms(spark):
    rng = np.random.default_rng(4)
    words = np.array([f"w{a}{b}{c}" for a in "abcdef" for b in "éxy" for c in "ßopqrst"])
    rows = [(["en", "de", None][i % 3], f"s{i % 7}", " ".join(words[(rng.exponential(15, 40)).astype(int) % len(words)])) for i in range(300)]
    # Odd rows: nothing said, no language or source, a language of rare terms only, one source, upper case, a very long text.
    rows += [("en", "quiet", None), ("en", None, "WAO wao Éxo"), ("la", "a", "unus"), ("la", "b", "duo"), ("fi", "a", "yksi yksi"),
             ("en", "s1", "12_34 [x] waéo" * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "?", 1) for r in rows], "lang string, source string, text string, term string, n int").repartition(3)
    assert sorted(map(tuple, source_divergence.compare_sources(docs).collect())) == compare_term_by_term(rows)
    assert source_divergence.compare_sources(docs.where("false")).count() == 0


def test_tree_in_small_pieces(spark, monkeypatch):
    import pyarrow as pa

    kind = pa.list_(pa.struct([("source", pa.string()), ("p", pa.int64()), ("missing", pa.int64())]))
    paths = [[("a", 9, 2), ("b", 5, 1)], [("a", 9, 2), ("b", 5, 1), ("c", 7, 3)], [("a", 9, 2), ("c", 4, 3)], [("b", 8, 1), ("c", 4, 3)]]
    column = pa.array([[dict(zip(("source", "p", "missing"), x)) for x in path] for path in paths], kind)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 4), column, pa.array([3, 1, 2, 5])], ["lang", "path", "terms"])

    def total():
        out = Counter()
        for part in source_divergence.correct_pairs([batch]):
            for row in part.to_pylist():
                out[row["one"], row["other"]] += row["there"]
        return out

    whole = total()
    assert whole["a", "b"] == 4 * ((9 - 5) ** 2 // 5 - (9 - 1) ** 2 // 1 - (2 - 5) ** 2 // 5 + (2 - 1) ** 2 // 1)
    monkeypatch.setattr(source_divergence, "PATH_CELLS", 1)
    assert total() == whole
