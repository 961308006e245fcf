"""Generic operators: per-key picks, distributed numbering, interval overlaps, sketches."""

from datetime import date

from pyspark.sql import functions as F

from timecost.operators.dedupe import pick_per_key, split_winners
from timecost.operators.intervals import overlapping_pairs
from timecost.operators.numbering import global_row_number, rank_within
from timecost.operators.sketches import approx_distinct_exact_small


def test_pick_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, "x"), ("a", 2, "y"), ("b", None, "z"), ("b", 5, "w")],
                               "k string, t int, v string")
    first = {r.k: (r.t, r.v) for r in pick_per_key(df, ["k"], ["t", "v"]).collect()}
    last = {r.k: (r.t, r.v) for r in pick_per_key(df, ["k"], ["t", "v"], latest=True).collect()}
    assert first == {"a": (1, None), "b": (None, "z")}
    assert last == {"a": (2, "y"), "b": (5, "w")}


def test_split_winners_keeps_exact_repeats_as_losers(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3)], "k string, t int")
    winners, losers = split_winners(df, ["k"], ["t"])
    assert sorted((r.k, r.t) for r in winners.collect()) == [("a", 1), ("b", 3)]
    assert sorted((r.k, r.t) for r in losers.collect()) == [("a", 1), ("a", 2)]


def test_global_row_number_matches_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    numbered = global_row_number(df, ["v"], "n", num_partitions=7).collect()
    assert sorted((r.n, r.v) for r in numbered) == [(i + 1, i) for i in range(5000)]


def test_rank_within_hot_group(spark):
    # One group holds most rows; ranks must still be dense per group.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"),
                                     F.col("id"))
    ranked = rank_within(df, ["g"], ["id"], "r", num_partitions=6).collect()
    for g in ("hot", "cold"):
        ids = sorted(r.id for r in ranked if r.g == g)
        assert sorted((r.r, r.id) for r in ranked if r.g == g) == [(i + 1, v) for i, v in enumerate(ids)]


def brute_force_overlaps(rows):
    out = set()
    for k1, s1, e1 in rows:
        for k2, s2, e2 in rows:
            if k1 == k2 and s1 < s2 and e1 >= s1 and e2 >= s2:
                lo, hi = max(s1, s2), min(e1, e2)
                if hi >= lo:
                    out.add((k1, s1, s2, (hi - lo).days + 1))
    return out


def test_overlapping_pairs_against_brute_force(spark):
    rows = [("u", date(2025, 1, 1), date(2025, 6, 30)), ("u", date(2025, 6, 30), date(2025, 12, 31)),
            ("u", date(2025, 3, 1), date(2025, 3, 1)), ("u", date(2026, 2, 1), date(2026, 1, 1)),
            ("v", date(2024, 1, 1), date(2026, 7, 1)), ("v", date(2025, 5, 5), date(2025, 5, 6)),
            ("w", date(2025, 1, 1), date(2025, 1, 31))]
    df = spark.createDataFrame(rows, "k string, s date, e date")
    got = {(r.k, r.start_a, r.start_b, r.shared_days) for r in overlapping_pairs(df, "k", "s", "e", bucket_days=16).collect()}
    assert got == brute_force_overlaps(rows)


def test_distinct_sketch_exact_for_small_groups(spark):
    df = spark.range(0, 20000).select((F.col("id") % 40).alias("g"), (F.col("id") % (F.col("id") % 40 * 50 + 1)).alias("v"))
    got = df.groupBy("g").agg(approx_distinct_exact_small("v").alias("a"), F.count_distinct("v").alias("e")).collect()
    for r in got:
        if r.e <= 20:
            assert r.a == r.e
        assert abs(r.a - r.e) <= 0.05 * r.e
