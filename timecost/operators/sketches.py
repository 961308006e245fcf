"""Mergeable distinct-count sketches.

``hll_sketch_agg`` builds a HyperLogLog sketch per group with partial
aggregation, so a group of any size costs one small sketch per task.  Small
groups stay in the sketch's exact coupon mode; large ones are estimated with
a relative standard error of about 1.04 / sqrt(2 ** lg_k).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 16  # ~0.4% relative standard error


def approx_distinct_exact_small(col, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
