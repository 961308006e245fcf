"""Table-level operators built from Spark's own joins, aggregates and windows."""

from timecost.operators.dedupe import pick_per_key, split_winners, with_row_id
from timecost.operators.numbering import global_row_number, rank_within
from timecost.operators.constraints import Checked, check_lengths, reject_when
from timecost.operators.intervals import overlapping_pairs
from timecost.operators.sketches import approx_distinct_exact_small

__all__ = [
    "pick_per_key", "split_winners", "with_row_id", "global_row_number", "rank_within",
    "Checked", "check_lengths", "reject_when", "overlapping_pairs", "approx_distinct_exact_small",
]
