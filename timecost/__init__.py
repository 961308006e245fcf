"""timecost: time tracking, billing and daily-sheet job costing on Spark.

The library turns landed responses of a time-tracking service into validated
tables (first write wins, rejects quarantined with a reason), bills timesheet
hours as invoice lines, keeps numbered daily labour/equipment/material sheets
and prices them against an effective-dated rate history.  Every operator is a
function over DataFrames; the ``run_*`` jobs read a folder of Parquet tables,
write what they must and return a DataFrame.
"""

__all__ = ["session", "schemas"]
