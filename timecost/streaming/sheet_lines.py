"""Streaming costing of sheet lines into per-sheet labour and equipment subtotals.

Each micro-batch finds, for the line keys it touches, whether it brings an
earlier entry than the stored winner.  Changed keys emit signed priced
contributions (the new winner added, the replaced one subtracted) to an
append-only log, so subtotals are maintained incrementally and equal the
batch costing whatever the batch boundaries or arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.plans import costing, rates, sheets
from timecost.plans.sheet_jobs import SheetStore
from timecost.schemas import SHEET_LINES
from timecost.session import new_run_dir, stage
from timecost.sources.tables import materialize
from timecost.streaming.runner import drain, feed_source, read_epochs, write_epoch

CONTRIBUTION_COLUMNS = ["kind", "lem_id", "rows", "hrs", "hrs_n", "pay", "pay_n"]


def _priced(lines: DataFrame, register: DataFrame, units: DataFrame, cur_emp: DataFrame,
            cur_rates: DataFrame, sign: int) -> DataFrame:
    """Signed per-line contributions of labour and equipment lines to their sheet subtotal."""
    lab = costing.labour_sheet(lines, register, units, cur_emp).filter(F.col("wid") != costing.SUBTOTAL_ID) \
        .select(F.lit("labour").alias("kind"), "lem_id", F.col("total_hrs").alias("h"), F.col("total_pay").alias("p"))
    eq = costing.equipment_sheet(lines, register, units, cur_rates).filter(F.col("unit_no") != costing.SUBTOTAL_ID) \
        .select(F.lit("equipment").alias("kind"), "lem_id", F.col("hrs").cast("decimal(23,6)").alias("h"),
                F.col("total_pay").cast("decimal(38,11)").alias("p"))
    s = F.lit(sign)
    return lab.unionByName(eq).select(
        "kind", "lem_id", s.alias("rows"), (F.col("h") * s).cast("decimal(23,6)").alias("hrs"),
        F.when(F.col("h").isNotNull(), s).otherwise(0).alias("hrs_n"),
        (F.col("p") * s).cast("decimal(38,11)").alias("pay"),
        F.when(F.col("p").isNotNull(), s).otherwise(0).alias("pay_n"))


def changed_winners(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Line keys whose earliest entry ``batch`` changes: the entry ``before`` (null for a new key) and ``after``."""
    entry = F.struct(*sheets.LINE_ORDER)
    both = stored.withColumn("_stored", F.lit(True)).unionByName(batch.withColumn("_stored", F.lit(False)))
    picks = both.groupBy(*sheets.LINE_KEY).agg(F.min(F.when(F.col("_stored"), entry)).alias("before"), F.min(entry).alias("after"))
    return picks.where(~F.col("before").eqNullSafe(F.col("after")))


def ingest_lines(spark: SparkSession, source: str, register: DataFrame, units: DataFrame, state_dir: str,
                 history: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` (sheet lines) into stored admitted lines (and, given rates, a contribution log)."""
    cand_dir = os.path.join(state_dir, "line_candidates")
    log_dir = os.path.join(state_dir, "contributions")
    schema = sheets.earliest_lines(spark.createDataFrame([], SHEET_LINES)).schema
    if history is not None:
        cur_emp = stage(rates.current_employee_rates(rates.employee_rates(history, units)))
        cur_rates = stage(rates.current_rates(history))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        valid = sheets.validate_lines(batch, register, units).rows
        cand = write_epoch(sheets.earliest_lines(valid), cand_dir, epoch_id)
        if history is None:
            return
        # Winners stored by earlier epochs (this epoch's folder was just written).
        stored = spark.read.schema(schema).parquet(cand_dir).filter(F.col("epoch") < F.lit(epoch_id)) \
            .select(*schema.fieldNames())
        touched = stored.join(cand.select(*sheets.LINE_KEY), sheets.LINE_KEY, "left_semi")
        changed = stage(changed_winners(touched, cand))
        delta = _priced(changed.select(*sheets.LINE_KEY, "after.*"), register, units, cur_emp, cur_rates, 1).unionByName(
            _priced(changed.where("before is not null").select(*sheets.LINE_KEY, "before.*"), register, units, cur_emp, cur_rates, -1))
        write_epoch(delta, log_dir, epoch_id)

    drain(spark, source, SHEET_LINES, os.path.join(state_dir, "checkpoint"), handle, max_files_per_trigger)
    admitted = sheets.earliest_lines(read_epochs(spark, cand_dir, schema)).select(*sheets.LINE_COLUMNS)
    return materialize(admitted, os.path.join(state_dir, "admitted_lines"), "overwrite")


def logged_subtotals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per-sheet subtotals from the contribution log (NULL where no line had a value)."""
    empty = spark.createDataFrame([], "kind string, lem_id string, rows int, hrs decimal(23,6), hrs_n int, "
                                      "pay decimal(38,11), pay_n int")
    log = read_epochs(spark, os.path.join(state_dir, "contributions"), empty.schema)
    out = log.groupBy("kind", "lem_id").agg(F.sum("rows").alias("_rows"), F.sum("hrs").alias("_h"),
                                            F.sum("hrs_n").alias("_hn"), F.sum("pay").alias("_p"),
                                            F.sum("pay_n").alias("_pn"))
    return out.filter(F.col("_rows") > 0).select(
        "kind", "lem_id", F.when(F.col("_hn") > 0, F.col("_h")).cast("decimal(23,6)").alias("total_hrs"),
        F.when(F.col("_pn") > 0, F.col("_p")).cast("decimal(38,11)").alias("total_pay"))


def sheet_subtotals(admitted: DataFrame, register: DataFrame, units: DataFrame, history: DataFrame) -> DataFrame:
    """Batch subtotals of the same lines (labour and equipment sheets' subtotal rows)."""
    cur_emp = rates.current_employee_rates(rates.employee_rates(history, units))
    lab = costing.labour_sheet(admitted, register, units, cur_emp).filter(F.col("wid") == costing.SUBTOTAL_ID)
    eq = costing.equipment_sheet(admitted, register, units, rates.current_rates(history)) \
        .filter(F.col("unit_no") == costing.SUBTOTAL_ID)
    return lab.select(F.lit("labour").alias("kind"), "lem_id", "total_hrs", "total_pay").unionByName(
        eq.select(F.lit("equipment").alias("kind"), "lem_id", F.col("hrs").cast("decimal(23,6)").alias("total_hrs"),
                  F.col("total_pay").cast("decimal(38,11)").alias("total_pay")))


def run_stream_sheet_lines_costing(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                   source: str | None = None) -> DataFrame:
    state_dir = state_dir or new_run_dir(spark, "stream_sheet_lines_costing")
    s = SheetStore(spark, tables_dir)
    register = materialize(s.sheets, os.path.join(state_dir, "sheets"), "overwrite")
    units = materialize(s.units, os.path.join(state_dir, "units"), "overwrite")
    history = materialize(s.history, os.path.join(state_dir, "rates"), "overwrite")
    ingest_lines(spark, source or feed_source(tables_dir, "sheet_lines"), register, units, state_dir, history)
    return logged_subtotals(spark, state_dir)
