"""The register of clients, their representatives and the jobs that they answer for.

Representatives are known by their e-mail and jobs by their code; the first entry of each counts.  Requested changes of
e-mails are judged together against the register and carried along to the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.operators.constraints import Checked, check_lengths, reject_when
from timecost.operators.dedupe import pick_per_key
from timecost.operators.renames import mark_conflicts
from timecost.plans.sheets import member
from timecost.session import new_run_dir, stage
from timecost.sources.feeds import Tables
from timecost.sources.tables import materialize_all

REPRESENTATIVE_TABLE = "representative"
EMAIL_LENGTH = 50


def load_representatives(entries: DataFrame) -> Checked:
    """The first entry of each e-mail; a phone number belongs to the representative entered first with it."""
    first = pick_per_key(entries, ["email"], ["entered_at"], values=["rep_name", "phone_num", "client_name", "entered_at"])
    checked = reject_when(first, [
        ("name missing", F.col("rep_name").isNull()), ("client missing", F.col("client_name").isNull()),
        *check_lengths({"email": EMAIL_LENGTH, "phone_num": 50, "client_name": 50})])
    holders = checked.rows.groupBy("phone_num").agg(F.min_by("email", F.struct("entered_at", "email")).alias("_holder"))
    shared = reject_when(checked.rows.join(holders, "phone_num", "left"), [("phone number taken", F.col("email") != F.col("_holder"))])
    columns = ["email", "rep_name", "phone_num", "client_name"]
    return Checked(shared.rows.select(*columns), checked.rejects.select(*columns, "reason").unionByName(shared.rejects.select(*columns, "reason")))


def load_jobs(entries: DataFrame, representatives: DataFrame) -> Checked:
    """The first entry of each job code whose representative is admitted."""
    first = pick_per_key(entries, ["proj_num"], ["entered_at"], values=["proj_name", "email"])
    checked = reject_when(member(first, ["email"], representatives, ["email"], "_known"), [
        ("name missing", F.col("proj_name").isNull()), *check_lengths({"proj_num": 50}), ("unknown representative", ~F.col("_known"))])
    return Checked(checked.rows.drop("_known"), checked.rejects.drop("_known"))


def judge_email_changes(requests: DataFrame, representatives: DataFrame) -> Checked:
    """Requested changes from ``id`` to ``new_id`` that leave every representative one e-mail of its own."""
    changes = mark_conflicts(requests, ["id"], ["new_id"])
    changes = member(member(changes, ["id"], representatives, ["email"], "_known"), ["new_id"], representatives, ["email"], "_taken")
    checked = reject_when(changes, [
        ("unknown representative", ~F.col("_known")), ("e-mail taken", F.col("_taken")),
        *check_lengths({"new_id": EMAIL_LENGTH}), ("conflicting changes", F.col("_conflict"))])
    return Checked(checked.rows.select("id", "new_id"), checked.rejects.select("id", "new_id", "reason"))


def change_emails(table: DataFrame, changes: DataFrame) -> DataFrame:
    moved = table.join(changes.withColumnRenamed("id", "email"), "email", "left")
    return moved.withColumn("email", F.coalesce("new_id", "email")).select(*table.columns)


def requested_email_changes(feeds: Tables) -> DataFrame:
    return feeds.record_requests.where((F.col("table_name") == REPRESENTATIVE_TABLE) & F.col("new_id").isNotNull())


def email_moves(feeds: Tables) -> DataFrame:
    """Accepted e-mail changes with the number of jobs that follow: record, old_key, new_key, rows_carried."""
    admitted = stage(load_representatives(feeds.representatives).rows)
    changes = judge_email_changes(requested_email_changes(feeds), admitted).rows
    jobs = load_jobs(feeds.job_codes, admitted).rows.groupBy(F.col("email").alias("id")).agg(F.count(F.lit(1)).alias("jobs"))
    return changes.join(jobs, "id", "left").select(
        F.lit("representative").alias("record"), F.col("id").alias("old_key"), F.col("new_id").alias("new_key"),
        F.coalesce("jobs", F.lit(0)).cast("bigint").alias("rows_carried"))


def clients_of_jobs(feeds: Tables) -> DataFrame:
    """proj_num and client_name of each admitted job; changed e-mails don't alter them."""
    representatives = stage(load_representatives(feeds.representatives).rows)
    return load_jobs(feeds.job_codes, representatives).rows.join(representatives, "email").select("proj_num", "client_name")


def run_load_job_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the register and its quarantines; return each job with its representative."""
    feeds = Tables(spark, tables_dir)
    representatives = load_representatives(feeds.representatives)
    admitted = stage(representatives.rows)
    jobs = load_jobs(feeds.job_codes, admitted)
    changes = judge_email_changes(requested_email_changes(feeds), admitted)
    accepted = stage(changes.rows)
    written = materialize_all({
        "client": admitted.select("client_name").distinct(),
        "representative": change_emails(admitted, accepted),
        "job": change_emails(jobs.rows, accepted),
        "quarantine_representative": representatives.rejects,
        "quarantine_job": jobs.rejects,
        "quarantine_email_changes": changes.rejects,
    }, out_dir or new_run_dir(spark, "job_register"))
    return written["job"].join(written["representative"], "email").select("proj_num", "proj_name", "email", "rep_name", "phone_num", "client_name")
