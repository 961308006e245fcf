"""CSV files read back in order, over several files and splits."""

import csv
import io
import os

from tests.conftest import data_dir
from timecost.plans import billing
from timecost.sources.csv_records import csv_fields, read_csv_records

# Made-up records with quotes, commas and line breaks in their fields; None is a blank line between records.
RECORDS = [["a", "b"], ["1", 'say "so"'], None, ["2", "two\nlines, and\n\na gap"], ["", ""], ["3", '"\n"'], None, None, [" 4 ", "é\r\nx"]]


def test_records_keep_order_breaks_and_line_breaks(spark, scratch):
    out = io.StringIO(newline="")
    for record in RECORDS:
        csv.writer(out, lineterminator="\n").writerow(record) if record else out.write("\n")
    lines = out.getvalue().split("\n")[:-1]
    for k in range(0, len(lines), 4):  # files end inside quotes, too
        with open(os.path.join(scratch, f"part-{k:05d}"), "w", newline="") as f:
            f.write("\n".join(lines[k:k + 4]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7")  # and so do splits
    try:
        found = read_csv_records(spark, scratch)
        found = found.select("record", "breaks", csv_fields("text", "x string, y string").alias("f")).orderBy("record").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(RECORDS[:i].count(None), *(v or None for v in r)) for i, r in enumerate(RECORDS) if r]
    assert [(r.breaks, r.f.x, r.f.y) for r in found] == expected
    assert [r.record for r in found] == list(range(len(expected)))


def test_invoice_file_holds_every_line(spark, scratch):
    found = billing.run_invoice_csv_round_trip(spark, data_dir("sf0.01"), scratch).orderBy("position").collect()
    lines = {r.position: r for r in billing.run_invoice_lines(spark, data_dir("sf0.01")).collect()}
    assert found and all(r.matches for r in found) and [r.position for r in found] == sorted(lines)
    projects = sorted({r.project_id for r in lines.values()})
    assert all(projects[r.block - 1] == lines[r.position].project_id for r in found)
