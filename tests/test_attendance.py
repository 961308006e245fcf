"""Hours per local day on hand-made periods, and against a minute-by-minute count."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D
from zoneinfo import ZoneInfo

from tests.conftest import assert_same_rows, data_dir
from timecost.plans import attendance

PERIOD = "emp_id string, start_time timestamp_ntz, end_time timestamp_ntz"


def test_days_have_23_or_25_hours_when_clocks_change(spark):
    # Clocks in the zone go forward on 8 March 2026 and back on 1 November 2026.
    leave = [("A", datetime(2026, 3, 8, 7), datetime(2026, 3, 9, 6)), ("B", datetime(2026, 11, 1, 6), datetime(2026, 11, 2, 7))]
    found = attendance.attendance_calendar(spark.createDataFrame([], PERIOD), spark.createDataFrame(leave * 2, PERIOD))
    assert_same_rows(found.collect(), [("A", date(2026, 3, 8), D(0), D(0), D(23), D(0)), ("B", date(2026, 11, 1), D(0), D(0), D(25), D(0))])


def test_hours_are_rounded_once_and_odd_periods_ignored(spark):
    noon = datetime(2026, 1, 5, 19)
    work = [("A", noon, noon + timedelta(microseconds=1800)), ("B", noon, noon + timedelta(microseconds=1799)), ("C", noon, noon), ("C", noon, None),
            ("C", None, noon), ("C", noon, noon - timedelta(hours=1)), (None, noon, noon + timedelta(hours=1))]
    found = attendance.attendance_calendar(spark.createDataFrame(work, PERIOD), spark.createDataFrame([], PERIOD))
    assert_same_rows(found.collect(), [("A", noon.date(), D("0.000001"), D(0), D(0), D(0)), ("B", noon.date(), D(0), D(0), D(0), D(0))])


def test_overlaps_equal_a_count_of_minutes(spark):
    rng = random.Random(8)

    def periods(n, longest):
        starts = [datetime(2026, 3, 6) + timedelta(minutes=rng.randrange(5 * 1440)) for _ in range(n)]
        return [(rng.choice("AB"), s, s + timedelta(minutes=rng.randrange(1, longest))) for s in starts]

    work, leave = periods(40, 600), periods(6, 3000)
    busy = [defaultdict(Counter), defaultdict(Counter)]
    for kind, rows in zip(busy, (work, leave)):
        for who, start, end in rows:
            for k in range(int((end - start).total_seconds()) // 60):
                at = (start + timedelta(minutes=k)).replace(tzinfo=timezone.utc)
                kind[who, at.astimezone(ZoneInfo("America/Denver")).date()][at] += 1
    hours = lambda minutes: round(D(minutes) / 60, 6)
    expected = []
    for key in busy[0].keys() | busy[1].keys():
        w, away = busy[0][key], busy[1][key]
        expected.append((*key, hours(len(w)), hours(sum(n > 1 for n in w.values())), hours(len(away)), hours(len(w.keys() & away.keys()))))
    frames = [spark.createDataFrame(rows, PERIOD) for rows in (work, leave)]
    assert_same_rows(attendance.attendance_calendar(*frames).collect(), expected)
    some = attendance.attendance_calendar(*frames, members=["A"], first_day=date(2026, 3, 7), last_day=date(2026, 3, 9)).collect()
    assert_same_rows(some, [r for r in expected if r[0] == "A" and date(2026, 3, 7) <= r[1] <= date(2026, 3, 9)])


def test_calendar_of_stored_records(spark):
    for scale in ("odd", "sf0.01"):
        rows = attendance.run_attendance_calendar(spark, data_dir(scale)).collect()
        assert rows and len({(r.emp_id, r.day) for r in rows}) == len(rows)
        assert all(0 <= r.conflict <= min(r.worked, r.on_leave) and r.doubled <= r.worked <= 25 for r in rows)
        assert any(r.worked for r in rows) and any(r.on_leave for r in rows)
