"""Changed records on hand-made landings, and against a plain comparison of whole tables."""

from collections import defaultdict
from datetime import datetime

from tests.conftest import assert_same_rows, data_dir
from timecost.plans import outdated
from timecost.plans.stores import TimeTracking

D1, D2, D3 = (datetime(2026, 1, d) for d in (1, 2, 3))


def test_only_lasting_changes_of_stored_records_are_listed(spark):
    landed = [("changed", D1, "a", "x"), ("changed", D3, "b", None), ("undone", D1, "a", "x"), ("undone", D2, "b", "x"), ("undone", D3, "a", "x"),
              ("twice", D1, "a", "x"), ("twice", D1, "b", "x"), ("twice", D2, "b", "X"), ("null", D1, None, None), ("null", D2, None, ""),
              ("once", D1, "a", "x"), ("rejected", D1, "a", "x"), ("rejected", D2, "b", "x")]
    stored = [(i,) for i in ("changed", "undone", "twice", "null", "once")]
    found = outdated.changed_records(spark.createDataFrame(landed, "id string, fetched_at timestamp, name string, email string"),
                                     spark.createDataFrame(stored, "id string"), ["name", "email"])
    assert_same_rows(found.collect(), [("changed", "email,name", D3), ("twice", "email", D2), ("null", "email", D2)])


def test_clients_of_whole_tables(spark):
    for scale in ("odd", "sf0.01"):
        t = TimeTracking(spark, data_dir(scale))
        landings = defaultdict(lambda: defaultdict(list))
        for r in t.feeds.client_feed.collect():
            landings[r.id][r.fetched_at].append(r)
        expected = []
        for (i,) in t.clients.select("id").collect():
            first, last = (landings[i][f(landings[i])] for f in (min, max))
            changed = [c for c in ("address", "email", "name") if not {r[c] for r in first} & {r[c] for r in last}]
            if changed:
                expected.append(("client", i, ",".join(changed), max(landings[i])))
        found = outdated.run_outdated_records(spark, data_dir(scale)).collect()
        assert_same_rows([r for r in found if r.table_name == "client"], expected)
        assert len({(r.table_name, r.id) for r in found}) == len(found)
