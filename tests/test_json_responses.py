"""JSON responses: what counts as one whole object, and how it is read."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from timecost.sources.json_responses import is_one_object, read_responses

AT = datetime(2026, 1, 1)


@pytest.mark.parametrize("text, whole", [
    ("{}", True), (' {"id": "}"} \n', True), ('{"id": "a"', False), ('{"id": "a"} x', False), ('{"id": "a"}{"id": "b"}', False),
    ('{"id": "a"}, {"id": "b"}', False), ("", False), (None, False), ("null", False), ('["a"]', False), ('"{}"', False), ('{"id": "a', False)])
def test_whole_objects(spark, text, whole):
    assert spark.createDataFrame([(text,)], "t string").select(is_one_object(F.col("t"))).first()[0] is whole


def test_fields_are_found_by_name(spark):
    # Made-up responses: other order, unknown fields, a null object, and one cut off.
    texts = ['{"expenses": [], "new": {"x": [1]}, "billableAmount": 12.50, "approvalRequest": {"dateRange": {"end": "e", "start": "s"}, "id": "A"},\n "entries": null}',
             '{"approvalRequest": null}', '{"approvalRequest": {"id": "B"}, "entr']
    landed = spark.createDataFrame([(AT, "W", t) for t in texts], "fetched_at timestamp, workspace_id string, response string")
    load = read_responses(landed, "approval_feed")
    first, second = sorted(load.rows.collect(), key=lambda r: r.approval_request is None)
    assert (first.approval_request.id, first.approval_request.date_range.start, first.billable_amount, first.expenses, first.entries) == ("A", "s", D("12.50"), [], None)
    assert (first.fetched_at, first.workspace_id, second.approval_request) == (AT, "W", None)
    assert [r.response for r in load.rejects.collect()] == [texts[2]]


def test_each_text_is_parsed_once(spark):
    """Rows and damaged texts are read from a stored table, not from the texts again."""
    # Made-up responses: a whole one and one cut off.
    landed = spark.createDataFrame([('{"id": "u1", "name": "Ann"}', "w"), ('{"id": "u2", "na', "w")], "response string, workspace_id string")
    load = read_responses(landed.withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp")), "user_feed")
    assert [(r.id, r.name) for r in load.rows.collect()] == [("u1", "Ann")]
    assert [r.response for r in load.rejects.collect()] == ['{"id": "u2", "na']
    for rows in (load.rows, load.rejects):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().lower()
        assert "relation" in plan and "from_json" not in plan and "logicalrdd" not in plan
