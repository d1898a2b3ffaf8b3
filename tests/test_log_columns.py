"""Raw-log columns keep their meaning from run to run.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from fixtures import change, feed
from tributary.plans.jobs import ingest_changes
from tributary.sources import logs as logstore
from tributary.sources.tables import table_path
from tributary.streaming.bronze import bronze_ingest_stream

RUN_TS = dt.datetime(2024, 3, 10)


def returned(seq, **attributes):
    return change(seq, "INSERT", "returns", "ReturnID", f"R{seq}", json.dumps({"ReturnID": {"S": f"R{seq}"}, **attributes}))


def test_two_runs_with_other_tags_leave_one_readable_log(spark, scratch):
    ingest_changes(feed(spark, [returned(1, Amount={"N": "5.5"}, Paid={"BOOL": True})]), scratch, RUN_TS)
    second = [returned(2, Amount={"S": "six"}, amount={"N": "7"}, Paid={"L": [{"N": "1"}]}), returned(3, Amount={"N": "8"}, year={"S": "x"}, TotalAmount={"S": "9"})]
    ingest_changes(feed(spark, second), scratch, RUN_TS)
    columns = logstore.stored_columns(spark, scratch)
    rows = {r._seq: r for r in spark.read.schema(logstore.column_schema(columns)).parquet(scratch).collect()}
    assert [rows[i].Amount for i in (1, 2, 3)] == [5.5, None, 8.0]
    assert rows[2].Amount_S == "six" and rows[2].amount_N == 7.0 and rows[2].Paid_L == ["1"] and rows[1].Paid is True
    assert rows[3].year_S == "x" and rows[3].TotalAmount_S == "9" and rows[3].TotalAmount is None
    assert spark.read.option("mergeSchema", "true").parquet(scratch).count() == 3


def test_the_streamed_log_has_every_attribute(spark, scratch):
    feed(spark, [returned(1, Amount={"N": "5.5"})]).write.parquet(table_path(scratch, "change_records"))
    streamed = bronze_ingest_stream(spark, scratch, RUN_TS)
    folder = streamed.inputFiles()[0].split("/table=")[0]
    row = spark.read.parquet(folder).first()
    assert (row.ReturnID, row.Amount) == ("R1", 5.5)
