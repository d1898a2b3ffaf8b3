"""The command line finds every query and job and writes results."""

from __future__ import annotations

import os

from tributary.__main__ import main


def test_command_line_writes_a_result(spark, sf001, scratch):
    out = os.path.join(scratch, "metrics")
    main(["key_metrics", sf001, "--as-of", "2026-04-30", "--run-ts", "2026-04-30T12:00:00", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r["metric_name"] for r in rows) == sorted(
        ["orders_today", "revenue_today", "revenue_7d", "revenue_30d", "revenue_90d"]
    )


def test_command_line_passes_other_parameters(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    main(["sales_report", sf001, "--param", "limit=5", "--out", out])
    assert spark.read.parquet(out).count() == 5
