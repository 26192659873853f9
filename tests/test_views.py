"""The reporting views are re-planned on every query, so they follow changes to the stored tables."""

import os
from collections import Counter

from feedmatch.plans import reports
from feedmatch.session import work_dir


def test_views_follow_rewritten_tables(spark, small):
    folder = work_dir(spark, "views")
    pairs = spark.read.parquet(f"{small}/reconciled.parquet")
    quarantine = spark.read.parquet(f"{small}/quarantine.parquet")
    pairs.write.parquet(os.path.join(folder, "reconciled.parquet"))
    quarantine.write.parquet(os.path.join(folder, "quarantine.parquet"))
    counts = {r["view_name"]: r["row_count"] for r in reports.reporting_views(spark, folder).collect()}
    assert counts["fct_daily_reconciliation"] == pairs.count()
    assert counts["v_break_type_distribution"] == 6
    columns = reports.counterparty_risk(spark, folder).columns
    assert Counter(spark.table("dim_counterparty_risk").select(columns).collect()) == Counter(reports.counterparty_risk(spark, folder).collect())
    fewer = pairs.where("status = 'MATCHED'")
    fewer.write.mode("overwrite").parquet(os.path.join(folder, "reconciled.parquet"))
    assert spark.table("fct_daily_reconciliation").count() == fewer.count()
    breaks = {r["break_type"]: r["break_count"] for r in spark.table("v_break_type_distribution").collect()}
    assert set(breaks.values()) == {0}
