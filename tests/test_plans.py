"""Physical plans keep their intended shape: no Python evaluation, a broadcast
dimension, a per-group limit for the top-k, and filters and columns pruned at the scan."""

import re

import pytest

from stratus.operators import fill
from stratus.plans import cleaning, clear_sky, country_stats, feed_batch, seasonal_gap
from stratus.sources import tables


def _executed_plan(df) -> str:
    qe = df._jdf.queryExecution()
    qe.toRdd().count()
    return qe.executedPlan().toString()


def test_headline_plans_stay_in_the_jvm(spark, sf0001):
    for fn in (country_stats.monthly_country_stats, clear_sky.clear_sky_cities,
               seasonal_gap.seasonal_gap_ranking, feed_batch.monthly_country_stats_feed):
        plan = _executed_plan(fn(spark, sf0001))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_dimension_is_broadcast_and_top_k_is_limited_per_group(spark, sf0001):
    plan = _executed_plan(seasonal_gap.seasonal_gap_ranking(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan


def test_feed_scan_prunes_topics_and_columns(spark, sf0001):
    plan = _executed_plan(feed_batch.monthly_country_stats_feed(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "feed_messages" in line]
    assert scans and all("In(topic, [humidity,pressure,temperature])" in s for s in scans)
    # Only the message identity is read: ids and landing times are pruned.
    assert all(s[s.find("ReadSchema"):] == "ReadSchema: struct<topic:string,msg_key:string,value:string>"
               for s in scans)
    wide = _executed_plan(country_stats.monthly_country_stats(spark, sf0001))
    line_scans = [line for line in wide.splitlines() if "FileScan parquet" in line and "series_lines" in line]
    read = [s[s.find("ReadSchema"):] for s in line_scans]
    assert read and all("line_id" not in r and "landed_at" not in r for r in read)


@pytest.mark.parametrize("query", [
    cleaning.monthly_country_stats_cleaned,
    cleaning.repair_audit,
    cleaning.clean_series,
    cleaning.clean_series_recheck,
], ids=lambda q: q.__name__)
def test_series_are_sorted_in_all_partitions(spark, sf0001, query):
    # Shuffles by a given number are the ones that adaptive execution doesn't merge into fewer, larger tasks.
    plan = _executed_plan(query(spark, sf0001))
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("query", [
    cleaning.repair_audit,
    cleaning.clean_series,
    cleaning.clean_series_recheck,
], ids=lambda q: q.__name__)
def test_more_cells_are_sorted_in_more_tasks(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(fill, "ROWS_PER_TASK", 100)
    tasks = [int(n) for n in re.findall(r"_chunk#\d+, (\d+)\), REPARTITION_BY_NUM", _executed_plan(query(spark, sf0001)))]
    cells = cleaning.cleaned_cells(tables.series_lines(spark, sf0001)).count()
    assert tasks and min(tasks) >= cells / 100 > int(spark.conf.get("spark.sql.shuffle.partitions"))
