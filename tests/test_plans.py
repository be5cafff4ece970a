"""Physical plan shape: pruned scans, pushed filters, one shuffle, no Python evaluation."""

from __future__ import annotations

import pytest

from meridian.plans import documents, taxi, weblog, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


NATIVE_JOBS = [words.word_frequency, words.top_words, words.corpus_summary,
               documents.documents_top_words, weblog.interval_latency, weblog.client_index,
               weblog.interval_stats_labels, weblog.parse_access_lines, taxi.area_profitability,
               taxi.hourly_hotspots, taxi.cell_zones, taxi.pickup_density_map,
               taxi.profitability_surface]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_area_table_is_one_scan_and_one_shuffle(spark, sf_small):
    spark.catalog.clearCache()
    plan = plan_text(taxi.area_profitability(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
    assert exchanges(plan) == 1
    assert "PushedFilters: [IsNotNull(pickup_latitude)" in plan


def test_word_count_combines_before_shuffle(spark, sf_small):
    plan = plan_text(words.word_frequency(spark, sf_small))
    assert "partial_count" in plan and exchanges(plan) == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_scans_read_only_used_columns(spark, sf_small):
    assert "ReadSchema: struct<ip:string>" in plan_text(weblog.count_clients(spark, sf_small))
    interval_plan = plan_text(weblog.interval_latency(spark, sf_small))
    assert "ReadSchema: struct<ts:timestamp,exec_time:double>" in interval_plan
    assert "PushedFilters: [IsNotNull(ts)]" in interval_plan


def test_top_k_plans(spark, sf_small):
    assert "TakeOrderedAndProject" in plan_text(words.top_words(spark, sf_small))
    assert "WindowGroupLimit" in plan_text(taxi.top_areas_per_hour(spark, sf_small))


def test_landmark_search_is_an_equi_join(spark, sf_small):
    plan = plan_text(taxi.cell_zones(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_surface_reads_trips_once_without_joins(spark, sf_small):
    spark.catalog.clearCache()
    plan = plan_text(taxi.profitability_surface(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
