"""Physical plans keep the heavy work distributed and inside the JVM."""

import pytest

from logloom.plans import adlog, backfill, charges, courselog, weblog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [adlog.area_report, adlog.geo_event_counts, adlog.unmatched_ip_prefixes,
                                 weblog.access_pv_uv_by_province_day, courselog.course_city_top3])
def test_range_joins_have_no_nested_loop(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "NestedLoop" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("job", [weblog.parse_access_lines, courselog.clean_course_visits, charges.load_charge_csv,
                                 charges.replicate_charge_changes, adlog.ip_to_long, adlog.hourly_app_funnel])
def test_parsers_run_without_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_area_report_scan_is_pruned(spark, sf001):
    text = adlog.area_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in text.split("ReadSchema: ")[1:] if line.startswith("struct<ip:string")]
    assert schemas and all("title" not in s and "keywords" not in s for s in schemas)


def test_backfill_lookup_is_not_single_partition(spark, sf001):
    source = spark.read.parquet(f"{sf001}/diag_notes.parquet")
    target = spark.read.parquet(f"{sf001}/diag_targets.parquet")
    text = plan_text(backfill.cyclic_lookup(target, source, "id", "note_id", "dis_diag_comment"))
    lines = text.splitlines()
    # Only the table of per-partition row counts (one row per partition) is gathered in one place.
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(single) == 1 and "keys=[__part" in lines[single[0] + 1]


def test_sessions_parse_the_log_once(spark, sf001):
    assert "access_messages" not in plan_text(weblog.access_sessions(spark, sf001))  # they start from stored points
