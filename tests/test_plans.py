"""Plan shape: no Python evaluation or Cartesian products, and filters reach the Parquet scan."""

import datetime as dt

from adsight import jobs

from conftest import data

SF = data("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian(spark):
    for name in ["ad_detail", "review_report", "errors_by_owner_account_label", "error_counts_all_grains", "label_messages"]:
        plan = _plan(getattr(jobs, name)(spark, SF))
        for banned in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (name, banned)


def test_lookback_and_lookup_pushed_to_scan(spark):
    df = jobs.lookup_ad(spark, SF, "123", as_of=dt.date(2024, 6, 30))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date,2024-04-01)" in text or (
        "GreaterThanOrEqual(created_date,2024-04-01)" in text
    )
    assert "EqualTo(ad_id,123)" in text
    assert "EqualTo(object_id,123)" in text  # inferred through the review join


def test_counts_read_only_needed_columns(spark):
    plan = _plan(jobs.errors_by_owner(spark, SF))
    ads_scans = [line for line in plan.splitlines() if "ads.parquet" in line and "ReadSchema" in line]
    assert ads_scans
    for line in ads_scans:
        assert "preview_shareable_link" not in line and "name:" not in line


def test_each_json_column_parsed_once(spark):
    """Feedback and business user lists are each parsed by one wrapped parse plus one closing check."""
    plan = _plan(jobs.errors_by_owner(spark, SF))
    assert plan.count("from_json(ArrayType(StructType(StructField(global") == 1
    assert plan.count("from_json(ArrayType(ArrayType(StringType") == 1
    assert plan.count("from_json(StructField(role") == 1  # the first user of each list
    assert plan.count("from_json(StructField(_corrupt_record") == 2
