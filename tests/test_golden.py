"""A small hand-built warehouse whose every report row was worked out by hand.

All ids, accounts and texts below are made up for the test.
"""

import datetime as dt

import pytest

from adsight import jobs
from adsight.schemas import SPECS

AS_OF = dt.date(2024, 1, 31)  # look-back starts 2023-11-02

OWNER_FIRST = '[{"role":"owner","business_user_id":7}]'
OWNER_SECOND = '[{"role":"admin","business_user_id":1},{"role":"owner","business_user_id":2}]'
POLICY = '{"global":"{Policy=Not allowed.}"}'
EMPTY_LABEL = '{"global":"123=m"}'


def _ad(ad_id, account, created, updated, feedback):
    return {
        "ad_id": ad_id, "ad_account_id": account, "created_date": created, "updated_at": updated,
        "ad_review_feedback": feedback, "campaign_id": None, "adset_id": None, "status": "ACTIVE",
        "effective_status": "ACTIVE", "adcreative_id": None, "preview_shareable_link": None,
    }


ADS = [
    _ad("a1", "act_1", dt.date(2024, 1, 10), dt.datetime(2024, 1, 20, 23, 59, 59), POLICY),
    _ad("a2", "act_1", dt.date(2023, 11, 2), None, POLICY),
    _ad("a3", "act_1", dt.date(2023, 11, 1), dt.datetime(2024, 1, 20, 10), POLICY),
    _ad("a4", "act_9", dt.date(2024, 1, 10), dt.datetime(2024, 1, 20, 10), POLICY),
    _ad("a5", "act_2", dt.date(2024, 1, 10), dt.datetime(2024, 1, 21, 10), POLICY),
    _ad("a6", "3", dt.date(2024, 2, 5), dt.datetime(2024, 2, 5), EMPTY_LABEL),
    _ad("a7", "act_1", dt.date(2024, 1, 10), dt.datetime(2024, 1, 20, 10), None),
    _ad("a8", None, dt.date(2024, 1, 10), dt.datetime(2024, 1, 20, 10), POLICY),
]


def _frame(spark, name, rows):
    spec = SPECS[name]
    full = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(full, spec.schema)


@pytest.fixture(scope="module")
def warehouse(spark):
    return {
        "ads": _frame(spark, "ads", ADS),
        "accounts": _frame(spark, "accounts", [
            {"ad_account_id": "act_1", "app_business_manager_id": 1},
            {"ad_account_id": "act_2", "app_business_manager_id": 2},
            {"ad_account_id": "3", "app_business_manager_id": 1},
            {"ad_account_id": "3", "app_business_manager_id": 1},
        ]),
        "managers": _frame(spark, "managers", [
            {"id": 1, "business_manager_id": "901", "app_business_id": 10},
            {"id": 2, "business_manager_id": "902", "app_business_id": 20},
        ]),
        "profiles": _frame(spark, "profiles", [
            {"id": 10, "business_user_ids": OWNER_FIRST},
            {"id": 20, "business_user_ids": OWNER_SECOND},
        ]),
        "app_ads": _frame(spark, "app_ads", [{"id": 100, "ad_id": "a1"}]),
        "app_creatives": _frame(spark, "app_creatives", [{"ad_id": 100, "picture": "p1"}, {"ad_id": 100, "picture": "p2"}]),
        "reviews": _frame(spark, "reviews", [
            {"object_id": "a1", "level": "AD"}, {"object_id": "a1", "level": "AD"}, {"object_id": "a1", "level": "AD"},
            {"object_id": "a1", "level": "AD_SET"}, {"object_id": "a1", "level": "ad"},
        ]),
        "creative_details": _frame(spark, "creative_details", []),
        "campaigns": _frame(spark, "campaigns", []),
    }


def test_detail_rows(spark, warehouse):
    detail = jobs.ad_detail(spark, warehouse, as_of=AS_OF).collect()
    per_ad = {}
    for r in detail:
        per_ad[r["fad_ad_id"]] = per_ad.get(r["fad_ad_id"], 0) + 1
    assert per_ad == {"a1": 6, "a2": 1, "a5": 1, "a6": 2, "a7": 1}
    a5 = [r for r in detail if r["fad_ad_id"] == "a5"][0]
    assert a5["buid"] is None and a5["bid"] is None and a5["business_manager_id"] == "902"


def test_lookups(spark, warehouse):
    assert jobs.lookup_ad(spark, warehouse, "a1", as_of=AS_OF).count() == 6
    assert jobs.lookup_ad(spark, warehouse, "", as_of=AS_OF).count() == 0
    assert jobs.lookup_account(spark, warehouse, "act_1", as_of=AS_OF).count() == 8
    assert jobs.lookup_account(spark, warehouse, "1", as_of=AS_OF).count() == 0


def test_counts_in_order(spark, warehouse):
    a1 = [tuple(r) for r in jobs.errors_by_owner_account_label(spark, warehouse, as_of=AS_OF).collect()]
    assert a1 == [("7", "1", "Policy", 7), ("7", "3", "", 2)]
    a2 = [tuple(r) for r in jobs.errors_by_day(spark, warehouse, as_of=AS_OF).collect()]
    assert a2 == [(dt.date(2024, 1, 20), "7", "1", "Policy", 6), (dt.date(2024, 2, 5), "7", "3", "", 2)]
    a3 = [tuple(r) for r in jobs.errors_by_owner_account(spark, warehouse, as_of=AS_OF).collect()]
    assert a3 == [("7", "1", 7), ("7", "3", 2)]
    a4 = [tuple(r) for r in jobs.errors_by_owner(spark, warehouse, as_of=AS_OF).collect()]
    assert a4 == [("7", 9)]


def test_all_grains(spark, warehouse):
    rows = {tuple(r) for r in jobs.error_counts_all_grains(spark, warehouse, as_of=AS_OF).collect()}
    assert rows == {
        ("owner_account_label", None, "7", "1", "Policy", 7),
        ("owner_account_label", None, "7", "3", "", 2),
        ("day_owner_account_label", dt.date(2024, 1, 20), "7", "1", "Policy", 6),
        ("day_owner_account_label", dt.date(2024, 2, 5), "7", "3", "", 2),
        ("owner_account", None, "7", "1", None, 7),
        ("owner_account", None, "7", "3", None, 2),
        ("owner", None, "7", None, None, 9),
    }


def test_report_link_and_normalised_account(spark, warehouse):
    rows = jobs.review_report(spark, warehouse, as_of=AS_OF).collect()
    a6 = [r for r in rows if r["fad_ad_id"] == "a6"]
    assert {r["fad_ad_account_id"] for r in a6} == {"3"}
    assert all(r["ad_acc_link"].startswith("https://adsmanager.facebook.com/adsmanager/manage/ads?act=3&business_id=901&columns=") for r in a6)
    assert all(r["ad_acc_link"].endswith("&nav_source=no_referrer") for r in rows)


def test_empty_scope_keeps_schemas(spark, warehouse):
    far_future = dt.date(2030, 1, 1)
    assert jobs.ad_detail(spark, warehouse, as_of=far_future).count() == 0
    counts = jobs.errors_by_owner_account_label(spark, warehouse, as_of=far_future)
    assert counts.columns == ["buid", "fad_ad_account_id", "Error", "ErrorCount"] and counts.count() == 0


def test_missing_required_column_stops(spark, warehouse):
    from adsight.sources.tables import MissingColumnsError

    broken = dict(warehouse, reviews=warehouse["reviews"].drop("level"))
    with pytest.raises(MissingColumnsError, match="reviews: level"):
        jobs.ad_detail(spark, broken, as_of=AS_OF)


DAY, NEXT, LATE = dt.date(2024, 1, 20), dt.date(2024, 1, 21), dt.date(2024, 2, 5)


@pytest.mark.parametrize("job, expected", [
    # a1 has six report rows, a2 and a5 one each, and a6 two; only a2 lacks an update day, only a5 an owner.
    ("errors_by_campaign", {(None, None, "Policy", 8), (None, None, "", 2)}),
    ("first_error_day", {("1", "Policy", DAY, DAY, 6), ("2", "Policy", NEXT, NEXT, 1), ("3", "", LATE, LATE, 2)}),
    ("top_error_labels_by_owner", {("7", 1, "Policy", 7), ("7", 2, "", 2)}),
    ("rolling_errors_by_owner", {("7", DAY, 6, 6), ("7", LATE, 2, 2)}),
])
def test_further_counts(spark, warehouse, job, expected):
    rows = getattr(jobs, job)(spark, warehouse, as_of=AS_OF).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_owners_per_account(spark, warehouse):
    assert {tuple(r) for r in jobs.account_owner_counts(spark, warehouse).collect()} == {("act_1", 1, 1), ("act_2", 0, 1), ("3", 1, 1)}


def test_creatives_shared_by_ads(spark):
    ads = [_ad("x", "act_1", None, None, feedback) | {"adcreative_id": "c1"} for feedback in (POLICY, None, POLICY)]
    ads += [_ad("y", "act_2", None, None, None) | {"adcreative_id": "c1"}, _ad("y", "act_2", None, None, EMPTY_LABEL) | {"adcreative_id": "c2"}, ADS[0]]
    assert {tuple(r) for r in jobs.creative_error_reuse(spark, {"ads": _frame(spark, "ads", ads)}).collect()} == {("c1", 2, 1), ("c2", 1, 1)}


def test_wide_rows_are_not_shuffled_once_multiplied(spark, warehouse):
    """An ad with two pictures and three reviews has six wide rows, made after the last shuffle of the ads."""
    ad = _ad("a1", "act_1", dt.date(2024, 1, 10), None, POLICY) | {"campaign_id": "c1", "adcreative_id": "d1"}
    tables = warehouse | {
        "ads": _frame(spark, "ads", [ad]),
        "campaigns": _frame(spark, "campaigns", [{"campaign_id": "c1", "objective": "SALES"}]),
        "creative_details": _frame(spark, "creative_details", [{"adcreative_id": "d1"}]),
    }
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = jobs.ad_wide(spark, tables, as_of=AS_OF)
        after_shuffles = wide._jdf.queryExecution().executedPlan().toString().partition("Exchange")[0]
        rows = wide.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in after_shuffles.splitlines() if "SortMergeJoin" in line]
    assert len(joins) == 2 and "fa_ad_id" in joins[0] and "far_object_id" in joins[1]
    assert sorted(r["fc_picture"] for r in rows) == ["p1"] * 3 + ["p2"] * 3
    assert {(r["facd_adcreative_id"], r["fcd_objective"], r["buid"]) for r in rows} == {("d1", "SALES", "7")}
