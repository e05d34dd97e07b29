"""Every report against its reference SQL run by DuckDB over the same tables."""

import collections

import duckdb
import pytest

from adsight import jobs
from adsight.plans import reference_sql as sql
from adsight.schemas import SPECS

from conftest import data

CASES = {
    "load_inputs": sql.LOAD_INPUTS,
    "ad_detail": sql.AD_DETAIL,
    "ad_wide": sql.AD_WIDE,
    "ad_feedback": sql.AD_FEEDBACK,
    "review_report": sql.REVIEW_REPORT,
    "error_rows": sql.ERROR_ROWS,
    "lookup_ad": sql.LOOKUP_AD_EMPTY,
    "lookup_account": sql.LOOKUP_ACCOUNT_EMPTY,
    "errors_by_owner_account_label": sql.ERRORS_BY_OWNER_ACCOUNT_LABEL,
    "errors_by_day": sql.ERRORS_BY_DAY,
    "errors_by_owner_account": sql.ERRORS_BY_OWNER_ACCOUNT,
    "errors_by_owner": sql.ERRORS_BY_OWNER,
    "error_counts_all_grains": sql.ERROR_COUNTS_ALL_GRAINS,
    "account_error_links": sql.ACCOUNT_ERROR_LINKS,
    "distinct_error_ads_by_owner": sql.DISTINCT_ERROR_ADS_BY_OWNER,
    "top_error_labels_by_owner": sql.TOP_ERROR_LABELS_BY_OWNER,
    "rolling_errors_by_owner": sql.ROLLING_ERRORS_BY_OWNER,
    "weekly_errors_by_owner": sql.WEEKLY_ERRORS_BY_OWNER,
    "errors_by_label": sql.ERRORS_BY_LABEL,
    "errors_by_objective": sql.ERRORS_BY_OBJECTIVE,
    "errors_by_campaign": sql.ERRORS_BY_CAMPAIGN,
    "campaign_objective_conflicts": sql.CAMPAIGN_OBJECTIVE_CONFLICTS,
    "errors_by_effective_status": sql.ERRORS_BY_EFFECTIVE_STATUS,
    "first_error_day": sql.FIRST_ERROR_DAY,
    "label_messages": sql.LABEL_MESSAGES,
    "error_rate_by_account": sql.ERROR_RATE_BY_ACCOUNT,
    "recent_ads": sql.RECENT_ADS,
    "managed_account_ids": sql.MANAGED_ACCOUNT_IDS,
    "managed_ads": sql.MANAGED_ADS,
    "unmanaged_ads": sql.UNMANAGED_ADS,
    "business_owners": sql.BUSINESS_OWNERS,
    "account_ownership": sql.ACCOUNT_OWNERSHIP,
    "account_owner_counts": sql.ACCOUNT_OWNER_COUNTS,
    "ads_with_creatives": sql.ADS_WITH_CREATIVES,
    "ads_with_reviews": sql.ADS_WITH_REVIEWS,
    "ads_with_campaigns": sql.ADS_WITH_CAMPAIGNS,
    "ads_with_owners": sql.ADS_WITH_OWNERS,
    "normalized_accounts": sql.NORMALIZED_ACCOUNTS,
    "account_links": sql.ACCOUNT_LINKS,
    "ads_without_pictures": sql.ADS_WITHOUT_PICTURES,
    "detail_fanout_by_ad": sql.DETAIL_FANOUT_BY_AD,
    "owner_portfolio": sql.OWNER_PORTFOLIO,
    "reviewed_ads_without_label": sql.REVIEWED_ADS_WITHOUT_LABEL,
    "review_error_codes": sql.REVIEW_ERROR_CODES,
    "orphan_references": sql.ORPHAN_REFERENCES,
    "duplicate_rows": sql.DUPLICATE_ROWS,
    "feedback_labels": sql.FEEDBACK_LABELS,
    "unlabelled_feedback": sql.UNLABELLED_FEEDBACK,
    "feedback_outcomes_by_account": sql.FEEDBACK_OUTCOMES_BY_ACCOUNT,
    "creative_error_reuse": sql.CREATIVE_ERROR_REUSE,
    "owner_parse_outcomes": sql.OWNER_PARSE_OUTCOMES,
    "status_transitions": sql.STATUS_TRANSITIONS,
    "error_worklist": sql.ERROR_WORKLIST,
    "error_episodes": sql.ERROR_EPISODES,
    "error_changes": sql.ERROR_CHANGES,
    "label_catalogue_drift": sql.LABEL_CATALOGUE_DRIFT,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data(request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for name in SPECS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables_dir, duck, name):
    got = _bag(getattr(jobs, name)(spark, tables_dir).collect())
    want = _bag(duck.execute(CASES[name]).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_ordered_counts_sort_by_code_points(spark, tables_dir):
    rows = [tuple(r) for r in jobs.errors_by_owner_account_label(spark, tables_dir).collect()]
    keys = [(r[0], r[1], r[2]) for r in rows]
    assert keys == sorted(keys)
