"""The disapproval risk on made-up ads whose fate follows from their text, campaign and account."""

import datetime as dt
import random

import pytest

from adsight import jobs
from adsight.schemas import SPECS

AS_OF = dt.date(2024, 3, 31)


def frame(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in SPECS[name].columns) for r in rows], SPECS[name].schema)


@pytest.fixture(scope="module")
def made_up(spark):
    pick = random.Random(6)
    tables = {name: [] for name in ("ads", "creative_details", "campaigns", "app_creatives")}
    tables["campaigns"] = [{"campaign_id": c, "objective": c, "updated_at": dt.datetime(2024, 1, 1)} for c in ("SALES", "REACH")] + [{"campaign_id": "REACH", "objective": None}]
    for i in range(1500):
        claim, campaign, account = pick.random() < 0.4, pick.choice(["SALES", "REACH", None]), f"act_{pick.randrange(12)}"
        risk = 0.05 + 0.5 * claim + 0.2 * (campaign == "SALES") + 0.2 * (account in ("act_1", "act_2"))
        bad = pick.random() < risk
        words = " ".join(pick.choices("shoes travel garden music learn today offer".split(), k=6)) + " miracle cure" * claim
        tables["creative_details"].append({"adcreative_id": str(i), "message": words, "object_type": "SHARE", "updated_at": dt.datetime(2024, 1, 1)})
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 91)
        ad = {"ad_id": str(i), "ad_account_id": account, "adcreative_id": str(i), "campaign_id": campaign, "created_date": day, "updated_at": dt.datetime(2024, 4, 1)}
        tables["ads"] += [ad | {"effective_status": "PENDING_REVIEW"}, ad | {"effective_status": "DISAPPROVED" if bad else None, "updated_at": dt.datetime(2024, 4, 2)}]
    return {name: frame(spark, name, rows) for name, rows in tables.items()}


def test_new_ads_are_ranked_by_risk(spark, made_up):
    rows = jobs.disapproval_classifier(spark, made_up, as_of=AS_OF).collect()
    assert {r["ad_id"] for r in rows} == {str(i) for i in range(1500) if i % 91 >= 60} and all(0 < r["risk"] < 1 for r in rows)
    bad, good = ([r["risk"] for r in rows if r["disapproved"] == fate] for fate in (True, False))
    assert sum(b > g for b in bad for g in good) / (len(bad) * len(good)) > 0.75


def test_without_anything_to_learn(spark, made_up):
    accepted = made_up | {"ads": made_up["ads"].where("coalesce(effective_status, '') <> 'DISAPPROVED'")}
    assert {r["risk"] for r in jobs.disapproval_classifier(spark, accepted, as_of=AS_OF).collect()} == {0.0}
    assert {r["risk"] for r in jobs.disapproval_classifier(spark, made_up, as_of=AS_OF, new_days=999).collect()} == {None}
    assert jobs.disapproval_classifier(spark, made_up | {"ads": made_up["ads"].limit(0)}, as_of=AS_OF).count() == 0
