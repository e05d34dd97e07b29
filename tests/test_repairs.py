"""Worklist, episodes and comparisons of extracts on small made-up tables whose results were worked out by hand."""

import datetime as dt
import random
from itertools import groupby

import pytest

from adsight import jobs
from adsight.plans.repairs import error_episodes
from adsight.schemas import SPECS

from conftest import data

DAY = dt.date(2024, 1, 31)


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def frame(spark, name, rows):
    columns = SPECS[name].columns
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SPECS[name].schema)


def ad(ad_id, hour, label, account="act_1", created=dt.date(2024, 1, 10), status="ACTIVE"):
    feedback = None if label is None else f'{{"global":"{label}=Made-up message."}}'
    return {"ad_id": ad_id, "ad_account_id": account, "created_date": created, "updated_at": hour if hour is None else at(hour), "ad_review_feedback": feedback, "status": status}


@pytest.fixture(scope="module")
def owners(spark):
    return {
        "accounts": frame(spark, "accounts", [{"ad_account_id": "act_1", "app_business_manager_id": m} for m in (1, 1, 2)] + [{"ad_account_id": "act_2"}]),
        "managers": frame(spark, "managers", [{"id": 1, "app_business_id": 10}, {"id": 2, "app_business_id": 20}]),
        "profiles": frame(spark, "profiles", [{"id": i, "business_user_ids": f'[{{"role":"owner","business_user_id":{i}}}]'} for i in (10, 20)]),
    }


def test_worklist(spark, owners):
    ads = [
        ad("old", 1, "A"), ad("old", 2, None),  # its newest version is clean
        ad("late", 3, "A"), ad("late", 9, "A", created=dt.date(2023, 1, 1)),  # outdated by a version outside the look-back
        ad("tied", 5, "A"), ad("tied", 5, "B"), ad("tied", 5, None), ad("tied", 5, "A"), ad("tied", None, "C"),
        ad("undated", None, "D", account="act_2"), ad("elsewhere", 1, "A", account="act_9"), ad("empty", 1, "12", account="act_2"),
    ]
    rows = jobs.error_worklist(spark, owners | {"ads": frame(spark, "ads", ads)}, as_of=DAY).collect()
    assert sorted((r["fad_ad_id"], r["Error"], r["buid"] or "", r["fad_ad_account_id"], str(r["fad_updated_at"])) for r in rows) == [
        ("empty", "", "", "2", "2024-01-01"), ("tied", "A", "10", "1", "2024-01-01"), ("tied", "A", "20", "1", "2024-01-01"),
        ("tied", "B", "10", "1", "2024-01-01"), ("tied", "B", "20", "1", "2024-01-01"), ("undated", "D", "", "2", "None"),
    ]


def test_episodes(spark):
    ads = [
        ad("a", 1, "A"), ad("a", 2, "A"), ad("a", 2, "B"), ad("a", 2, "A"), ad("a", 3, None), ad("a", 4, "A"), ad("a", None, "C"),
        ad("b", 3, "A"), ad("b", 4, "A"), ad("c", 5, "7"), ad("c", 6, "a"),
    ]
    random.Random(1).shuffle(ads)
    expected = {
        ("a", "A", at(1), at(3)), ("a", "B", at(2), at(3)), ("a", "A", at(4), None), ("b", "A", at(3), None), ("c", "", at(5), at(6)), ("c", "a", at(6), None),
    }
    for slice_size in (1, 2, 100):
        rows = error_episodes(frame(spark, "ads", ads).repartition(3), slice_size).collect()
        assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_episodes_of_a_hot_ad(spark):
    """One ad holds nearly all moments, in runs far longer than a slice; it must come out as if it were searched at once."""
    pick = random.Random(4)
    lengths = [pick.choice([1, 2, 3, 40, 700]) for _ in range(40)]
    labels = [label for length in lengths for label in [pick.choice(["A", "B", None])] * length]
    rows = [ad("hot", i, label) for i, label in enumerate(labels)] + [ad("cold", 3, "A")]
    expected, start = {("cold", "A", at(3), None)}, 0
    for label, run in groupby(labels):
        end = start + len(list(run))
        if label:
            expected.add(("hot", label, at(start), at(end) if end < len(labels) else None))
        start = end
    assert {tuple(r) for r in error_episodes(frame(spark, "ads", rows).repartition(5), 64).collect()} == expected


@pytest.fixture(scope="module")
def extracts(spark):
    late, soon = dt.date(2024, 1, 10), dt.date(2023, 6, 1)
    later = [ad("kept", 9, "A"), ad("renamed", 9, "New"), ad("fixed", 8, "A"), ad("fixed", 9, None), ad("aged", 9, "A", created=soon), ad("moved", 9, "A", account="act_9"), ad("first", 9, "A"), ad("first", 9, "A")]
    earlier = [ad(i, 1, "A", created=late if i != "aged" else soon) for i in ("kept", "fixed", "aged", "moved", "lost")] + [ad("renamed", 1, "Old"), ad("kept", None, "Z")]
    return {
        "ads": frame(spark, "ads", later), "accounts": frame(spark, "accounts", [{"ad_account_id": "act_1"}] * 2),
        "ads_earlier": frame(spark, "ads", earlier), "accounts_earlier": frame(spark, "accounts", [{"ad_account_id": "act_1"}]),
    }


def test_error_changes(spark, extracts):
    rows = jobs.error_changes(spark, extracts, as_of=DAY, earlier_as_of="2023-08-01").collect()
    assert sorted(map(tuple, rows)) == [
        ("aged", "A", "gone"), ("first", "A", "new"), ("fixed", "A", "cleared"), ("lost", "A", "gone"), ("moved", "A", "gone"),
        ("renamed", "New", "new"), ("renamed", "Old", "cleared"),
    ]


def test_label_drift_and_its_mirror(spark, extracts):
    rows = {tuple(r) for r in jobs.label_catalogue_drift(spark, extracts, as_of=DAY, earlier_as_of="2023-08-01").collect()}
    assert rows == {("New", "appeared", 1), ("Old", "vanished", 1), ("Z", "vanished", 1)}
    swapped = {a: extracts[b] for a, b in [("ads", "ads_earlier"), ("accounts", "accounts_earlier"), ("ads_earlier", "ads"), ("accounts_earlier", "accounts")]}
    mirror = {tuple(r) for r in jobs.label_catalogue_drift(spark, swapped, as_of="2023-08-01", earlier_as_of=DAY).collect()}
    assert mirror == {(label, {"appeared": "vanished", "vanished": "appeared"}[change], ads) for label, change, ads in rows}


def test_sample_does_not_depend_on_file_splits(spark):
    found = []
    for size in ("128m", "64k", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append(sorted(map(tuple, jobs.sampled_error_counts(spark, data("sf0.01"), fraction=0.3).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] and found[0] == found[1] == found[2]
    true = {r["Error"]: r["ErrorCount"] for r in jobs.errors_by_label(spark, data("sf0.01")).collect()}
    assert abs(sum(n for _, n in found[0]) / sum(true.values()) - 1) < 0.1


def test_default_snapshot_survives_a_broken_input(spark, tmp_path):
    """The default date needs ``ads`` alone, so a fresh snapshot is served although another table lost a column."""
    source, root = str(tmp_path / "source"), str(tmp_path / "snapshot")
    for name in ("ads", "app_ads", "creative_details", "app_creatives", "reviews", "campaigns", "accounts", "managers", "profiles"):
        spark.read.parquet(f"{data('sf0.001')}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    rows = jobs.detail_snapshot(spark, source, root=root).count()
    spark.read.parquet(f"{data('sf0.001')}/reviews.parquet").drop("level").write.mode("overwrite").parquet(f"{source}/reviews.parquet")
    assert rows > 0 and jobs.detail_snapshot(spark, source, root=root).count() == rows
