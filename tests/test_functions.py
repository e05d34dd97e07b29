import pytest
from pyspark.sql import functions as F

from adsight.functions.accounts import account_link, normalize_account_id
from adsight.functions.feedback import WHITESPACE, parse_feedback
from adsight.functions.owners import owner_outcome
from adsight.operators.enrich import business_owners
from adsight.schemas import PROFILES

from conftest import data
from brute_force import feedback, normalize, owner

# Feedback texts made up for the test, covering every branch of the rules.
FEEDBACK_CASES = [
    None, "", "not json", "{}", '{"other":"A=b"}', '{"global":"no separator"}',
    '{"global":"{Policy=Not allowed.}"}', '{"global":"{A=x, B=y}"}', '{"global":" 4.1 Claims (v2) [x] = see 4.1 "}',
    '{"global":"123=m"}', '{"global":"="}', '{"global":"\\t\\u00a0A\\n=\\u2003b\\u001f"}', '{"global":"A=l1\\nl2"}',
    '{"global":"A٣=b"}', '{"Global":"A=b"}', '{"global":{"A":"x=y"}}', '{"global":["A=b"]}', "{'global':'A=b'}",
    '{"global":"A=l1\nl2"}', '{"global":null}', '{"global":5}', "null", '[{"global":"A=b"}]',
    '{"global":"A=1","global":"B=2"}', '{"global":"A=b"} x', '{"global":"A=b","n":NaN}', '{"global":"A=b"}] x',
    '{"global":"A=b"}} x', '{"global":"A=b"}, {"x":1}', ' {"global":"A=b"}\n', '{"global":"A=b"', '{"global": "Misle',
    '{"global":"a\\"b=c"}', '{"global":"  =  "}', '{"global":"x=y","global":{"a":1}}', '{"global":true}',
]

EXPECTED = {
    '{"global":"{Policy=Not allowed.}"}': ("Policy", "Not allowed.}"),
    '{"global":"{A=x, B=y}"}': ("A", "x, B=y}"),
    '{"global":" 4.1 Claims (v2) [x] = see 4.1 "}': (" Claims v x", "see 4.1"),
    '{"global":"123=m"}': ("", "m"),
    '{"global":"A=1","global":"B=2"}': ("B", "2"),
    '{"global":"A=b"} x': (None, None),
    '{"global":"A=b"}] x': (None, None),
}


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = parse_feedback(df, "t").orderBy("i").collect()
    return [(r["Error"], r["message"]) for r in rows]


def test_whitespace_is_the_unicode_strip_set():
    assert WHITESPACE == "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def test_feedback_cases_match_strict_parser(spark):
    got = _parse(spark, FEEDBACK_CASES)
    for text, pair in zip(FEEDBACK_CASES, got):
        assert pair == feedback(text), text
        if text in EXPECTED:
            assert pair == EXPECTED[text], text


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_feedback_of_every_stored_text(spark, sf):
    texts = [r[0] for r in spark.read.parquet(f"{data(sf)}/ads.parquet").select("ad_review_feedback").distinct().collect()]
    got = _parse(spark, texts)
    bad = [(t, g, feedback(t)) for t, g in zip(texts, got) if g != feedback(t)]
    assert not bad, bad[:3]


def test_feedback_parsed_once_per_row(spark):
    df = spark.createDataFrame([("1", '{"global":"A=b"}')], "id string, t string")
    plan = parse_feedback(df, "t")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2  # one wrapped parse, one closing check


# Business user lists made up for the test.
OWNER_CASES = [
    '[{"role":"owner","business_user_id":7}]', '[{"role":"owner"}]',
    '[{"role":"admin","business_user_id":1},{"role":"owner","business_user_id":2}]', "[]", None, "bad",
    '{"role":"owner","business_user_id":1}', '[{"role":"OWNER","business_user_id":3}]',
    '[{"role":"owner","business_user_id":"61"}]', '[{"role":"owner","business_user_id":5,"x":{"y":[1]}}]',
    '[{"role":"owner","business_user_id":5', '[{"role":"owner","business_user_id":5}] x', "null", "[null]", "[1]",
    '[{"role":"admin","role":"owner","business_user_id":8}, {"a":1,"a":2}]', '{"a":1,"a":2}', r'["{\"role\":\"owner\"}"]', ' [ ] ',
]


def test_owner_cases(spark):
    df = spark.createDataFrame([(i, i, "n", "b", t) for i, t in enumerate(OWNER_CASES)], "i int, id bigint, name string, brand_name string, business_user_ids string")
    owners = {r["id"]: r["buid"] for r in business_owners(df).collect()}
    for i, text in enumerate(OWNER_CASES):
        has, buid = owner(text)
        assert (i in owners) == has, text
        if has:
            assert owners[i] == buid, text


def test_owner_outcomes(spark):
    df = spark.createDataFrame([(t,) for t in OWNER_CASES], "business_user_ids string")
    outcomes = [r[0] for r in df.select(owner_outcome(F.col("business_user_ids"))).collect()]
    assert outcomes == [
        "owner_first", "owner_first", "other", "empty", "null", "invalid", "not_array", "other",
        "owner_first", "owner_first", "invalid", "invalid", "not_array", "other", "other",
        "owner_first", "not_array", "other", "empty",
    ]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_owners_of_every_stored_profile(spark, sf):
    profiles = spark.read.schema(PROFILES.schema).parquet(f"{data(sf)}/profiles.parquet")
    owners = {r["id"]: r["buid"] for r in business_owners(profiles).collect()}
    for r in profiles.collect():
        has, buid = owner(r["business_user_ids"])
        assert (r["id"] in owners) == has, r
        if has:
            assert owners[r["id"]] == buid, r


def test_normalize_account_id(spark):
    ids = ["act_123", "123", "act_1_2", "act_", "_9", "a__b", None, "ACT_x"]
    df = spark.createDataFrame([(i,) for i in ids], "a string")
    got = [r[0] for r in df.select(normalize_account_id(F.col("a"))).collect()]
    assert got == [normalize(i) for i in ids] == ["123", "123", "1", "", "9", "", None, "x"]


def test_account_link_shape(spark):
    df = spark.createDataFrame([("1", "901"), ("2", None)], "a string, m string")
    got = [r[0] for r in df.select(account_link(F.col("a"), F.col("m"), "https://console.test/ads", "&x=1%2C2")).collect()]
    assert got == ["https://console.test/ads?act=1&business_id=901&x=1%2C2", "https://console.test/ads?act=2&business_id=None&x=1%2C2"]
