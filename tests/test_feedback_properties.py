"""Generated feedback texts against Python's strict JSON parser.

Texts are assembled from JSON fragments (made up for the test) so that valid documents, near misses
and junk all occur: escapes, non-ASCII text, nested values, repeated keys, stray brackets and
trailing text.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adsight.functions.feedback import parse_feedback

from brute_force import feedback, owner

LABEL_PIECES = ["Policy", " 4.1 ", "Claims", "(v2)", "[x]", "{", "}", ".", "٣", " ", "\t", "é", "😀", " "]
MESSAGE_PIECES = ["Not allowed", "=", "\n", "\\n", " x ", "]", "[", "\"", "{A=b}", " ", ""]

label = st.lists(st.sampled_from(LABEL_PIECES), max_size=4).map("".join)
message = st.lists(st.sampled_from(MESSAGE_PIECES), max_size=4).map("".join)
text_value = st.builds(lambda a, sep, b: a + sep + b, label, st.sampled_from(["=", "", "=="]), message)
scalar = st.one_of(text_value.map(json.dumps), st.sampled_from(["null", "5", "true", "1.5", "NaN", '"x"']))
value = st.recursive(scalar, lambda inner: st.one_of(
    st.lists(inner, max_size=2).map(lambda xs: "[" + ",".join(xs) + "]"),
    st.lists(st.tuples(st.sampled_from(["global", "a", "Global"]), inner), max_size=2).map(
        lambda kv: "{" + ",".join(json.dumps(k) + ":" + v for k, v in kv) + "}")), max_leaves=4)
members = st.lists(st.tuples(st.sampled_from(["global", "other", "Global", "global "]), value), max_size=3)
document = members.map(lambda kv: "{" + ", ".join(json.dumps(k) + ": " + v for k, v in kv) + "}")
junk = st.sampled_from(["", " ", "\n", " x", "]", "] x", "}", ",{}", "'", "[", "null"])
text = st.one_of(
    st.builds(lambda lead, doc, tail: lead + doc + tail, st.sampled_from(["", " ", "\n"]), document, junk),
    st.builds(lambda doc, cut: doc[:cut], document, st.integers(0, 40)),
    value,
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=40))
def test_generated_feedback_matches_strict_parser(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [(r["Error"], r["message"]) for r in parse_feedback(df, "t").orderBy("i").collect()]
    assert got == [feedback(t) for t in texts]


USER_PIECES = [
    '{"role": "owner", "business_user_id": 7}', '{"role": "owner"}', '{"role": "OWNER", "business_user_id": 1}',
    '{"role": "admin", "business_user_id": 2}', '{"role": "owner", "business_user_id": "61"}',
    '{"role": "owner", "business_user_id": 5, "x": {"y": [1]}}', '{"role": 5}', "null", "3", '"owner"', "[]",
    '{"role": "admin", "role": "owner", "business_user_id": 8}', '{"role": "owner", "role": "admin"}',
    '{"role": "owner", "business_user_id": 1, "business_user_id": "62", "x": {"y": 1, "y": 2}}', r'"{\"role\": \"owner\"}"',
]
user_list = st.lists(st.sampled_from(USER_PIECES), max_size=3).map(lambda xs: "[" + ", ".join(xs) + "]")
user_text = st.one_of(
    st.builds(lambda doc, tail: doc + tail, user_list, junk),
    st.builds(lambda doc, cut: doc[:cut], user_list, st.integers(0, 30)),
    st.sampled_from(USER_PIECES),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(user_text, min_size=1, max_size=30))
def test_generated_user_lists_match_strict_parser(spark, texts):
    from adsight.operators.enrich import business_owners

    df = spark.createDataFrame([(i, "n", "b", t) for i, t in enumerate(texts)], "id bigint, name string, brand_name string, business_user_ids string")
    owners = {r["id"]: r["buid"] for r in business_owners(df).collect()}
    for i, t in enumerate(texts):
        has, buid = owner(t)
        assert (i in owners) == has, t
        if has:
            assert owners[i] == buid, t
