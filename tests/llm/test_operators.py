"""The corpus operators on small made-up tables with odd rows, against plain computations."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from adsight.llm import language, line_rules, passages, quality_model, shards, simhash, syncmers
from adsight.llm.texts import smallest_hashes

WORDS = {"en": "the house stands near that river with three old trees".split(), "de": "das schöne haus steht über dem fluß und größer".split()}
SCHEMA = "doc_id long, text string, lang string, score string"


def sentence(pick: random.Random, lang: str, words: int) -> str:
    return " ".join(pick.choice(WORDS[lang]) + str(pick.randrange(99)) * (pick.random() < 0.2) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain, copied, nearly copied, sharing a passage, repetitive, blank, null and very long."""
    pick = random.Random(3)
    plain = [(i, sentence(pick, lang, 80), lang, "x") for i, lang in enumerate(["en", "de"] * 20)]
    passage = sentence(pick, "en", 120)
    odd = [plain[0][1], plain[0][1].replace("the", "one", 1), f"Start {passage} end", f"Other {passage} tail", "say it again " * 200, "", " \n ", None, sentence(pick, "de", 9000), "A"]
    return plain + [(100 + i, text, None, None) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language(docs, empty, rows):
    model = language.fit(docs)
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang, _ in rows if lang)
    assert {found[i]["lang_pred"] for i in (105, 106, 107)} == {"und"}
    assert language.identify(empty, language.fit(empty)).count() == 0


def test_language_of_held_out_rows(spark, docs):
    pick = random.Random(11)
    new = [(i, sentence(pick, lang, 30), lang) for i, lang in enumerate(["en", "de"] * 30)]
    model = language.fit(docs.where("lang IS NOT NULL"), per_language=15)
    found = language.identify(spark.createDataFrame(new, "doc_id long, text string, truth string"), model).collect()
    assert len(found) == 60 and all(r["lang_pred"] == r["truth"] for r in found)


def test_samples_take_the_smallest_hashes(spark):
    table = spark.range(5000).selectExpr("id", "id % 3 AS kind").repartition(7)
    hashed = sorted((r["h"], r["id"], r["kind"]) for r in table.selectExpr("xxhash64(id) AS h", "id", "kind").collect())
    assert {r["id"] for r in smallest_hashes(table, "id", 100).collect()} == {i for _, i, _ in hashed[:100]}
    expected = {i for kind in range(3) for _, i, _ in [r for r in hashed if r[2] == kind][:40]}
    assert {r["id"] for r in smallest_hashes(table, "id", 40, "kind").collect()} == expected


def test_quality_of_held_out_texts(spark):
    """Made-up prose against made-up junk; half of the texts are labelled, and the others must be told apart."""
    pick = random.Random(12)
    junk = lambda: " ".join(pick.choice(["BUY", "$$$", "now!!!", "###", "click", "|"]) for _ in range(60))
    rows = [(i, sentence(pick, "en", 60) if i % 2 else junk(), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    found = quality_model.score(docs.where("doc_id >= 200"), model).collect()
    assert len(found) == 200 and all(r["predicted"] == r["quality"] for r in found)


def test_line_rules(docs, empty, rows):
    found = {r["doc_id"]: r for r in line_rules.clean(docs).collect()}
    for key, text, _, _ in rows:
        words = (text or "").encode().split()
        runs = list(zip(words, words[1:], words[2:]))
        again = {i + j for i, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(3)} if len(runs) < 1000 else None
        assert found[key]["n_words"] == len(words)
        if again is not None:
            assert found[key]["n_repeat_words"] == len(again)
            assert found[key]["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
    assert found[0]["kept"] and not found[104]["kept"] and not found[107]["kept"]
    assert line_rules.clean(empty).count() == 0


def test_base_counts(docs, spark):
    """Made-up lines with symbols, blanks of all kinds and repeats; a no-break space is part of a word."""
    texts = ["# a\n\tb \x0b c\n# a\n\n \n\n# a \n$%&|<>**", "é漢\xa0😀 x\r\nx\nx", None, "", "a\na\na"]
    for r in line_rules.clean(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[r["doc_id"]] or ""
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert r["word_chars"] == sum(len(w.decode()) for w in text.encode().split())
        assert r["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))


def test_line_rules_drop_bad_lines(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = " | ".join(f"Item{i}" for i in range(40))
    table = spark.createDataFrame([(1, f"{good}\nAll rights reserved.\nTous droits réservés"), (2, f"{good}\n{menu}\n{menu}2")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_rules.clean(table).where("kept OR NOT kept").collect()}
    assert found[1]["kept"] and found[1]["cleaned_text"] == good
    assert not found[2]["kept"] and found[2]["cleaned_text"] == good


def test_shards_hold_their_limit(docs, empty, rows):
    found = shards.shard(docs, 4000).collect()
    held, count = Counter(), Counter()
    for r in found:
        held[r["shard_id"]] += r["n_bytes"]
        count[r["shard_id"]] += 1
    assert len(found) == len(rows)
    assert all(size <= 4000 or count[name] == 1 for name, size in held.items())
    same = shards.shard(docs.where("doc_id = 0").crossJoin(docs.sparkSession.range(30)).drop("id"), 2000).collect()
    assert len(same) == 30 and len({r["shard_id"] for r in same}) > 1
    assert shards.shard(empty, 10).count() == 0


def test_only_oversized_buckets_split(docs):
    found = shards.shard(docs, 3000).collect()
    assert len({r["depth"] for r in found}) > 1
    for r in found:
        if r["depth"]:
            # What shares all bits but the last, whatever bucket it lies in now.
            parent = [o["n_bytes"] for o in found if o["depth"] >= r["depth"] and o["prefix"] >> (o["depth"] - r["depth"] + 1) == r["prefix"] >> 1]
            assert sum(parent) > 3000


def test_near_duplicates(docs, empty, rows):
    def plain(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))

    prints = {key: plain(text) for key, text, _, _ in rows}
    group = {key: key for key in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {key: (prints[key], group[key]) for key in prints}
    assert simhash.keep_one(docs).count() == len(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_masks_cover_every_pair_in_reach():
    masks = [int(m) for m in simhash.covering_masks(4)]
    pick = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(mask & bits == 0 for mask in masks)


def test_quality_model_separates_held_out_rows(docs, empty):
    pick = np.random.default_rng(0)
    rows = pick.normal(size=(2000, 5))
    labels = (rows[:, 1] * rows[:, 3] > 0).astype(float)
    model = quality_model.train(rows[:1500], labels[:1500])
    assert ((model.predict(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.9
    none = quality_model.fit(docs, docs.selectExpr("doc_id", "1 AS quality").where("false"))
    assert quality_model.score(docs, none).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality_model.score(empty, none).count() == 0


def test_fingerprints_follow_the_next_document(docs, empty, rows):
    ordered = sorted(((key, text or "") for key, text, _, _ in rows), reverse=True)
    found = {r["doc_id"]: r for r in syncmers.compare_with_next(docs).collect()}
    for (key, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert found[key]["edited_sha256"] == sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
    assert found[0]["fingerprint"] == found[100]["fingerprint"]
    assert found[108]["near_edited"] > 0.3
    assert syncmers.compare_with_next(empty).count() == 0


def test_repeated_passages(docs, empty, rows):
    data = {key: (text or "").encode() for key, text, _, _ in rows}
    seen = Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    found = {r["doc_id"]: r for r in passages.removal_report(docs).collect()}
    for key, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (found[key]["n_removed"], found[key]["kept_sha256"]) == (gone.sum(), sha256(kept).hexdigest())
    assert passages.remove_repeated(docs).columns == docs.columns
    assert passages.removal_report(empty).count() == 0


def test_repeated_passages_around_a_common_run(spark):
    """Made-up texts with a common run between changing neighbours, some of them alike: many stretches share an owner."""
    pick = random.Random(8)
    common = "".join(pick.choices("abcdefgh", k=150))
    sides = ["".join(pick.choices("abcdefgh", k=200)) for _ in range(6)]
    rows = [(i, pick.choice(sides) + str(i % 3) + common + pick.choice(sides) + str(i)) for i in range(30)] + [(40, "ab" * 700), (41, "xy" * 300 + common * 5)]
    seen = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    expected = {key: "".join(c for i, c in enumerate(t) if all(seen[t[j : j + 400]] < 2 for j in range(max(0, i - 399), min(i, len(t) - 400) + 1))) for key, t in rows}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(set(expected.values()) - {""}) > 10
    for largest in (1, 5, 1000):
        found = passages.repeated_spans(table, largest_group=largest).collect()
        assert {r["doc_id"]: passages._kept(r["text"].encode(), r["spans"]).decode() for r in found} == expected


def test_pipeline_removes_short_passages_of_many_words(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    almost = " ".join(f"v{i}" for i in range(50))
    unbroken = "".join(chr(0x4E00 + i) for i in range(140))
    texts = [f"One {passage} end", f"Two\n{passage.replace(' ', '  ', 1)} tail", f"a {almost} b", f"c {almost} d", f"a{unbroken}b", f"c{unbroken}d"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_passages(spark, table, "").collect()}
    assert found == dict(enumerate(["One  end", "Two\n tail", *texts[2:4], "ab", "cd"]))


def test_pipeline_keeps_texts_where_no_language_is_labelled(spark):
    texts = ["A plain text.", "漢字", "12 + 3", "", None]
    table = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = corpus_pipeline.known_language(spark, table, "")
    assert found.columns == table.columns
    assert sorted(tuple(r) for r in found.collect()) == [(0, texts[0], None), (1, texts[1], None)]


def test_one_near_duplicate_stays_whatever_keys_rows_share(spark):
    pick = random.Random(5)
    a, b, c = (" ".join(f"{name}{pick.randrange(10**6)}" for _ in range(80)) for name in "abc")
    table = spark.createDataFrame([(7, a), (7, b), (3, a), (3, a), (None, c), (None, c), (None, a)], "doc_id long, text string")
    assert sorted((r["text"], r["doc_id"]) for r in simhash.keep_one(table).collect()) == [(a, 3), (b, 7), (c, None)]


def test_repeated_passages_are_cut_from_their_own_rows_only(spark):
    pick = random.Random(6)
    shared, alone, twice = ("".join(pick.choices("abcdefgh", k=900)) for _ in range(3))
    table = spark.createDataFrame([(1, f"1{shared}2"), (1, alone), (2, f"3{shared}4"), (None, twice), (None, twice)], "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["text"]) for r in passages.remove_repeated(table).collect()))
    assert found == [(0, ""), (0, ""), (1, "12"), (1, alone), (2, "34")]


def test_fingerprints_tell_very_long_texts_apart():
    pick = np.random.default_rng(0)
    one, other = (syncmers.sketch(pick.integers(97, 123, 10_000_000, np.uint8).tobytes().decode()) for _ in range(2))
    assert syncmers.likeness(one, other) < 0.02


def run_hash(text: str) -> int:
    """The hash of one run, computed by itself."""
    return int(syncmers._run_hashes(np.array([ord(c) for c in text], np.uint64), len(text))[0])


def test_anchors_are_runs_whose_smallest_inner_run_lies_at_an_edge(spark):
    pick = random.Random(12)
    texts = ["".join(pick.choices(letters, k=size)) for letters in ("ab", "abcdefgh ", "äß漢😀") for size in (1, 15, 16, 17, 300)] + ["a" * 40, "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(a["at"], a["hash"]) for a in r["anchors"]] for r in syncmers.anchor_table(table).collect()}
    by_run: dict[str, set[int]] = {}
    for i, text in enumerate(texts):
        expected = [0] if text and len(text) < syncmers.K else []
        for at in range(len(text or "") - syncmers.K + 1):
            run = text[at : at + syncmers.K]
            inner = [run_hash(run[j : j + syncmers.S]) for j in range(syncmers.K - syncmers.S + 1)]
            if min(inner) in (inner[0], inner[-1]):
                expected.append(at)
        assert [at for at, _ in found[i]] == expected
        for at, hashed in found[i]:
            by_run.setdefault(text[at : at + syncmers.K], set()).add(hashed)
    assert all(len(hashes) == 1 for hashes in by_run.values())
    assert len(set.union(*by_run.values())) == len(by_run)


def test_fingerprints_are_matched_in_the_order_of_the_texts():
    pick = random.Random(13)
    a, b, c = ("".join(pick.choices("abcdefgh ", k=3000)) for _ in range(3))

    def near(one: str, other: str) -> float:
        found = syncmers.likeness(syncmers.sketch(one), syncmers.sketch(other))
        assert found == syncmers.likeness(syncmers.sketch(other), syncmers.sketch(one))
        return found

    assert near(a + b, a + b) == near("", "") == 1 and near(a, "") == near(a, b) == 0
    assert near(a + b, a + "new" + b) > 0.95
    assert 0.4 < near(a + b, b + a) < 0.65  # the same passages, of which one moved
    assert 0.2 < near(a + b, a + c) < 0.47  # a third of all passages is shared
    assert near(a + b, a + b[::-1]) < 0.47
