"""Shared lines, the Merkle manifest and conversation repair on small made-up tables with odd rows, against plain computations."""

import itertools
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adsight.llm import conversations, merkle, shared_lines


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_shared_lines(spark):
    """Made-up texts: common lines in other cases and with other blanks, repeated ones, accents, null, empty, shared and missing ids."""
    pick = random.Random(5)
    lines = [f"Élan  Nr. {i} of the made-up lines" for i in range(12)] + ["short", "", "   ", "ÉLAN  nr. 3 OF the made-up lines"]
    changed = lambda x: pick.choice(["", " ", "\t"]) + pick.choice([x, x.upper() if x.isascii() else x.replace("made", "MADE")]) + pick.choice(["", "\r"])
    rows = [(i, "\n".join(changed(pick.choice(lines)) for _ in range(pick.randrange(1, 9))), "x", i) for i in range(30)]
    rows += [(30, None, None, 1), (31, "", None, 2), (32, "\n".join([lines[1]] * 4000), None, 3), (7, lines[2], "y", 4), (None, f"{lines[1]}\n{lines[4]}", None, 5), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, other int").repartition(4)
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(-1 if i is None else i)
    expected = []
    for i, text, _, other in rows:
        parts = (text or "").split("\n")
        left = [x for x in parts if len(line_key(x)) < 20 or len(holders[line_key(x)]) < 3 or max(holders[line_key(x)]) == (-1 if i is None else i)]
        expected.append((i, other, text, len(parts), len(parts) - len(left), "\n".join(left)))
    found = shared_lines.drop_shared_lines(docs)
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found.select("doc_id", "other", "text", "n_lines", "n_dropped", "kept_text").collect())
    assert sum(r[4] for r in expected) > 20
    assert shared_lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_runs_hold_every_line_once(spark):
    index = shared_lines.LineRuns(width=2)
    for batch in range(5):
        rows = [(bytes([line]), batch * 10 + doc) for doc in range(3) for line in range(batch, batch + 4)]
        index.add(spark.createDataFrame(rows, "line binary, document long"))
    runs = [run for level in index.levels for run in level]
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert sorted(bytes(r["line"])[0] for run in runs for r in run.collect()) == list(range(8))
    found = {bytes(r["line"])[0]: (r["documents"], r["last"]) for r in index.shared(6).collect()}
    assert found == {line: (3 * (min(line, 4) - max(line - 3, 0) + 1), min(line, 4) * 10 + 2) for line in range(1, 7)}


def proved(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a plain tree over the leaves, and each leaf's siblings."""
    nodes, members = leaves, [[i] for i in range(len(leaves))]
    proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        for i, own in enumerate(members):
            beside = i ^ 1
            for leaf in own:
                proofs[leaf] += [nodes[beside]] if beside < len(nodes) else []
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 16, "": 17, "de": 1, "é": 2, "z": 293}])
def test_manifest(spark, sizes):
    """Trees of odd sizes, a null and an empty group, and columns named like the new ones."""
    rows = [(i, group, f"made-up {i}", "mine") for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place string").withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    encoded = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = defaultdict(list)
    for i, lang, text, _ in sorted(rows):
        groups[lang].append((i, digest("".join(map(encoded, (i, lang, text))))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: proved([leaf for _, leaf in groups[g]]) for g in order}
    root, above = proved([trees[g][0] for g in order])
    expected = {i: (leaf, trees[g][0], root, digest("".join(own + up))) for g, up in zip(order, above) for (i, leaf), own in zip(groups[g], trees[g][1])}
    found = merkle.manifest(docs).withColumns({"digest": merkle.proof_digest(F.col("proof")), "folded": merkle.folded_root(F.col("leaf"), F.col("proof")), "wrong": merkle.folded_root(F.sha2("leaf", 256), F.col("proof"))}).collect()
    assert len(found) == len(rows) and {r["place"] for r in found} == {"mine"}
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["digest"]) for r in found} == expected
    assert all(r["folded"] == root != r["wrong"] for r in found)
    assert merkle.manifest(docs.limit(0)).count() == 0


def every_plan(turns: bytes):
    """All edits of a few turns that give a well-formed conversation, with at most two turns inserted at a place."""
    inserts = ["", "I", "II"]
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(edit != "D" and turn & conversations.MUST_GO for edit, turn in zip(edits, turns)):
            continue
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            audit = added[0] + "".join(map("".join, zip(edits, added[1:])))
            cost = sum({"D": 3, "I": 2, "K": 0, "R": 2}[x] for x in audit)
            cost += sum(edit != "D" and bool(turn & conversations.CUT_OFF) for edit, turn in zip(edits, turns))
            own = iter(turns)
            # A dot stands for a turn whose role may be chosen.
            roles = "".join("." if x == "I" else (next(own), ".")[1] if x == "R" else " sua"[next(own) & 3] if x == "K" else (next(own), "")[1] for x in audit)
            system = roles[:1] == "s"
            pairs = roles[system:]
            if len(pairs) % 2 == 0 and (pairs or not system) and all(r in (".", "ua"[i % 2]) for i, r in enumerate(pairs)):
                yield cost, audit


def test_cheapest_edits():
    kinds = [0, 1, 2, 3, 2 | conversations.MUST_GO, 2 | conversations.CUT_OFF, 3 | conversations.CUT_OFF, 1 | conversations.CUT_OFF]
    pick = random.Random(2)
    cases = [bytes(x) for n in range(3) for x in itertools.product(kinds, repeat=n)] + [bytes(pick.choices(kinds, k=pick.choice([3, 4]))) for _ in range(60)]
    for turns in cases:
        assert conversations.cheapest_edits(turns) == min(every_plan(turns)), turns
    cost, audit = conversations.cheapest_edits(bytes([2, 3] * 20000))
    assert (cost, audit) == (0, "K" * 40000)


def test_conversation_repair(spark):
    """Made-up turns: well-formed, a missing number, a repeated turn, a cut-off and a blank one, nulls, and only a system turn."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut"), (2, 4, "user", " \n"),
        (3, None, None, None), (3, 5, "assistant", "Alone?"),
        (4, 7, "system", "Nobody came."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, conversation string").repartition(3)
    plans = conversations.plan_repairs(turns).cache()
    assert {tuple(r) for r in plans.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 1, 1, 1, 1, 7, "KDKD"), (3, 0, 1, 0, 0, 1, 5, "DIK"), (4, 0, 0, 0, 0, 0, 3, "D"),
    }
    repaired = {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"], 2: ["user:One.", "assistant:cut"], 3: ["user:", "assistant:Alone?"]}
    found = defaultdict(list)
    for r in sorted(conversations.repaired_turns(turns, plans).collect()):
        assert r["turn"] == len(found[r["conv_id"]])
        found[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert found == repaired
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversations.repaired_digests(turns, plans).collect()}
    assert digests == {i: digest("\n".join(repaired.get(i, []))) for i in range(1, 5)}
    assert conversations.plan_repairs(turns.limit(0)).count() == 0
