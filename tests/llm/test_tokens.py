"""The encoders, against the libraries whose results they must equal."""

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from adsight.llm.packing import WordTokens, best_fit, pack_texts
from adsight.llm.pieces import PieceEncoder, round_trip
from adsight.llm.token_counts import PrefixCounter, count_tokens, longest_prefix, prefix_table, within_budget

FOLDER = Path(os.environ.get("TOKENIZER_DIR", ""))
pytestmark = pytest.mark.skipif(not (FOLDER / "word_bpe_49k.json").exists(), reason="TOKENIZER_DIR has no vocabularies")

# Made-up fragments that are hard to tokenise side by side.
PARTS = ["a", "the", " ", "  ", "\n", "'", "'LL", "é", "é", "😀", "漢", "23", "!", "...", "<|endoftext|>", "<|", "\t", "\xa0", "\x1c", " ", "Don't", "\r\n", "▁", "\x00", "_", "İ", "ẞ", ","]


def texts(count: int) -> list[str]:
    pick = random.Random(7)
    return ["", "x" * 3000, *("".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(count))]


def test_prefix_counts_equal_the_library():
    vocabulary = (FOLDER / "byte_bpe_50k.json").read_text()
    library, own = tokenizers.Tokenizer.from_str(vocabulary), PrefixCounter(vocabulary)
    for text in texts(300):
        prefixes = [text[:i] for i in range(len(text) + 1)] if len(text) < 100 else [text]
        expected = [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]
        assert own.count(text) == expected[-1]
        if len(text) < 100:
            assert own.prefix_counts(text) == expected
            assert longest_prefix(expected, 3) == max(i for i, n in enumerate(expected) if n <= 3)


def test_pieces_equal_the_library_and_decode():
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    many = texts(1000)
    ids = own.encode(many)
    assert ids == library.encode(many, add_bos=True, add_eos=True)
    assert own.decode(ids) == [library.decode(i) for i in ids]
    assert own.encode([None]) == own.encode([""])


def test_word_tokens_equal_the_library():
    own = WordTokens((FOLDER / "word_bpe_49k.json").read_text())
    for text in texts(1000):
        assert own.ids([text])[0] == np.array(own.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_best_fit_fills_sequences_without_overlap():
    lengths = {10: 3, 7: 5, 4: 11, 3: 2, 1: 9}
    rows = sorted(best_fit(lengths, 10))
    used: dict[int, list[tuple[int, int]]] = {}
    for row, following in zip(rows, [*rows[1:], (0, 0)]):
        length, rank, first, offset, each = row
        until = following[1] if following[0] == length else lengths[length]
        for i in range(until - rank):
            used.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert sum(map(len, used.values())) == sum(lengths.values())
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 10
    assert len(used) == 14  # the least: 3 for the tens, 5 for the sevens, and 6 for the fours, two in each


def test_long_chunks_are_compared_with_the_library(monkeypatch):
    own = PieceEncoder((FOLDER / "piece_bpe_32k.model").read_bytes())
    assert len(own.encode(["漢字" * 100, "a ", "x\0y"])) == 3
    monkeypatch.setattr(own, "_long", lambda chunk: b"")
    with pytest.raises(ValueError):
        own.encode(["漢字" * 101])


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts with null, empty, repeated and very long ones, and a column named like a result."""
    rows = list(enumerate([None, "", "a", "a", "漢字 " * 9000, *texts(40)])) + [(2, "a")]
    return spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, length string").repartition(4).cache()


def test_packed_texts_fill_sequences_without_gaps(odd):
    vocabulary = (FOLDER / "word_bpe_49k.json").read_text()
    library = tokenizers.Tokenizer.from_str(vocabulary)
    found = pack_texts(odd, vocabulary, 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        if r["doc_id"] != 2:  # two rows share it
            pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    total = 0
    for r in odd.collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        if r["doc_id"] != 2:
            assert sorted(pieces[r["doc_id"]]) == [(i // 64, i, len(ids[i : i + 64]), zlib.crc32(ids[i : i + 64].tobytes())) for i in range(0, len(ids), 64)]
    assert len(found) == sum(map(len, pieces.values())) + 2 and len(sequences) <= total / 64 + 2
    assert pack_texts(odd.limit(0), vocabulary).count() == 0


def test_counts_prefixes_and_budgets(odd):
    vocabulary = (FOLDER / "byte_bpe_50k.json").read_text()
    library = tokenizers.Tokenizer.from_str(vocabulary)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for r in count_tokens(odd, vocabulary, limit=5, keep_text=True).collect():
        text = r["text"] or ""
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"], r["length"]) == (len(text.encode()), size(text), size(text) > 5, "mine")
    short = odd.where("length(text) < 60 OR text IS NULL")
    kept = {r["doc_id"]: r["n_chars_kept"] for r in within_budget(prefix_table(short, vocabulary), 4).collect()}
    assert kept == {r["doc_id"]: max(i for i in range(len(r["text"] or "") + 1) if size((r["text"] or "")[:i]) <= 4) for r in short.collect()}
    assert count_tokens(odd.limit(0), vocabulary).count() == prefix_table(odd.limit(0), vocabulary).count() == 0


def test_round_trips_equal_the_library(odd):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = []
    for r in odd.collect():
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        expected.append((r["doc_id"], len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(library.decode(ids).encode()).hexdigest()))
    found = round_trip(odd.select("doc_id", "text"), model)
    assert sorted(tuple(r) for r in found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()) == sorted(expected)
    assert round_trip(odd.limit(0), model).count() == 0


def test_whole_pipeline_on_odd_rows(spark, tmp_path, monkeypatch):
    """Made-up documents with columns named like the operators' own; every stage but the last returns them unchanged."""
    monkeypatch.setenv("TOKENIZER_DIR", str(FOLDER))
    pick = random.Random(9)
    prose = lambda lang, n: " ".join(pick.choice({"en": ["house", "river", "three", "the"], "de": ["Haus", "Fluß", "drei", "das"]}[lang]) + str(pick.randrange(999)) for _ in range(n)) + "."
    good = {i: (prose(lang, 90), lang) for i, lang in enumerate(["en", "de"] * 12)}
    rows = [(i, *r) for i, r in good.items()] + [(50, good[0][0], "en"), (51, good[1][0], None), (52, None, "en"), (53, "", None), (54, "12 34 " * 90, None), (None, prose("en", 70), None), (55, prose("de", 20_000), "de")]
    columns = ["score", "n_words", "kept", "spans", "lang_pred", "cleaned_text"]
    table = spark.createDataFrame([(*r, 7, *(f"{c} {r[0]}" for c in columns)) for r in rows], "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"{c} string" for c in columns))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.simpleString() == table.schema.simpleString(), name
        found = docs.collect()
        assert all(r[c] == f"{c} {r['doc_id']}" and r["n_chars"] in (7, len(r["text"])) for r in found for c in columns), name
    assert {r["doc_id"] for r in found} == {*good, None, 55}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*good, None, 55}
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
