from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from swelter.llm import packing
from swelter.llm.encoding import WordEncoder, tokenizer_path
from swelter.llm.packing import TIGHT, Packer, fill, pack_documents, plan_windows
from swelter.llm.tables import new_folder
from swelter.llm.token_files import read_tokens, write_tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Deliberately awkward spacing, letters and marks, made up for the test.
AWKWARD = [
    "", " ", "\n", "a  b   c\n\n d\t\n e ", "I'll can't 'tis O'Neil's", "x²³ 12,000.5€", "café café ÀÉ ß ĀbC", "a b  c",
    "A\x1cb\x1d c!\x1e", "<|endoftext|> <|startoftext|>", "ΑΣ Σας İstanbul", "日本語 テスト。漢字", "end.\nNext,\"quoted\" (x)", "—,— …!", "🙂 👩‍👩‍👧",
]


def ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


@pytest.mark.parametrize("file", FILES)
def test_word_by_word_encoding_equals_whole_texts(file):
    known, plain = WordEncoder(tokenizer_path(file)), Tokenizer.from_file(tokenizer_path(file))
    rng = random.Random(1)
    alphabet = "ab Ééß'.,!\n  \t1²-—sT́Σ\x1f"
    texts = AWKWARD + ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(3000)]
    parts = [*alphabet, "ab", "  ", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|"]
    texts += ["one <|endoftext|> two"] + ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(3000)]
    whole = plain.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, e in zip(texts, whole, strict=True) if ids(known.encode(t)) != e.ids]
    assert not wrong


def test_token_files_round_trip(spark, odd_documents):
    known = WordEncoder(tokenizer_path(FILES[0]))
    folder = new_folder(spark, "tokens-test")
    write_tokens(odd_documents, folder, tokenizer_path(FILES[0]))
    rows = read_tokens(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in odd_documents.collect()), key=lambda i: (i is not None, i))
    texts, start = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}, 0
    for r in rows:
        assert (r["start"], ids(r["ids"])) == (start, [*ids(known.encode(texts[r["doc_id"]])), 0])
        start += r["n_tokens"]
    some = read_tokens(spark, folder, first_id=5, last_id=6).orderBy("doc_id").collect()
    assert some == [r for r in rows if r["doc_id"] in (5, 6)]


def test_token_files_of_no_documents(spark, no_documents):
    folder = new_folder(spark, "tokens-test")
    write_tokens(no_documents, folder, tokenizer_path(FILES[0]))
    assert read_tokens(spark, folder).count() == 0


def best_sum(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
    return max(sums)


def test_fill_comes_as_close_as_possible():
    rng = random.Random(2)
    for _ in range(300):
        counts = {rng.randint(1, 60): rng.randint(1, 4) for _ in range(rng.randint(0, 6))}
        room = rng.randint(0, 120)
        chosen = fill(counts, room)
        assert all(c <= counts[n] for n, c in chosen.items())
        assert sum(n * c for n, c in chosen.items()) == best_sum(counts, room)


def test_plan_uses_every_length_once():
    rng = random.Random(3)
    counts = {rng.randint(1, 99): rng.randint(1, 9) for _ in range(40)}
    left = dict(counts)
    used = defaultdict(int)
    for chosen, times in plan_windows(left, 100):
        assert 100 - TIGHT <= sum(n * c for n, c in chosen.items()) <= 100
        for n, c in chosen.items():
            used[n] += times * c
    assert {n: used[n] + left.get(n, 0) for n in counts} == counts


def test_remainders_that_fit_nowhere_are_cut(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 100_000)
    packer, held, most = Packer(4096, 0), 0, 0
    for doc_id in range(500):
        packer.add(doc_id, np.full(2100, doc_id, dtype="<u4").tobytes())
        held += 2100
        if held >= packing.BLOCK_TOKENS:
            packer.pack(final=False)
            held = packer.waiting()
            most = max(most, held)
    packer.pack(final=True)
    assert most <= 50_000 and packer.sequence * 4096 * 0.97 <= 500 * 2100
    found = defaultdict(list)
    for doc_id, start, length, raw, total, _, _ in packer.pieces:
        assert (total, ids(raw)) == (2100, [doc_id] * length)
        found[doc_id] += range(start, start + length)
    assert all(sorted(found[i]) == list(range(2100)) for i in range(500))


def test_packing_keeps_every_id_once(spark, odd_documents, no_documents):
    known = WordEncoder(tokenizer_path(FILES[1]))
    one_each = odd_documents.dropDuplicates(["doc_id"]).repartition(3)
    rows = pack_documents(one_each, tokenizer_path(FILES[1]), window=128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for doc in one_each.collect():
        pieces = sorted(by_doc.pop(doc["doc_id"]), key=lambda r: r["start"])
        whole = [i for p in pieces for i in ids(p["ids"])]
        assert whole == [*ids(known.encode(doc["text"] or "")), 2] and {p["doc_tokens"] for p in pieces} == {len(whole)}
    assert not by_doc
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128
    assert sum(r["length"] for r in rows) > 0.97 * 128 * len(by_sequence)
    assert pack_documents(no_documents, tokenizer_path(FILES[1])).count() == 0
