"""Periodic runs and byte-level BPE against brute force and the tokenizer's own library.

All texts here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest

from harmonia.llm import byte_bpe, periodic_runs

LONG = " ".join(f"word{i}" for i in range(20_000))


def runs_by_period(words):
    """Every run, found by comparing the text with itself at each distance."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((start, end - start, p) for (start, end), p in found.items())


def test_runs_equal_a_search_by_period():
    rng = random.Random(1)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        if len(words) > 5 and rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words = words[:at] + (words[at: at + period] * 60)[: len(words) - at]
        want, text = runs_by_period(words), " ".join(map(str, words)).encode()
        assert periodic_runs.find_runs(np.array(words, np.int64)) == want
        assert periodic_runs.may_hold_runs(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0] or not want


def test_long_repetitions_give_one_run():
    assert periodic_runs.find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]
    assert periodic_runs.find_runs(np.tile(np.arange(700), 90)) == [(0, 63_000, 700)]


def test_runs_of_odd_texts(spark):
    rows = [(1, "x " + "a b\n" * 5 + "y"), (1, "x " + "a b\n" * 5 + "y"), (2, None), (3, ""), (4, " \t\n"), (None, "é " * 6), (5, "A a " * 2),
            (6, "a b " * 3), (7, LONG + " end" * 7), (8, LONG)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string").repartition(3)
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect()), key=str)
    assert got == sorted([(1, [(1, 10, 2)], "x a b y")] * 2 + [(2, [], ""), (3, [], ""), (4, [], ""), (None, [(0, 6, 1)], "é"), (5, [], "A a A a"),
                         (6, [], "a b a b a b"), (7, [(20_000, 7, 1)], LONG + " end"), (8, [], LONG)], key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_join_to_the_library_s_ids(tokenizer):
    codec, rng = byte_bpe.ByteBpe(tokenizer), random.Random(2)
    parts = ["a", "ab", "aab", "the", " ", "  ", "\n", "'s", "'re", "'r", "22", "é", "中文", "，", "<|endoftext|>", "<|endof", "text|>", "...", "\t", "😀"]
    unsplit = 0
    for _ in range(4000):
        few = rng.sample(parts, rng.randrange(1, 8))
        text, stretches = "".join(rng.choice(few) for _ in range(rng.randrange(200))), []
        for piece, kind in codec.pieces(text, rng.choice([3, 5, 17, 40])):
            ids = codec.encode_unsplit(piece) if kind else codec.encode(piece)
            stretches.append([ids]) if kind < 2 else stretches[-1].append(ids)
            unsplit += kind == 2
        assert [i for s in stretches for i in codec.concatenate(s)] == codec.own.encode(text, add_special_tokens=False).ids
    assert unsplit > 1000


def test_whole_texts_round_trip(spark, tokenizer):
    texts = [None, "", " ", "It's 2 o'clock.\n\n  <|endoftext|>", "中文，" * 9000, "ab" * 60_000, LONG, "same", "same"]
    rows = [(i if i < 7 else 7, t, "clash") for i, t in enumerate(texts)] + [(None, "x" * 70_000, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    own = byte_bpe.ByteBpe(tokenizer).own
    got = byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(got) == len(rows)
    want = {i: own.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    for r in got:
        assert r["ids"] == want[r["doc_id"]] and r["text"] == own.decode(r["ids"], skip_special_tokens=False)
    assert byte_bpe.encode(docs.limit(0), tokenizer).count() == 0


def test_broken_and_unknown_ids_decode(spark, tokenizer):
    half = byte_bpe.ByteBpe(tokenizer).own.encode("😀").ids[:1]
    rows = spark.createDataFrame([(1, half), (2, None), (3, []), (4, [None, 999_999, 65])], "doc_id long, ids array<int>")
    got = {r["doc_id"]: r["text"] for r in byte_bpe.decode(rows, tokenizer).collect()}
    assert re.fullmatch("�+", got[1]) and (got[2], got[3]) == ("", "") and len(got[4]) == 1
