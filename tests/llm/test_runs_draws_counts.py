"""Periodic runs, importance draws and token counts, against plain recomputations over small tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from tidemark.llm import importance, periodic_runs, token_counts

#: Made up for the tests: null and empty texts, odd blanks, other scripts, special strings, repeats, and long texts.
TEXTS = [
    None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "x  y \n z\t ", "it's 12.5% <|endoftext|> and </s>", "É é ü ß\nÀ la carte, 门门 🙂🙂",
    "the the THE the the the the", "so it goes on and on and on and on and on and on", "y " + "a b c " * 9 + "a b d", "so it\x1cgoes\x85on " * 7,
    "word " * 40_000 + "end", "no-blank-at-all" * 6_000, "  spaced   out  " * 9_000, "The quick brown fox, having seen 7 lazy dogs, jumps over " * 3,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1, "clash") for i, t in enumerate(TEXTS)]
    rows += [rows[16], (None, TEXTS[16], "clash", 1, "clash"), (16, "another text of the same id", "clash", 1, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long, runs string")


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by comparing the words with themselves at every distance."""
    known: dict[tuple[int, int], int] = {}
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    x = np.array([numbers[w] for w in words])
    for period in range(1, len(x) // 4 + 1):
        edges = np.diff(np.concatenate(([0], (x[period:] == x[:-period]).astype(int), [0])))
        for start, end in zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) + period).tolist()):
            if end - start >= max(6, 4 * period):
                known.setdefault((start, end), period)
    return sorted(((s, e - s, p) for (s, e), p in known.items()), key=lambda r: (r[0], r[2]))


def _found(texts: list[str]) -> list[list[tuple[int, int, int]]]:
    runs, counts, _ = periodic_runs._runs_of_texts(texts)
    rows = [tuple(r) for r in runs.T.tolist()]
    ends = np.cumsum(counts).tolist()
    return [rows[end - n:end] for end, n in zip(ends, counts)]


def test_runs_match_comparison_at_every_distance():
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(1500):
        words = rng.choice(list("abcde")[:rng.integers(1, 6)], rng.integers(0, 120)).tolist()
        if len(words) > 8:
            start, period = rng.integers(len(words)), rng.integers(1, len(words) // 3 + 1)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    assert _found(texts) == [_runs(t.split()) for t in texts]


def test_runs_within_runs_and_of_long_periods():
    phrase = [f"w{i}" for i in range(1500)]
    texts = [" ".join(x) for x in (["a"] * 30_000, (["a"] * 6 + ["b"] * 6) * 500, phrase * 5 + ["end"], ["x", *phrase * 4], phrase * 3 + phrase[:-1])]
    assert [len(r) for r in _found(texts)] == [1, 1001, 1, 1, 0]
    assert _found(texts)[2:4] == [[(0, 7500, 1500)], [(1, 6000, 1500)]]


def test_periodic_runs_of_documents(docs):
    found = periodic_runs.find_periodic_runs(docs).withColumn("best", periodic_runs.strongest_run(F.col("runs"))).collect()
    assert len(found) == docs.count()
    by_id = {r["id"]: r for r in found}
    for i in (*range(12), 13):
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[i] or "")
        runs = _runs(words)
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert [tuple(r) for r in by_id[i]["runs"]] == runs
        assert by_id[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert by_id[10]["collapsed"] == "so it goes on and" and by_id[0]["best"] is None
    assert tuple(by_id[11]["best"]) == (1, 29, 3)


def test_strongest_run_compares_exactly(spark):
    rows = [([(0, 13, 3), (20, 26, 6), (50, 9, 2)],), ([(5, 8, 2), (1, 12, 3), (1, 16, 4)],), ([],)]
    table = spark.createDataFrame(rows, "runs array<struct<start:long,length:long,period:long>>")
    best = [r[0] for r in table.select(periodic_runs.strongest_run(table["runs"])).collect()]
    assert [b and tuple(b) for b in best] == [(50, 9, 2), (1, 12, 3), None]


def test_crcs_come_from_prefixes():
    texts = ["", "one two three", None, "x" * 300 + " " + "y" * 70_000 + " z", "É-é 门"]
    n_words, runs = importance.word_run_crcs(texts, 3)
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t or "") for t in texts]
    assert n_words.tolist() == [len(w) for w in split]
    for n, (text, crcs) in enumerate(runs, 1):
        expected = [(i, crc32(" ".join(w[k:k + n]).encode())) for i, w in enumerate(split) for k in range(len(w) - n + 1)]
        assert list(zip(text.tolist(), crcs.tolist())) == expected


def test_draw_matches_plain_scores(spark, docs):
    extra = [(100 + i, " ".join(f"word{(i * j) % 13}" for j in range(15 + i % 9)), "clash", 1, "clash") for i in range(120)]
    table = docs.union(spark.createDataFrame(extra, docs.schema))
    target = spark.createDataFrame([("word1 word2 word3 word1 word2",), (None,), ("The lazy dogs",)], "text string")

    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    texts = [(r["doc_id"], *features(r["text"])) for r in table.collect()]
    have, want = Counter(b for *_, f in texts for b in f), Counter(b for r in target.collect() for b in features(r["text"])[1])
    total = (have.total() + 10_000) / (want.total() + 10_000)
    expected, able = [], []
    for i, n_words, buckets in texts:
        weight = sum(math.floor(1000 * math.log((want[b] + 1) / (have[b] + 1) * total)) for b in buckets)
        uniform = (int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        row = [i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
        expected.append(row)
        if n_words >= 20:
            able.append(row)
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank in range(len(able) * 30 // 100):
        able[rank][4] = rank + 1
    found = importance.draw_like_target(table, target, percent=30)
    assert sorted(map(str, (list(r) for r in found.collect()))) == sorted(map(str, expected))
    assert found.where("rank IS NOT NULL").count() > 10


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library_on_whole_texts(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}
    else:
        tokenizer = Tokenizer.from_file(path)
        expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    found = token_counts.count_tokens(docs, path).collect()
    assert len(found) == docs.count()
    assert {r["id"]: r["n_tokens"] for r in found if r["id"] not in (None, 16)} == {i: n for i, n in expected.items() if i != 16}
    assert {r["id"]: r["n_bytes"] for r in found if r["id"] not in (None, 16)} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS) if i != 16}


def test_long_texts_are_cut_at_safe_places():
    counter = token_counts.worker_counter(token_counts.default_tokenizer_path())
    parts = list(counter.parts(TEXTS[13]))
    assert len(parts) == 4 and "".join(parts) == TEXTS[13] and max(map(len, parts)) < token_counts.PART_CHARS + 10
    assert list(counter.parts(TEXTS[14])) == [TEXTS[14]]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert periodic_runs.find_periodic_runs(none).count() == token_counts.count_tokens(none).count() == 0
    assert importance.draw_like_target(none, none).count() == 0 and importance.draw_like_target(docs, none).count() == docs.count()
