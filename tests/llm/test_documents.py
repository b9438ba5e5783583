"""Operators on texts, against plain recomputations over small tables."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import line_dedup, packing, piece_codec, quality, simhash, token_files, tokens, toxicity
from tidemark.llm.components import connected_components, local_roots
from tidemark.llm.tokens import WordTokenizer, default_tokenizer_path
from tidemark.sources.versioned import new_work_dir

#: Made up for the tests: null and empty texts, odd blanks, signs, repeats, and one long text.
TEXTS = [
    None, "", " ", "one", "a b", "the quick brown fox jumps over the lazy dog", "THE quick brown fox jumps over the lazy dog",
    "the quick brown fox jumps over the lazy dog", "x  y \n z\t ", "don't stop, it's 12.5% <|endoftext|>", "é ü ß\nÀ la carte, 门 🙂🙂",
    "shared menu line\nown line of the first\nshared menu line", "shared menu line\nown line of the second",
    " shared menu line \r\nthird", "word " * 5000 + "end", "   three blanks", "trailing  ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"site{i % 5}" if i % 7 else None, "clash", "clash") for i, t in enumerate(TEXTS)]
    rows += [rows[5], (5, "another text under the same id", "site0", "clash", "clash"), (None, "no id", "site1", "clash", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, ids string")


@pytest.fixture(scope="module")
def encoded(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return [(r["doc_id"], r["text"], np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4"))
            for r in docs.collect()]


def test_words_encode_as_whole_texts(monkeypatch):
    tokenizer = WordTokenizer(default_tokenizer_path())
    library = Tokenizer.from_file(default_tokenizer_path())
    parts = ["a", "word", "Zé", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "!", ",", "'s", "'", "22", "<|endoftext|>", "<|", "门", "🙂", "\0", "ɏ", "\u0301", "_"]
    rng = np.random.default_rng(9)
    texts = [*TEXTS, *("".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(5000))]
    monkeypatch.setattr(tokens, "CACHE_WORDS", 300)
    found = [code for at in range(0, len(texts), 200) for code in tokenizer.encode(texts[at:at + 200])]
    assert [np.frombuffer(c, tokenizer.dtype).tolist() for c in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert tokenizer.by_word and tokenizer.older


def test_new_words_are_merged_together_and_once():
    tokenizer = WordTokenizer(default_tokenizer_path())
    library, calls = tokenizer.tokenizer, []
    model = SimpleNamespace(tokenize=lambda text: calls.append(text) or library.model.tokenize(text))
    tokenizer.tokenizer = SimpleNamespace(model=model, encode=library.encode)
    words = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    text = "".join(f" {word} {word}, {word}." for word in words)
    found = np.frombuffer(tokenizer.encode([text])[0], tokenizer.dtype).tolist()
    assert found == library.encode(text, add_special_tokens=False).ids
    assert len(calls) < len(words) / 50 and sum(map(len, calls)) < 8 * len(words)


def test_workers_keep_no_long_words():
    tokenizer = WordTokenizer(default_tokenizer_path())
    texts = ["short " + "门" * 5000 + " " + "x" * 5000]
    assert np.frombuffer(tokenizer.encode(texts)[0], tokenizer.dtype).tolist() == tokenizer.tokenizer.encode(texts[0], add_special_tokens=False).ids
    assert tokenizer.words and max(map(len, tokenizer.words)) < 100


def test_scoring_remembers_few_words(monkeypatch):
    monkeypatch.setattr(toxicity, "PLAIN_WORDS", 50)
    model = toxicity.ToxicityModel(toxicity.CharacterModel({}), {"awful": 2.0})
    texts = [" ".join(f"{a}{b}{c}" for c in "abcdefgh") for a, b in product("klmnopqr", repeat=2)]
    assert {model.evidence(text) for text in texts} == {0.0} and model.evidence(texts[0] + " awful") == 2.0
    assert 0 < len(model.plain) < 60


def test_pieces_hold_every_token_once(docs, encoded):
    pieces = packing.pack_documents(docs, sequence_tokens=64, window_sequences=4).collect()
    assert sum(p["length"] for p in pieces) == sum(len(ids) for _, _, ids in encoded)
    at = 0
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert divmod(at, 64) == (piece["sequence_id"], piece["offset"])
        codes = [ids[piece["start"]:piece["start"] + piece["length"]].tobytes() for i, _, ids in encoded if i == piece["id"]]
        assert bytes(piece["ids"]) in codes
        at += piece["length"]


def test_windows_follow_the_mixture(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g h " * 20, "big" if i % 3 else "small") for i in range(60)], "doc_id int, text string, source string")
    pieces = packing.pack_documents(docs, proportions={"big": 1, "small": 3}, sequence_tokens=100, window_sequences=2)
    first = defaultdict(int)
    for p in pieces.where("sequence_id < 20").collect():
        first[p["sequence_id"] // 2, p["source"]] += p["length"]
    assert all(abs(first[w, "small"] - 150) <= 1 for w in range(10))
    full = packing.packed_sequences(pieces, 100).orderBy("sequence_id").collect()
    assert all(r["n_tokens"] == 100 for r in full[:-1]) and all(len(r["ids"]) == 100 for r in full)


def test_small_sources_keep_their_proportions(spark):
    rows = [(i, "a b c d e f g h " * 10, f"site{i % 40}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    heavy = {f"site{i}": 4.0 if i < 20 else 1.0 for i in range(40)}
    pieces = packing.pack_documents(docs, proportions=heavy, sequence_tokens=100, window_sequences=20, max_queues=4)
    assert pieces.agg({"length": "sum"}).first()[0] == 2000 * 82
    early = {r["source"]: r["n"] for r in pieces.where("sequence_id < 400").groupBy("source").agg(F.sum("length").alias("n")).collect()}
    share = sum(n for s, n in early.items() if heavy[s] == 4) / 40_000
    assert abs(share - 0.8) < 0.01


def test_token_files_give_back_all_documents(spark, docs, encoded):
    manifest = token_files.write_token_files(docs, new_work_dir(spark, "test"), sequence_tokens=64)
    read = token_files.read_token_files(manifest, docs.schema["doc_id"].dataType).orderBy("start").collect()
    expected = sorted(encoded, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [(r["id"], bytes(r["ids"])) for r in read] == [(i, ids.tobytes()) for i, _, ids in expected]
    assert [r["start"] for r in read] == np.cumsum([0, *(len(ids) for _, _, ids in expected)])[:-1].tolist()
    shard = manifest.orderBy("n_tokens", ascending=False).first()
    ids, mask = token_files.ShardReader(shard["path"]).sequence(0)
    assert len(ids) == 64 and not ids.flags.owndata and mask.sum() == min(64, shard["n_tokens"])


def test_pieces_match_the_library_and_decode(docs):
    codec = piece_codec.PieceCodec(piece_codec.default_model_path())
    texts = [*TEXTS, "aaaaaaa ........ ====", "strengthen strengths strength string"]
    codes = codec.encode(texts)
    assert [np.frombuffer(c, codec.dtype).tolist() for c in codes] == [codec.library.encode(t or "") for t in texts]
    coded = piece_codec.encode_pieces(docs)
    assert coded.where("NOT exact").count() == 0
    assert sorted(map(str, piece_codec.decode_pieces(coded).collect())) == sorted(
        str(r) for r in docs.selectExpr("doc_id AS id", "coalesce(text, '') AS text").collect())


def _fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs):
    rows = docs.collect()
    prints = np.array([_fingerprint(r["text"]) for r in rows], np.uint64)
    root = local_roots(len(rows), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2))
    first = {g: min((r["doc_id"] for r, k in zip(rows, root) if k == g and r["doc_id"] is not None), default=None) for g in set(root)}
    expected = sorted(str((r["doc_id"], int(p.view(np.int64)), first[g])) for r, p, g in zip(rows, prints, root))
    assert sorted(str(tuple(r)) for r in simhash.near_duplicate_groups(docs).collect()) == expected
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns and kept.where("text LIKE '%quick brown%'").count() == 1


def test_vantage_trees_find_all_close_pairs():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = [p ^ np.uint64(1 << int(b)) for p in prints for b in rng.integers(0, 64, 4)]
    prints = np.unique(np.concatenate((prints, np.array(near, np.uint64))))
    expected = local_roots(len(prints), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2))
    links = []
    for _, index, home in simhash.deal(simhash.build_tree(prints[::5], 6), prints, 2):
        a, b = simhash.close_links(prints[index], home, 2)
        links.append((index[a], index[b]))
    assert (local_roots(len(prints), *map(np.concatenate, zip(*links))) == expected).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 200)] + [(5, 5), (300, 301), (301, 300)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 201)} | {300: 300, 301: 300}


def test_widespread_lines_keep_their_first_place(docs):
    rows = {(r["doc_id"], r["text"]) for r in line_dedup.remove_widespread_lines(docs, min_sites=3).collect()}
    assert (11, "shared menu line\nown line of the first") in rows
    assert (12, "own line of the second") in rows and (13, "third") in rows and (0, None) in rows
    assert len(rows) == docs.distinct().count()
    assert line_dedup.remove_widespread_lines(docs, min_sites=4).where("text LIKE 'shared%'").count() == 2


def test_long_passages_on_two_sites_keep_their_first_place(spark):
    def passage(name: str, words: int) -> str:
        return " ".join(f"{name}{i}" for i in range(words))

    signs = "".join(chr(0x4E00 + i) for i in range(101))  # made up: 51 words of a script without blanks
    copied, short, local = passage("copied", 51), passage("short", 50), passage("local", 60)
    rows = [(1, f"{copied}\n{short}\n{local}\n{signs}", "a"), (2, f"own\n{copied}\n{short}\n{signs}", "b"), (3, f"{local}\n{signs[:100]}", "a"),
            (4, signs[:100], "b")]
    cleaned = line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {1: rows[0][1], 2: f"own\n{short}", 3: rows[2][1], 4: rows[3][1]}


def test_disguised_words_are_restored():
    words = ["idiot", "stupid", "letter", "order", "sister"] * 20  # invented counts of a tiny corpus
    counts = defaultdict(int)
    for word in words:
        marked = f"^^{word}^"
        for i in range(len(marked) - 2):
            counts[marked[i:i + 3]] += 1
    restorer = toxicity.Restorer(toxicity.CharacterModel(dict(counts)))
    assert [restorer.word(w) for w in ("1d10t", "st.u.p.i.d", "stuuuupid", "$tup1d!", "letter,", "555-2186")] == [
        "idiot", "stupid", "stupid", "stupid", "letter", ""]
    assert "idiot" in restorer.words("such an i d i o t here")


def test_disguised_words_beside_punctuation_are_restored():
    counts = defaultdict(int)
    for word in ["idiot", "ass", "stupid", "letter"] * 20:  # invented counts of a tiny corpus
        marked = f"^^{word}^"
        for i in range(len(marked) - 2):
            counts[marked[i:i + 3]] += 1
    restorer = toxicity.Restorer(toxicity.CharacterModel(dict(counts)))
    for text in ("you i d i o t. next", '"i d i o t" a', "(i d i o t), so", "i-d-i-o-t!", "(1d10t)"):
        assert "idiot" in restorer.words(text), text
    for text in ("an a s s.", "a$$", "a$$!", "@$$", "4$$,", "'a $ $'"):  # made up
        assert "ass" in restorer.words(text), text
    assert [restorer.word(w) for w in ("$100", "$5-$10!", "100€", "2+2=4", "!!!", "letter|", "(letter", "letter+")] == [""] * 5 + ["letter"] * 3
    assert restorer.words("4.5.5 it's") == {"its"}


def test_letter_sequences_cover_all_scripts(spark):
    signs = [chr(0x4E00 + i) * 2 for i in range(200)] + [chr(0x20000)]
    words = signs * 3 + ["λόγος", "слово", "word"]
    counts = toxicity.letter_sequences(spark.createDataFrame([(" ".join(words),)], "text string"))
    assert sum(counts.values()) == sum(len(w) + 1 for w in words)
    assert counts["^^λ"] == counts["ово"] == counts["rd^"] == 1 and counts["^**"] == 3 * 72
    assert len({gram[2] for gram in counts}) == 128 + 5 + 4 + 4 + 2  # with the rare letters and the edge


def _labelled(spark):
    """Invented texts: toxic ones hold an insult, poor ones shout; ids under 300 are for fitting."""
    rng = np.random.default_rng(1)
    syllables = ["ta", "mo", "ri", "ke", "lu", "sen", "por", "dil"]
    rows = []
    for i in range(400):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(60)]
        toxic, good = i % 5 == 0, i % 4 != 1
        if toxic:
            words[7] = "scoundrel" if i < 300 else "sc0undrel"
        text = " ".join(words) if good else "!! ".join(words).upper()
        rows.append((i, text, int(toxic), int(good)))
    rows += [(400, None, 0, 1), (401, "", 0, 1), (402, "x" * 200_000, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_classifiers_hold_on_unseen_documents(spark):
    rows = _labelled(spark)
    docs, labels = rows.select("doc_id", "text"), rows.where("doc_id < 300").select("doc_id", "toxic", "quality")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {r["doc_id"] for r in rows.where("toxic = 0").collect()}
    score = quality.fit_quality(docs, labels).score(docs["text"])
    scored = {r["doc_id"]: r["score"] for r in docs.select("doc_id", score.alias("score")).collect()}
    assert all((scored[i] >= 0.7) == (i % 4 != 1) for i in range(300, 400)) and all(0 <= s <= 1 for s in scored.values())


def test_empty_tables_give_empty_results(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [packing.pack_documents(none), simhash.near_duplicate_groups(none), simhash.keep_first_of_groups(none), piece_codec.encode_pieces(none),
               line_dedup.remove_widespread_lines(none), toxicity.drop_toxic(none, labels), quality.keep_good(none, labels),
               token_files.read_token_files(token_files.write_token_files(none, new_work_dir(spark, "test")), docs.schema["doc_id"].dataType)]
    assert [r.count() for r in results] == [0] * len(results)
