"""The pipeline's stages one by one on invented documents, and what the corpus jobs derive from their operators."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import queries

SYLLABLES = ["ta", "mo", "ri", "ke", "lu", "sen", "por", "dil"]


def _line(rng: np.random.Generator, words: int) -> list[str]:
    return ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(words)]


#: A passage of over 50 words that several documents hold, alike in style to their own lines.
SHARED = " ".join(_line(np.random.default_rng(1), 55))


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Made-up documents: every fifth holds an insult, every fourth shouts, some share a passage, some are copies; two are null or empty."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        words = _line(rng, 20)
        toxic, good = i % 5 == 0, i % 4 != 1
        if toxic:
            words[7] = "scoundrel" if i % 2 else "sc0undrel"
        words[-1] += "\n" + (SHARED if i in (302, 303, 306) else " ".join(_line(rng, 55)))
        text = " ".join(words) if good else " ".join(words).replace(" ", "!! ").upper()
        rows.append([i, text, "en", f"site{i % 7}", toxic, good])
    rows[316][1] = rows[311][1] = rows[307][1]
    rows[316][4:] = rows[311][4:] = rows[307][4:]
    rows += [[400, None, "en", "site1", False, True], [401, "", None, None, False, True]]
    folder = str(tmp_path_factory.mktemp("lake"))
    docs = [(i, t, lang, site, len(t or "")) for i, t, lang, site, *_ in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[5]), int(r[4])) for r in rows[:300]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_stages_take_effect_one_after_the_other(spark, lake):
    folder, rows = lake
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    plain = {r[0] for r in rows[:400] if not r[4]}
    assert set(kept["toxicity"]) & set(range(400)) == plain
    assert set(kept["quality"]) & set(range(400)) == {i for i in plain if rows[i][5]}
    lines = kept["shared lines"]
    assert set(lines) == set(kept["quality"]) and sum(SHARED in (t or "") for t in lines.values()) == 1
    # Copies on three sites lose all their lines but the first one; what is left of them is alike, as are empty texts.
    emptied = {i for i, t in lines.items() if not t}
    assert lines[307] == rows[307][1] and emptied >= {311, 316}
    assert set(lines) - set(kept["near duplicates"]) == emptied - {min(emptied)}

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    packed = Counter()
    for p in pieces:
        packed[p["doc_id"]] += p["length"]
    assert set(packed) == set(kept["near duplicates"]) and all(packed[p["doc_id"]] == p["doc_tokens"] for p in pieces)


def test_run_chains_all_stages(spark, lake):
    folder, rows = lake
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert found and all(not rows[i][4] and rows[i][5] for i in found if i < 400)


@pytest.mark.parametrize("job,folds,held,threshold", [(queries.score_toxicity, 5, 0, 0.5), (queries.score_quality, 4, 2, 0.7)])
def test_scores_come_with_their_fold_and_decision(spark, lake, job, folds, held, threshold):
    found = job(spark, lake[0]).collect()
    assert len(found) == 402
    for r in found:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % folds == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= threshold)


def test_fingerprints_are_hexadecimal(spark, lake):
    found = {r["doc_id"]: r for r in queries.simhash_groups(spark, lake[0]).collect()}
    assert all(len(r["fingerprint"]) == 16 and int(r["fingerprint"], 16) >= 0 for r in found.values())
    assert found[400]["fingerprint"] == found[401]["fingerprint"] == "0" * 16
    assert found[401]["component_id"] == 400 and found[316]["component_id"] == 307
