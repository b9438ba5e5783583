"""Toxicity scores that see through disguised words.

Writers hide words by look-alike signs (``1d10t``), spacing (``i d i o t``) and
repetition (``idiooot``). Such a token is a noisy copy of a word: every sign
stands for a few letters, which makes a lattice of spellings, and the likeliest
path under a character model of the corpus is taken as the word meant. Texts
are then scored by the restored words that tell toxic documents from others.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labels import labelled_documents
from tidemark.llm.tables import materialize

#: Letters a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Signs that may stand between the letters of a word.
FILLERS = ".-_*'~,:/\\#"
#: Three or more single characters with blanks or fillers between them, perhaps in quotes or brackets or before punctuation.
SPACED = re.compile(r"""(?<![^\s"'(\[{<“«‘„¿¡*])(?<!\w')[\w@$](?:[ .\-_*]{1,2}[\w@$!|+]){2,}(?![\w@$|+])""")
#: Numbers and amounts, among tokens without letters: currency signs stand alone, as in $5-$10.
NUMBER = re.compile(r"(?:[$€£]?+[^@!$€£]++[$€£]?+)++")
REPEATED = re.compile(r"(.)\1\1")
EDGE = "^"
#: Letters of each script that the character model tells apart; all rarer ones count as one, ``RARE``.
MODEL_LETTERS = 128
RARE = "*"
#: Words a worker remembers before it starts afresh.
CACHE_WORDS = 1_000_000
#: Words that tell nothing, which workers remember from task to task.
PLAIN_WORDS = 250_000
#: Lengths of the word beginnings that count as features, so that inflected forms share evidence.
STEMS = (4, 5, 6)
#: Features seen in fewer labelled documents aren't considered.
MIN_DOCUMENTS = 4
#: A feature counts if surely more than this share of the documents with it are toxic.
MIN_TOXIC_SHARE = 0.8


class CharacterModel:
    """Smoothed trigram model of the letters in words, from counts of three-letter sequences."""

    def __init__(self, counts: dict[str, int]) -> None:
        self.counts, self.pairs = counts, Counter()
        for gram, n in counts.items():
            self.pairs[gram[:2]] += n
        self.singles, self.total = Counter(), max(sum(counts.values()), 1)
        for gram, n in counts.items():
            self.singles[gram[2]] += n

    def known(self, letter: str) -> str:
        """The letter as the model counts it."""
        return letter if letter in self.singles else RARE

    def cost(self, before: str, letter: str) -> float:
        """The negative log-probability of a letter after two others."""
        single = (self.singles[letter] + 0.1) / (self.total + 0.1 * max(len(self.singles), MODEL_LETTERS))
        return -math.log((self.counts.get(before + letter, 0) + 2 * single) / (self.pairs[before] + 2))


def lattice(token: str) -> list[tuple[str, ...]]:
    """For each part of a token the spellings it may stand for."""
    out, at = [], 0
    while at < len(token):
        sign, end = token[at], at + 1
        while end < len(token) and token[end] == sign:
            end += 1
        letters = LOOKALIKES.get(sign, sign if sign.isalpha() else "")
        if not letters:
            out.append(("",))
        elif sign == "(" and not at or sign in "+|" and end == len(token):  # may just be punctuation
            out += [(*letters, "")] * (end - at)
        elif end - at > 2:  # drawn out: once or twice
            out.append(tuple(x * n for x in letters for n in (1, 2)))
        else:
            out += [tuple(letters)] * (end - at)
        at = end
    return out


def likeliest_word(token: str, model: CharacterModel, may_break: bool = False) -> str:
    """The cheapest path through a token's lattice, by the Viterbi algorithm over the last two letters.

    With ``may_break`` a word may end after any letter; words are then separated by blanks.
    """
    paths = {EDGE * 2: (0.0, "")}
    for options in lattice(token):
        following: dict[str, tuple[float, str]] = {}
        for before, (cost, word) in paths.items():
            for option in options:
                state, total = before, cost
                for letter in map(model.known, option):
                    total += model.cost(state, letter)
                    state = state[1] + letter
                ends = [(state, total, word + option)]
                if may_break and option:
                    ends.append((EDGE * 2, total + model.cost(state, EDGE), word + option + " "))
                for key, price, text in ends:
                    if key not in following or price < following[key][0]:
                        following[key] = price, text
        paths = following
    return min((cost + (model.cost(s, EDGE) if s != EDGE * 2 else 0), word) for s, (cost, word) in paths.items())[1].strip()


class Restorer:
    """Splits texts into words as they were meant."""

    def __init__(self, model: CharacterModel) -> None:
        self.model = model

    def word(self, token: str) -> str:
        """The word a lower-case token stands for; empty for numbers and punctuation."""
        if token.isalpha() and not REPEATED.search(token):
            return token
        ended = token.rstrip("!?.,;:)\"'")
        if not any(c.isalpha() for c in token):
            written = len(LOOKALIKES.keys() & set(ended)) > 1 and not NUMBER.fullmatch(ended)
            return likeliest_word(ended, self.model) if written else ""
        bare = token.lstrip(FILLERS + "\"([{<“«¿¡").rstrip(FILLERS + "!?;\"()[]{}<>%&=^`“”«»…")
        if bare.isalpha() and not REPEATED.search(bare):
            return bare
        return likeliest_word(ended, self.model)

    def spaced(self, text: str) -> Iterator[str]:
        """The words written with their letters apart in a lower-case text."""
        for run in SPACED.findall(text):
            signs = re.sub(r"[ .\-_*]", "", run)
            if len(signs) > 3 or not signs.isdigit():  # three digits are a date or version
                yield from likeliest_word(signs, self.model, may_break=True).split()

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text, disguised ones restored."""
        text = (text or "").lower()
        return {w for w in (*map(self.word, set(text.split())), *self.spaced(text)) if w}


def word_features(word: str) -> Iterator[str]:
    """The word itself, and its beginnings, marked by a hyphen."""
    yield word
    for length in STEMS:
        if len(word) > length:
            yield word[:length] + "-"


class ToxicityModel:
    """Scores texts by the log-odds of the telling words they hold, up to those of the most telling one."""

    def __init__(self, characters: CharacterModel, weights: dict[str, float]) -> None:
        self.restorer, self.weights, self.offset = Restorer(characters), weights, 0.0
        self.most = max(weights.values(), default=0.0)
        self.plain: set[str] = set()  # tokens known to tell nothing

    def calibrate(self, evidence: list[float], toxic: int) -> None:
        """Shift the odds so that the expected number of toxic texts among labelled ones is the true one."""
        values, low, high = np.array(evidence), -50.0, 50.0
        while high - low > 1e-6:
            self.offset = (low + high) / 2
            if (1 / (1 + np.exp(-values - self.offset))).sum() > toxic:
                high = self.offset
            else:
                low = self.offset

    def telling_words(self, text: str | None) -> dict[str, float]:
        """The words in a text that speak for toxicity, with their log-odds."""
        text, found = (text or "").lower(), {}
        if len(self.plain) > PLAIN_WORDS:
            self.plain.clear()
        for token in set(text.split()).difference(self.plain):
            word = self.restorer.word(token)
            weight = max(self.weights.get(f, 0.0) for f in word_features(word))
            if weight:
                found[word] = weight
            else:
                self.plain.add(token)
        for word in self.restorer.spaced(text):
            if weight := max(self.weights.get(f, 0.0) for f in word_features(word)):
                found[word] = weight
        return found

    def evidence(self, text: str | None) -> float:
        """The log-odds of the telling words in a text, up to those of the most telling word of all."""
        return min(sum(self.telling_words(text).values()), self.most)

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic, from 0 to 1."""
        return 1 / (1 + math.exp(-self.evidence(text) - self.offset))


def letter_sequences(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """How often each three letters follow each other in the words of all documents.

    Letters beyond the ``MODEL_LETTERS`` commonest of their script are counted
    as ``RARE``, so the result is bounded by the scripts, not by the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        grams: Counter[str] = Counter()

        def flush() -> None:
            for word, n in words.items():
                if word.isalpha():
                    marked = EDGE * 2 + word + EDGE
                    for i in range(len(marked) - 2):
                        grams[marked[i:i + 3]] += n
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or "").lower().split())
                if len(words) > CACHE_WORDS // 2:
                    flush()
        flush()
        yield pa.RecordBatch.from_arrays([pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())], ["gram", "n"])

    found = materialize(docs.select(text_col).mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")),
                        "letter-sequences")
    letters = found.groupBy(F.right("gram", F.lit(1)).alias("letter")).agg(F.sum("n").alias("n")).where(F.col("letter") != EDGE)
    scripts: Counter[str] = Counter()
    rare = []
    for row in letters.orderBy(F.desc("n"), "letter").collect():  # at most every letter there is
        script = unicodedata.name(row["letter"], "").partition(" ")[0]
        scripts[script] += 1
        if scripts[script] > MODEL_LETTERS:
            rare.append(row["letter"])
    merged = F.translate("gram", "".join(rare), RARE * len(rare)).alias("gram")
    return {r["gram"]: r["n"] for r in found.groupBy(merged).agg(F.sum("n").alias("n")).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                 max_features: int = 20_000) -> ToxicityModel:
    """Learn the letters of all documents, and the telling words of a bounded sample of labelled ones.

    A word or word beginning counts if most documents with it are toxic, and it
    occurs in them more often than chance explains among all those tried (by
    its likelihood ratio).
    """
    characters = CharacterModel(letter_sequences(docs, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(characters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, seen = Restorer(shared.value), (Counter(), Counter())

        def rows() -> pa.RecordBatch:
            names = list(seen[0].keys() | seen[1].keys())
            counts = [pa.array([side[f] for f in names], pa.int64()) for side in seen]
            for side in seen:
                side.clear()
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["feature", "clean", "toxic"])

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[label > 0].update({f for w in restorer.words(text.as_py()) for f in word_features(w)})
                seen[label > 0][""] += 1  # counts the documents
                if len(seen[0]) > CACHE_WORDS:
                    yield rows()
        yield rows()

    sample = labelled_documents(docs, labels, label_col, id_col, text_col)
    counts = sample.mapInArrow(count, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist()
    total = counts.where("feature = ''").first()
    n_clean, n_toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    weights = {}
    if n_clean and n_toxic:
        share = n_toxic / (n_clean + n_toxic)
        both = F.col("clean") + F.col("toxic")
        surprise = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
        odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
        tried = counts.where((F.col("feature") != "") & (both >= MIN_DOCUMENTS))
        least = 2 * math.log(max(tried.count(), 2))
        # The lower end of the share's confidence interval at one standard error (Wilson).
        mean = F.col("toxic") / both
        share_found = (mean + 0.5 / both - F.sqrt(mean * (1 - mean) / both + 0.25 / both ** 2)) / (1 + 1 / both)
        telling = tried.where("toxic > 0").withColumns({"surprise": surprise, "odds": odds}).where(
            (share_found > MIN_TOXIC_SHARE) & (F.col("surprise") > least))
        weights = {r["feature"]: r["odds"] for r in telling.orderBy(F.desc("surprise"), "feature").limit(max_features).collect()}
    counts.unpersist()
    model = ToxicityModel(characters, weights)
    found = sample.select(_each_text(model.evidence)("text").alias("evidence")).collect() if weights else []
    model.calibrate([r["evidence"] for r in found] or [0.0] * (n_clean + n_toxic + 1), n_toxic + 0.5)
    return model


def _each_text(value: Callable[[str | None], float]) -> Callable[[Column], Column]:
    """A column function that applies ``value`` to each text."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([value(t.as_py()) for t in texts], pa.float64())

    return run


def toxicity_score(model: ToxicityModel, docs: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that gives its toxicity under ``model``, for every row alike.

    Null and empty texts get the share of toxic documents among the labelled ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _each_text(lambda text: shared.value.score(text))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay as they are."""
    score = toxicity_score(fit_toxicity(docs, labels, id_col=id_col, text_col=text_col), docs)
    return docs.where(score(docs[text_col]) < threshold)
