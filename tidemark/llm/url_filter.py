"""URL filter: allow and block rules, and a character model for URLs that no rule covers.

The URLs that the rules allow and those they block train one variable-order
Markov model of characters each. A URL without a rule is blocked when its
length-normalised log-likelihood is enough higher under the blocked model; how
much is calibrated on URLs with a rule that the models were not trained on.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tables import materialize

START, END = "\x02", "\x03"
#: Characters taken as equally likely before any are seen.
ALPHABET = 256


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host and its subdomains, for paths that start with the rule's: ``example.com/en/``."""

    prefix: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.prefix.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What stands between the host and the query, fragment or end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _model_text(url: Column) -> Column:
    """The whole URL as the models read it: scheme and host in lower case, every digit as 0; empty for null."""
    at = F.instr(url, "://")
    head = F.when(at > 0, at + 2 + F.length(url_host(url))).otherwise(0)
    text = F.concat(F.translate(F.substring(url, F.lit(1), head), string.ascii_uppercase, string.ascii_lowercase),
                    F.substring(url, head + 1, F.length(url)))
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[0-9]", "0")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url",
               context: int = 4, false_rejects: float = 0.01) -> DataFrame:
    """Judge every URL by the longest rule that fits it, else by the character models.

    Returns (id, host, path, rule, allowed, score), one row per input row;
    ``rule`` is null where the models decided, and ``score`` (accepted minus
    rejected mean log-likelihood per character) is null where a rule did. The
    models keep all but ``false_rejects`` of held-out accepted URLs, and never
    block a URL that looks more like the accepted ones. They read the whole URL,
    query and fragment included; digits count as one character. Null URLs and those without ``://`` have an empty host and path.
    Without accepted or without blocked URLs, that model is uniform. Other
    columns are ignored; an empty table gives an empty result.
    """
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                         _model_text(F.col(url_col)).alias("text"))
    rule = allow = F.lit(None)
    for one in sorted(rules, key=lambda r: len(r.prefix)):  # the last, longest one is asked first
        fits = one.fits(F.col("host"), F.col("path"))
        rule, allow = F.when(fits, one.prefix).otherwise(rule), F.when(fits, one.allow).otherwise(allow)
    judged = parts.withColumns({"rule": rule.cast("string"), "by_rule": allow.cast("boolean")})
    texts = materialize(judged.groupBy("text").agg(F.count_if("by_rule").alias("accepted"), F.count_if(~F.col("by_rule")).alias("rejected")),
                        "url-texts")
    scores = materialize(score_texts(texts, context), "url-scores")
    held_out = scores.where(_held_out() & (F.col("accepted") > 0)).agg(F.percentile_approx("score", false_rejects, 100_000)).first()[0]
    threshold = min(held_out or 0.0, 0.0)
    found = judged.join(scores.select("text", "score"), "text", "left")
    score = F.when(F.col("rule").isNull(), F.col("score"))
    return found.select("id", "host", "path", "rule", F.coalesce("by_rule", F.col("score") >= threshold).alias("allowed"), score.alias("score"))


def _held_out() -> Column:
    """A fifth of the texts calibrates the models and doesn't train them."""
    return F.pmod(F.xxhash64("text"), F.lit(5)) == 0


def score_texts(texts: DataFrame, context: int) -> DataFrame:
    """``texts`` (text, accepted, rejected: how often each was) with the mean log-likelihood difference per character."""
    length = context + 1
    padded = F.concat(F.lit(START * context), "text", F.lit(END))
    # The outer transform binds the characters once for all positions.
    grams = F.transform(F.array(F.split(padded, "")), lambda chars: F.transform(
        F.sequence(F.lit(1), F.size(chars) - context), lambda i: F.array_join(F.slice(chars, i, length), "")))
    placed = texts.select("text", "accepted", "rejected", F.explode(F.flatten(grams)).alias("gram"))
    train = F.when(~_held_out(), 1).otherwise(0)
    counts = materialize(placed.groupBy("gram").agg(F.sum(F.col("accepted") * train).alias("accepted"),
                                                    F.sum(F.col("rejected") * train).alias("rejected")), "url-grams")
    ratios = gram_probabilities(counts, length).select("gram", (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))
    mean = placed.select("text", "gram").join(ratios, "gram").groupBy("text").agg(F.avg("ratio").alias("score"))
    return texts.join(mean, "text")


def gram_probabilities(counts: DataFrame, length: int) -> DataFrame:
    """The probability of each gram's last character after the others, under both models.

    Each context's estimate is smoothed with that of the next shorter context, by
    as many imagined occurrences as it has distinct successors (Witten-Bell), so
    a context counts as far as it was seen.
    """
    shorter = None
    for n in range(1, length + 1):
        tail = F.right("gram", F.lit(n))
        level = counts.groupBy(tail.alias("gram")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        before = Window.partitionBy(F.left("gram", F.lit(n - 1)))  # as many rows as the context has successors
        if shorter is None:
            level = level.withColumns({"q_accepted": F.lit(1 / ALPHABET), "q_rejected": F.lit(1 / ALPHABET)})
        else:
            level = level.withColumn("tail", F.right("gram", F.lit(n - 1))).join(shorter, "tail")
        smoothed = []
        for side in ("accepted", "rejected"):
            kinds, total = F.count_if(F.col(side) > 0).over(before), F.sum(side).over(before)
            smoothed.append(F.when(total > 0, (F.col(side) + kinds * F.col(f"q_{side}")) / (total + kinds))
                            .otherwise(F.col(f"q_{side}")).alias(f"p_{side}"))
        level = level.select("gram", *smoothed)
        shorter = level.toDF("tail", "q_accepted", "q_rejected")
    return level
