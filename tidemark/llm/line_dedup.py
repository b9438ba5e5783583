"""Removal of lines that many sites share.

Menus, notices and copied passages recur across sites. The spread of a line is
the number of distinct sites it stands on, estimated by a HyperLogLog sketch per
line that merges by aggregation. Lines whose estimate is too near the threshold
to tell are counted exactly. Short lines may recur by chance, long ones hardly:
those are copied passages already on two sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import materialize

#: Log2 of a sketch's registers; small sketches hold their few hashes exactly.
SKETCH_BITS = 10
#: Estimates within so many standard errors of the threshold are counted again.
DOUBT = 4
#: A line of more words than this is long.
SHORT_WORDS = 50
#: Thai, Lao, Burmese, Khmer, kana and ideographs: written without blanks, so two signs count as a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: Possessive, so that a word is never split to make up the number.
LONG = rf"^(?:[\s\p{{Z}}]*+(?:[{UNSPACED}]{{1,2}}+\p{{P}}*+|[^\s\p{{Z}}{UNSPACED}]++)){{{SHORT_WORDS + 1}}}"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Names a document's content: repeated rows share it, other texts under the same id don't."""
    return F.xxhash64(docs[id_col], docs[text_col])


def line_places(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """Every line that isn't blank: its hashes, whether it is long, site, document and number."""
    numbered = docs.select(_row_key(docs, id_col, text_col).alias("doc"), docs[id_col].alias("id"),
                           F.coalesce(docs[site_col].cast("string"), F.lit("")).alias("site"), F.posexplode(_lines(docs[text_col])).alias("line", "text"))
    text = F.btrim("text", F.lit(" \t\r"))
    # Two hashes, as 64 bits alone meet by chance among billions of lines.
    return numbered.select("doc", "id", "site", "line", text.alias("text")).where("text <> ''").select(
        F.xxhash64("text").alias("h"), F.hash("text").alias("g"),
        ((F.length("text") > SHORT_WORDS) & F.col("text").rlike(LONG)).alias("long"), "site", "doc", "id", "line")


def widespread_lines(places: DataFrame, min_sites: int, min_sites_long: int) -> DataFrame:
    """Hashes (h, g) of the lines on at least ``min_sites`` distinct sites, or ``min_sites_long`` if long, with their first place (id, doc, line)."""
    error = DOUBT * 1.04 / math.sqrt(1 << SKETCH_BITS)
    sketched = places.groupBy("h", "g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.count("*").alias("places"),
        F.when(F.max("long"), min_sites_long).otherwise(min_sites).alias("least"), F.min(F.struct("id", "doc", "line")).alias("first"))
    # A line has no more sites than places, which spares most lines the exact count.
    likely = materialize(sketched.where((F.col("places") >= F.col("least")) & (F.col("sites") >= F.floor(F.col("least") * (1 - error)))), "line-spread")
    unsure = likely.where(F.col("sites") <= F.ceil(F.col("least") * (1 + error))).select("h", "g")
    counted = places.join(unsure, ["h", "g"], "left_semi").select("h", "g", "site").distinct().groupBy("h", "g").agg(F.count("*").alias("exact"))
    spread = likely.join(counted, ["h", "g"], "left").where(F.coalesce("exact", "sites") >= F.col("least"))
    return spread.select("h", "g", "first")


def remove_widespread_lines(docs: DataFrame, min_sites: int = 3, id_col: str = "doc_id", text_col: str = "text",
                            site_col: str = "source", min_sites_long: int = 2) -> DataFrame:
    """``docs`` without the repeats of lines that stand on at least ``min_sites`` distinct sites.

    For lines of more than 50 words ``min_sites_long`` sites are enough.

    Of each such line the first occurrence stays (smallest id, then line), so
    no content is lost from the corpus. Blanks at a line's ends don't matter,
    and blank lines are left alone. Every row stays, if need be with an empty
    text; a null text stays null. Null sites count as one site. Repeated rows
    are treated alike: they keep or lose the same lines. All columns come back
    unchanged but for the text.
    """
    places = line_places(docs, id_col, text_col, site_col)
    spread = materialize(widespread_lines(places, min_sites, min_sites_long), "line-boilerplate")
    repeats = places.join(spread, ["h", "g"]).where((F.col("doc") != F.col("first.doc")) | (F.col("line") != F.col("first.line")))
    dropped = repeats.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line").alias("__dropped"))
    found = docs.join(dropped, _row_key(docs, id_col, text_col) == dropped["__doc"], "left")
    # Both outer transforms bind a value once for all lines.
    kept = F.transform(F.array(_lines(docs[text_col])), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__dropped")), lambda i: F.get(lines, i)), "\n"))[0]
    text = F.when(F.col("__dropped").isNull(), docs[text_col]).otherwise(kept)
    return found.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))
