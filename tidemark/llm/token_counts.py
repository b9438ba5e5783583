"""Token counts of texts: batches of even size are encoded, and only lengths leave the task.

Long texts are cut where the tokenizer itself always cuts, so that no single
call holds the tokens of more than a batch, and the counts of the parts add up
to that of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import text_bytes
from tidemark.llm.tokens import default_tokenizer_path

#: Characters after which a text is cut at the next safe place.
PART_CHARS = 1 << 16
#: Characters encoded by one call.
BATCH_CHARS = 1 << 19
#: A blank before a word starts a pre-token of byte-level tokenizers.
BYTE_LEVEL_CUT = re.compile(r" (?=\S)")
#: A single blank between words; sentencepiece puts one before each part itself.
PIECE_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


class TokenCounter:
    """Counts tokens as the file's own library does: ``tokenizers`` for .json, ``sentencepiece`` for .model.

    Special tokens are neither added nor, where a text spells one, treated
    otherwise than by the library's defaults.
    """

    def __init__(self, path: str) -> None:
        self.cut: re.Pattern[str] | None = None
        self.skip = 0  # characters dropped at a cut
        self.lengths: Callable[[list[str]], list[int]]
        if path.endswith(".model"):
            self._load_pieces(path)
        else:
            self._load_tokenizer(path)

    def _load_tokenizer(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.lengths = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cut = spec["pre_tokenizer"] or {}
        joined = any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec["added_tokens"])
        if cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not (cut.get("add_prefix_space") or spec["normalizer"] or joined):
            self.cut = BYTE_LEVEL_CUT

    def _load_pieces(self, path: str) -> None:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.lengths = lambda texts: list(map(len, library.encode(texts, num_threads=1)))
        crossing = any("▁" in library.id_to_piece(i).lstrip("▁") for i in range(library.get_piece_size()))
        if not crossing and library.encode("a b") == library.encode("a") + library.encode("b"):
            self.cut, self.skip = PIECE_CUT, 1

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts whose tokens together are its own."""
        start = 0
        while self.cut and len(text) - start > PART_CHARS:
            found = self.cut.search(text, start + PART_CHARS)
            if not found:
                break
            yield text[start:found.start()]
            start = found.start() + self.skip
        yield text[start:]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        counts = np.zeros(len(texts), np.int64)
        owners: list[int] = []
        held: list[str] = []
        size = 0
        for row, text in enumerate(texts):
            for part in self.parts(text or ""):
                owners.append(row)
                held.append(part)
                size += len(part)
                if size >= BATCH_CHARS:
                    np.add.at(counts, owners, self.lengths(held))
                    owners, held, size = [], [], 0
        if held:
            np.add.at(counts, owners, self.lengths(held))
        return counts


@cache
def worker_counter(path: str) -> TokenCounter:
    """One counter per worker process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: id, n_bytes (UTF-8) and n_tokens.

    Null and empty texts have no bytes and no tokens. Every row is counted,
    repeated ones and those with a null id as well; other columns are ignored;
    an empty table gives an empty result.
    """
    path = tokenizer_path or default_tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(path)
        for batch in batches:
            texts = batch.column(1)
            counts = counter.count(texts.to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_bytes(texts)), pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]))
