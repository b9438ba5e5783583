"""SentencePiece encoding and decoding with work shared between words.

The distinct words of a batch, each with its blank mark, are sorted, so that
words with a common beginning follow each other as in a depth-first walk of
their trie. The forward table of a word holds, for every prefix, the last piece
of the prefix's best segmentation; a word takes over the table of the beginning
it shares with the word before and only extends it.

For byte-pair models a piece can follow another exactly if no merge across
their border comes before the merges that make the two. That leaves one
segmentation per prefix, the one that merging yields.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = "▁"
MARKED_WORD = re.compile(f"{BLANK}+[^{BLANK}]*")
#: Words remembered by a worker before it starts afresh, which bounds its memory.
CACHE_WORDS = 1_000_000
BATCH_ROWS = 256


def default_model_path(name: str = "piece_bpe_32k.model") -> str:
    """A file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceCodec:
    """Encodes as the byte-pair model's own library does, and decodes back to the same text."""

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        normal = [i for i in ids if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {self.library.id_to_piece(i): i for i in normal}
        self.rank = {self.library.id_to_piece(i): -self.library.get_score(i) for i in normal}
        self.bytes = {int(self.library.id_to_piece(i)[3:-1], 16): i for i in ids if self.library.is_byte(i)}
        self.spelled = {i: p.replace(BLANK, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, self.ids))
        self.dtype = np.dtype("<u2" if len(ids) <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        self.borders: dict[tuple[str, str], bool] = {}
        self.halves = {p: h for p in self.ids if (h := self._halves(p)) is not None}

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes a piece last; None if merging its characters doesn't make it."""
        parts, last = list(piece), None
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            at = int(np.argmin(ranks))
            if ranks[at] == np.inf:
                return None
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(last)]
        return last or ("", "")

    def _border_parts(self, piece: str, side: int) -> Iterator[tuple[str, float, float]]:
        """What stands at a piece's border while it is made, with the ranks at which it comes and goes."""
        until = np.inf
        while piece:
            since = self.rank.get(piece, 0.0) if len(piece) > 1 else 0.0
            yield piece, since, until
            piece, until = (self.halves[piece][side] if len(piece) > 1 else ""), since

    def _may_follow(self, left: str, right: str) -> bool:
        for a, a_since, a_until in self._border_parts(left, 1):
            for b, b_since, b_until in self._border_parts(right, 0):
                merge = self.rank.get(a + b)
                # Of equal merges the left one comes first.
                if merge is not None and a_until > max(merge, a_since, b_since) <= b_until:
                    return False
        return True

    def _extend(self, word: str, last: list[str]) -> None:
        """Complete the forward table of a word, given that of one of its prefixes."""
        halves, borders, longest = self.halves, self.borders, self.longest
        for end in range(len(last), len(word) + 1):
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                piece = word[start:end]
                if piece in halves or start == end - 1:
                    fits = borders.get((last[start], piece)) if start else True
                    if fits is None:
                        fits = borders[last[start], piece] = self._may_follow(last[start], piece)
                    if fits:
                        last.append(piece)
                        break

    def _learn(self, words: Iterable[str]) -> None:
        before, last = "", [""]
        for word in sorted(words):
            marked = BLANK + word
            shared = len(os.path.commonprefix((before, marked)))
            del last[shared + 1:]
            self._extend(marked, last)
            ids, end = [], len(marked)
            while end:
                piece = last[end]
                own = self.ids.get(piece)
                ids += [own] if own is not None else [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.words[word] = np.array(ids[::-1], self.dtype).tobytes()
            before = marked

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed little-endian integers of ``dtype``; null encodes as empty."""
        split = [(t or "").replace(BLANK, " ").split(" ") if t else [] for t in texts]
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
            self.borders.clear()
        self._learn(set().union(*split).difference(self.words, ("",)))
        return [b"".join(map(self.words.__getitem__, words)) if "" not in words else self._with_runs(words) for words in split]

    def _with_runs(self, words: list[str]) -> bytes:
        """Encode a text with runs of blanks, which merge among themselves: those parts go to the library."""
        out = []
        for part in MARKED_WORD.findall(BLANK + BLANK.join(words)):
            word = part[1:]
            known = None if not word or word[0] == BLANK else self.words.get(word)
            out.append(known if known is not None else np.array(
                self.library.encode(word.replace(BLANK, " ")) if word else [self.ids[BLANK]], self.dtype).tobytes())
        return b"".join(out)

    def decode(self, code: bytes) -> str:
        """The text of packed ids."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(code, self.dtype).tolist()))[1:].decode("utf-8", "replace")


@cache
def _worker_codec(path: str) -> PieceCodec:
    """One codec per worker process, which keeps its words from task to task."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: (id, n_tokens, ids, exact), one row per input row.

    ``ids`` holds packed little-endian unsigned 32-bit integers without
    special tokens. ``exact`` tells whether decoding gives the text back; only
    texts that hold the blank mark itself don't, as the model writes blanks so.
    Null and empty texts have no tokens. Other columns are ignored.
    """
    path = model_path or default_model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(path)
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                texts = batch.column(1).to_pylist()
                codes = codec.encode(texts)
                exact = [codec.decode(code) == (text or "") for code, text in zip(codes, texts)]
                wide = [np.frombuffer(code, codec.dtype).astype("<u4").tobytes() for code in codes]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(w) // 4 for w in wide], pa.int64()), pa.array(wide, pa.binary()),
                                                  pa.array(exact)], ["id", "n_tokens", "ids", "exact"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("exact", T.BooleanType())]))


def decode_pieces(coded: DataFrame, model_path: str | None = None) -> DataFrame:
    """The texts (id, text) of what ``encode_pieces`` returned."""
    path = model_path or default_model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(path)
        for batch in batches:
            texts = [codec.decode(np.frombuffer(code.as_py(), "<u4").astype(codec.dtype).tobytes()) for code in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return coded.select("id", "ids").mapInArrow(run, T.StructType([coded.schema["id"], T.StructField("text", T.StringType())]))
