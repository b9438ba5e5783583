"""Token ids of texts by a ``tokenizers`` file, with every distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Iterable
from functools import cache
from itertools import count
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by a worker before it forgets those that it met only long ago, which bounds its memory.
CACHE_WORDS = 150_000
#: Longer words are encoded each time.
CACHE_LETTERS = 64
#: Words merged in one call of the tokenizer's model.
MERGED_WORDS = 64
#: Byte-level pre-tokenizers always cut before a blank that precedes a word.
WORD_START = re.compile(r" (?=\S)")
#: What counts as white space above.
SPACES = "\t-\r\x1c- \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: They cut before other blanks as well, unless these stand between white space.
INNER_BLANK = f"[{SPACES}] (?:[{SPACES}]|$)"
#: Stands before pieces of a text that don't follow a blank.
JOINED = "\0"
#: Latin letters, and ASCII punctuation without the apostrophe, which may belong to the letters after it.
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:-@\[-`{-~"
#: Pre-tokenizers cut here as well, so that a word is the same with and without a comma.
WORD_END = f"([{LETTERS}])([{SIGNS}])"
#: Latin words and punctuation over one or more lines, and their pre-tokens.
LATIN_LINES = re.compile(rf"{JOINED}?(?:[{LETTERS}]+[{SIGNS}]*|[{SIGNS}]+)(?:\n[{LETTERS}]+[{SIGNS}]*)*")
LATIN_PARTS = re.compile(rf" ?[{LETTERS}]+| ?[{SIGNS}]+|\n|\x01")


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = count(256)
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class WordTokenizer:
    """Encodes texts exactly as the tokenizer encodes them whole, adding no special tokens.

    For byte-level tokenizers texts are cut where the pre-tokenizer cuts as
    well, before blanks and after words, and each distinct piece is encoded
    once. Texts that spell special tokens are encoded whole, and so are all
    texts by any other tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cut = spec["pre_tokenizer"] or {}
        self.special = "|".join(map(re.escape, [JOINED, *(t["content"] for t in spec["added_tokens"])]))
        self.letters = _byte_letters()
        # Bytes 0 and 1 keep words apart when many are merged at once, so no longer token may hold them.
        self.gap, self.end = map(self.tokenizer.token_to_id, self.letters[:2])
        apart = None not in (self.gap, self.end) and not any(
            len(token) > 1 and not {*self.letters[:2]}.isdisjoint(token) for token in spec["model"]["vocab"])
        self.by_word = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and apart
                        and not (cut.get("add_prefix_space") or spec["normalizer"]))
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words not met since the cache was last full

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as packed little-endian integers of ``dtype``; null encodes as empty."""
        texts = [text or "" for text in texts]
        if not self.by_word:
            return list(map(self._whole, texts))
        held = pa.array(texts, pa.large_string())
        special = pc.match_substring_regex(held, self.special)
        odd = pc.and_not(pc.match_substring_regex(held, INNER_BLANK), special)
        plain = pc.invert(pc.or_(special, odd))
        marked = pc.replace_substring_regex(held.filter(plain), WORD_END, rf"\1 {JOINED}\2")
        marked = pc.binary_join_element_wise(pa.scalar(JOINED, pa.large_string()), marked, pa.scalar("", pa.large_string()))
        codes = iter(self._join(pc.split_pattern(marked, " ")))
        cut = [WORD_START.split(JOINED + text) for text in held.filter(odd).to_pylist()]
        odd_codes = iter(self._join(pa.array(cut, pa.list_(pa.large_string()))))
        return [self._whole(text) if is_special else next(odd_codes if is_odd else codes)
                for text, is_special, is_odd in zip(texts, special.to_pylist(), odd.to_pylist())]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _join(self, texts: pa.ListArray) -> list[bytes]:
        """The ids of texts given as lists of pieces, each of which follows a blank or begins with ``JOINED``."""
        pieces = texts.flatten().dictionary_encode()
        codes = self._codes(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(codes), self.dtype), np.fromiter(map(len, codes), np.int64) // self.dtype.itemsize
        # The ids of every piece are copied to where those of the pieces before it end.
        chosen = pieces.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[chosen])))
        shift = (np.cumsum(sizes) - sizes)[chosen] - ends[:-1]
        stream = ids[np.repeat(shift, sizes[chosen]) + np.arange(ends[-1])].tobytes()
        bounds = (ends[texts.offsets.to_numpy()] * self.dtype.itemsize).tolist()
        return [stream[start:end] for start, end in zip(bounds, bounds[1:])]

    def _codes(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces."""
        if len(self.words) > CACHE_WORDS:
            self.older, self.words = self.words, {}
        codes = list(map(self.words.get, pieces))
        new = [at for at, code in enumerate(codes) if code is None]
        latin = []
        for at in new:
            piece = pieces[at]
            if code := self.older.get(piece):
                codes[at] = code
            elif LATIN_LINES.fullmatch(piece):
                latin.append(at)
            else:
                codes[at] = self._whole(piece[1:] if piece.startswith(JOINED) else " " + piece)
        for at, code in zip(latin, self._merge([pieces[at] for at in latin])):
            codes[at] = code
        self.words.update((pieces[at], codes[at]) for at in new if len(pieces[at]) <= CACHE_LETTERS)
        return codes

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that fit ``LATIN_LINES``: their pre-tokens are known, so they go to the model's merges at once."""
        ids = []
        for at in range(0, len(pieces), MERGED_WORDS):
            text = (" " + "\x01 ".join(pieces[at:at + MERGED_WORDS]) + "\x01").replace(" " + JOINED, "")
            spelled = charmap_decode("\0".join(LATIN_PARTS.findall(text)).encode(), "strict", self.letters)[0]
            ids += map(attrgetter("id"), self.tokenizer.model.tokenize(spelled))
        ids = np.array(ids, np.int64)
        ids = ids[ids != self.gap]
        ends = np.flatnonzero(ids == self.end)
        code, size = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
        return [code[start:end] for start, end in zip([0, *((ends + 1) * size).tolist()], (ends * size).tolist())]


@cache
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, which keeps its words from task to task."""
    return WordTokenizer(path)
