"""Token ids of whole texts, computed inside Spark tasks.

Many tokenizers drop white space and never join text across it.  For these, a
text's ids are the ids of its words in order, so each distinct word needs one
tokenizer call per worker and the rest is a table look-up.  Where the tokenizer
also splits letters from ASCII punctuation, a word that ends in punctuation is
looked up in two parts.  For any other tokenizer the whole text is encoded in one
call.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
# Words remembered during a task: two generations of this many, some 40 MB each.
REMEMBERED_WORDS = 150_000
UNKNOWN = "\0"
_TAIL = string.punctuation + string.digits


def tokenizer_text(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Contents of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def without_limits(text: str) -> Tokenizer:
    """A tokenizer that neither truncates nor pads."""
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class LetterTable(dict):
    """Maps a letter to the way the tokenizer's model spells it, for ``str.translate``.

    Letters that the tokenizer turns into more than one piece, or that may combine
    with the letter before them, map to ``UNKNOWN``.
    """

    def __init__(self, pieces: Callable[[str], list[str]]):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, code: int) -> str:
        found = self.pieces(chr(code))
        combines = 0x1100 <= code <= 0x11FF
        self[code] = found[0] if len(found) == 1 and not combines else UNKNOWN
        return self[code]


class TextEncoder(dict):
    """Maps a word's UTF-8 bytes to its packed ids; remembers a bounded number of words."""

    def __init__(self, text: str):
        super().__init__()
        self.tokenizer = without_limits(text)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        probes = ("a b", "a \n\t b", "it 's 5 6 !", "\r\x0b\x0ca b ")
        self.by_word = all(
            self._encode(p) == b"".join(self._encode(w) for w in p.split()) for p in probes
        )
        self.letters = LetterTable(self._pieces)
        stem = string.ascii_lowercase
        self.splits_tail = self.by_word and all(
            self._pieces(stem + c + end)[0] == stem for c in _TAIL for end in ("", "s", "!")
        )

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model is asked to encode for a text."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [piece for piece, _ in split.pre_tokenize_str(text)] if split else [text]

    def _encode(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if self.splits_tail:
            stem = text.rstrip(_TAIL)
            if stem.isalpha():
                if len(stem) < len(text):
                    at = len(stem.encode("utf-8"))
                    return self[word[:at]] + self[word[at:]]
                piece = text.translate(self.letters)
                if UNKNOWN not in piece:
                    return pack_ids([token.id for token in self.model.tokenize(piece)])
        return self._encode(text)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._learn(word)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Give back the memory of the words learned; for the end of a task, as workers live on."""
        self.clear()
        self.older = {}

    def ids(self, text: bytes | None) -> bytes:
        """Packed ids of a whole text (``None`` counts as empty)."""
        if not text:
            return b""
        if not self.by_word:
            return self._encode(text.decode("utf-8"))
        # bytes.split() divides at space and \t to \r only, where ids never join.
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def encoder_of(text: str) -> TextEncoder:
    """The worker's encoder, kept between tasks so that the tokenizer is built once."""
    return TextEncoder(text)


class SharedTokenizer:
    """A tokenizer file read once by the driver and sent to the workers (a few MB)."""

    def __init__(self, spark: SparkSession, folder: str | None = None, name: str = WORD_VOCABULARY):
        self._text = spark.sparkContext.broadcast(tokenizer_text(folder, name))

    def encoder(self) -> TextEncoder:
        return encoder_of(self._text.value)
