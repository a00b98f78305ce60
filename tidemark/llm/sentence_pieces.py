"""SentencePiece BPE encoding and decoding by longest matches with backtracking.

Instead of merging pair after pair, a word is covered from the left with the
longest vocabulary pieces. Two neighbours may stand together only if merging
their joined text again gives exactly these two pieces; if no piece fits, the
last one is taken back and shortened, and positions that cannot be continued
are marked so that none is tried twice. The result is the piece sequence that
the merge rules give, in time linear in the word's length.

No piece of the vocabulary holds a word mark after another character, so words
are encoded independently and repeated words cost one dictionary lookup.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceCodec(dict):
    """Encoder and decoder of one model; as a dict it maps words, without their first mark, to packed ids."""

    def __init__(self, model: bytes, limit: int = 500_000):
        super().__init__()
        self.limit = limit
        sp = SentencePieceProcessor(model_proto=model)
        size = sp.vocab_size()
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.texts = [b""] * size
        self.matches = ahocorasick.Automaton()
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.texts[i] = bytes([value])
            elif sp.is_unknown(i):
                self.texts[i] = " ⁇ ".encode()
            elif not sp.is_control(i):
                if MARK in piece.lstrip(MARK):
                    raise ValueError(f"piece {i} crosses a word start; words cannot be encoded one by one")
                self.ids[piece] = i
                self.scores[piece] = sp.get_score(i)
                self.texts[i] = piece.replace(MARK, " ").encode()
                self.matches.add_word(piece, len(piece))
        # The next shorter piece that starts the same way.
        self.shorter = {
            piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), None) for piece in self.ids
        }
        self.worded = frozenset(self.ids.values())
        self.matches.make_automaton()
        self.last_merge = lru_cache(maxsize=size)(lambda piece: self.merge(piece)[1])
        self.fits = lru_cache(maxsize=400_000)(self._fits)

    def merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Pieces of a short text by the merge rules, and the two parts merged last.

        The best-scored pair merges first, the leftmost of equals.
        """
        parts, last = list(text), None
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts, last
            last = parts[at], parts[at + 1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` apart.

        Takes back the merges next to the border, latest first. If the parts
        that touched at some moment could have merged before the merge just
        taken back, they would have.
        """
        undone, from_right = float("-inf"), False
        while True:
            joint = self.scores.get(left + right)
            if joint is not None and (joint > undone or (from_right and joint == undone)):
                return False
            left_score = self.scores[left] if len(left) > 1 else float("inf")
            right_score = self.scores[right] if len(right) > 1 else float("inf")
            if left_score == right_score == float("inf"):
                return True
            from_right = right_score <= left_score
            if from_right:
                undone, right = right_score, self.last_merge(right)[0]
            else:
                undone, left = left_score, self.last_merge(left)[1]

    def pieces(self, word: str) -> list[str]:
        """The pieces of one word; a character outside the vocabulary is a piece of its own."""
        n, fits, shorter = len(word), self.fits, self.shorter
        longest = [1] * n  # of the pieces that start at each position
        for last, size in self.matches.iter(word):
            longest[last - size + 1] = size
        dead = bytearray(n + 1)
        taken: list[str] = []
        at, piece = 0, word[: longest[0]]
        while True:
            stop = at + len(piece)
            if not dead[stop] and (not taken or fits(taken[-1], piece)):
                taken.append(piece)
                if stop == n:
                    return taken
                at, piece = stop, word[stop : stop + longest[stop]]
                continue
            piece = shorter.get(piece)
            while piece is None:
                dead[at] = 1
                piece = taken.pop()
                at -= len(piece)
                piece = shorter.get(piece)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        out = array("i")
        for piece in self.pieces(MARK + word):
            known = self.ids.get(piece)
            if known is None:
                out.extend(self.byte_ids[b] for b in piece.encode())
            else:
                out.append(known)
        packed = self[word] = out.tobytes()
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text between the begin and end ids."""
        words = text.split(" ") if text else ()
        if "" in words or (text and MARK in text):
            words = [word[1:] for word in _WORD.findall(MARK + text.replace(" ", MARK))]
        edge = array("i", [self.begin]).tobytes(), array("i", [self.end]).tobytes()
        return np.frombuffer(b"".join((edge[0], *map(self.__getitem__, words), edge[1])), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of an id sequence, begin and end ids left out.

        Bytes that form no character become U+FFFD, one each.
        """
        ids = ids.tolist()
        joined = b"".join(map(self.texts.__getitem__, ids))
        first = next((i for i in ids if self.texts[i]), None)
        if joined[:1] == b" " and first in self.worded:
            joined = joined[1:]
        try:
            return joined.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", joined.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model file's content, built once per Python process."""
    return PieceCodec(model)


def read_model(docs: DataFrame, path: str) -> bytes:
    """Content of a model file, read by Spark so that any of its file systems will do."""
    url = path if "://" in path else f"file://{path}"
    return bytes(docs.sparkSession.read.format("binaryFile").load(url).select("content").first()[0])


def token_ids(text: str | Column, model: bytes) -> Column:
    """Ids of a text column as ``array<int>``, begin and end ids included; NULL encodes like an empty text."""

    def encode(values: pd.Series) -> pd.Series:
        return values.map(codec(model).encode, na_action=None)

    return F.pandas_udf(encode, "array<int>")(text)


def token_text(ids: str | Column, model: bytes) -> Column:
    """The text that a column of id arrays stands for; NULL stays NULL."""

    def decode(values: pd.Series) -> pd.Series:
        return values.map(codec(model).decode, na_action="ignore")

    return F.pandas_udf(decode, "string")(ids)
