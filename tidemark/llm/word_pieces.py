"""Word-piece token counts in one pass over each word.

Greedy longest-match tokenization normally restarts after every piece. Here the
vocabulary is a trie whose nodes have failure links: where no child fits, the
link leads to the node that remains after the longest pieces are split off, and
a stored number says how many pieces that were. Every character is read once,
and no piece is ever built.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"


class PieceCounter(dict):
    """Counts the greedy pieces of words; as a dict it maps words to counts and remembers them.

    Words start with a mark. Pieces with a mark begin words, all others go on.
    A word with a part that no piece covers counts as one unknown token.
    """

    def __init__(self, pieces: list[str], limit: int = 500_000):
        super().__init__()
        self.limit = limit
        # Node 0 starts words, node 1 continues them.
        self.children: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        parent = [(0, ""), (0, "")]
        for piece in pieces:
            node = 0 if piece.startswith(MARK) else 1
            for char in piece:
                child = self.children[node].get(char)
                if child is None:
                    child = len(ends)
                    self.children[node][char] = child
                    self.children.append({})
                    ends.append(False)
                    parent.append((node, char))
                node = child
            ends[node] = True
        self.link: list[int] = [-1] * len(ends)
        self.popped = [0] * len(ends)
        level = [*self.children[0].values(), *self.children[1].values()]
        while level:
            for node in level:
                if ends[node]:
                    self.link[node], self.popped[node] = 1, 1
                    continue
                above, char = parent[node]
                at, popped = self.link[above], self.popped[above]
                while at >= 0 and char not in self.children[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.children[at][char], popped
            level = [child for node in level for child in self.children[node].values()]

    def count(self, word: str) -> int:
        """Number of greedy pieces of a marked word."""
        children, link, popped = self.children, self.link, self.popped
        node, total = 0, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = child
        while node != 1:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.count(MARK + word)
        return value


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter over the vocabulary of a SentencePiece model's content, built once per Python process."""
    sp = SentencePieceProcessor(model_proto=model)
    special = {i for i in range(sp.vocab_size()) if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)}
    return PieceCounter([sp.id_to_piece(i) for i in range(sp.vocab_size()) if i not in special])


def token_count(text: str | Column, model: bytes) -> Column:
    """Number of greedy word-piece tokens of a text column; 0 for NULL and for texts without words."""

    def count(values: pd.Series) -> pd.Series:
        counts = piece_counter(model).__getitem__
        return pd.Series([sum(map(counts, value.split())) if value else 0 for value in values], dtype="int64")

    return F.pandas_udf(count, "bigint")(text)
