"""Harmonic packing of tokenized documents into fixed-length training sequences.

A document's token sequence is cut into pieces whose lengths are reciprocal
fractions of the capacity: half a sequence, a third, a quarter and so on, down
to a short tail that stays whole. A sequence of one class takes a fixed number
of pieces of the same length, so every worker fills its own sequences without
looking at the others, in one pass and with bounded memory. What is left over
(fewer pieces per class and worker than a sequence takes) is dealt out again by
class; the few pieces that remain after that are placed first-fit, longest
first, in a single small task.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise
from operator import attrgetter
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.sentence_pieces import read_model
from tidemark.session import materialize

CAPACITY = 4096
# Tails up to this length are not cut further.
SHORT = 64
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
SCHEMA = pa.schema([(c.split()[0], pa.int64() if c.endswith("bigint") else pa.binary()) for c in PIECES.split(", ")])


# Loose accents and special tokens. Lower-casing A-Z first could change how the ones combine or make one of the
# others; what holds them is left to the tokenizer as it is.
ODD = r"\pM|<\|"
# Longer stretches without white space are not remembered.
LONGEST = 64
ID = attrgetter("id")


class ByteLetters(dict):
    """For ``str.translate``: the letters that stand for a character's bytes in the vocabulary."""

    def __missing__(self, char: int) -> str:
        letters = self[char] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(char))[0][0]
        return letters


class WordTokenizer(dict):
    """Token ids of whole texts, remembering what it has encoded.

    For tokenizers that drop white space, lower-case, split words by a pattern
    and spell them in bytes: words are then independent. As a dict it maps words,
    and whatever stands between white space, to packed ids. Beyond ``limit``
    entries it only keeps those of the latest texts, which hold the frequent words.
    """

    def __init__(self, model: bytes, limit: int = 600_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.pieces = self.tokenizer.model.tokenize
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.pattern = regex.compile(json.loads(model)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.odd = regex.compile(ODD)
        self.letters = ByteLetters()

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha() and chunk == chunk.lower() and is_normalized("NFC", chunk):
            value = self._word(chunk)
        elif not (text := self.normalize(chunk)).isprintable() or self.odd.search(text):
            value = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, np.uint32).tobytes()
        else:
            words = self.pattern.findall(text)
            value = self._word(text) if words == [text] else b"".join([self[word] for word in words])
        if len(chunk) <= LONGEST:
            self[chunk] = value
        return value

    def _word(self, word: str) -> bytes:
        return array("I", map(ID, self.pieces(word.translate(self.letters)))).tobytes()

    def encode_all(self, texts: pa.Array, last: int) -> list[np.ndarray]:
        """All ids of each text, then the id ``last``. Every distinct word is looked up once."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, ODD), texts, pc.ascii_lower(texts)))
        coded = split.flatten().dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = [self[chunk] for chunk in chunks]
        if len(self) > self.limit:
            self.clear()
            self.update((chunk, ids) for chunk, ids in zip(chunks, packed) if len(chunk) <= LONGEST)
        packed.append(np.array([last], np.uint32).tobytes())
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        order = np.insert(coded.indices.to_numpy(), ends, len(chunks))
        _, offsets, ids = pa.array(packed, pa.large_binary()).take(pa.array(order)).buffers()
        stops = np.frombuffer(offsets, np.int64)[ends + np.arange(1, len(ends) + 1)] // 4
        return np.split(np.frombuffer(ids, np.uint32, stops[-1]), stops[:-1])

    def encode(self, text: str | None, last: int) -> np.ndarray:
        """All ids of a text, then the id ``last``."""
        return self.encode_all(pa.array([text], pa.string()), last)[0]


@lru_cache(maxsize=2)
def word_tokenizer(model: bytes) -> WordTokenizer:
    """The encoder of a tokenizer file's content, built once per Python process."""
    return WordTokenizer(model)


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of a document's pieces: whole sequences, reciprocal fractions of one, a short tail."""
    out = [capacity] * (length // capacity)
    rest = length % capacity
    while rest > SHORT:
        piece = capacity // -(-capacity // rest)
        out.append(piece)
        rest -= piece
    return out + [rest] * (rest > 0)


def _fill(pieces: Iterator[tuple], first_id: int, capacity: int, close: bool) -> Iterator[tuple]:
    """Give pieces a sequence and an offset as soon as their class has filled one.

    ``close`` also places the pieces that are left at the end, first-fit with
    the longest first; otherwise they come out without a sequence.
    """
    waiting: dict[int, list[tuple]] = defaultdict(list)
    sequence = first_id
    for piece in pieces:
        length = piece[2]
        waiting[length].append(piece)
        if len(waiting[length]) == capacity // length:
            for i, full in enumerate(waiting.pop(length)):
                yield (*full[:5], sequence, i * length, full[7])
            sequence += 1
    left = [piece for length in sorted(waiting, reverse=True) for piece in waiting[length]]
    if not close:
        yield from left
        return
    used: list[int] = []
    for piece in left:
        at = next((i for i, n in enumerate(used) if n + piece[2] <= capacity), len(used))
        if at == len(used):
            used.append(0)
        yield (*piece[:5], sequence + at, used[at], piece[7])
        used[at] += piece[2]


def _parts(batch: pa.RecordBatch, size: int = 2**24) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text, so that encoding needs little memory at a time."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64) // size
    for start, stop in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]):
        yield batch.slice(start, stop - start)


def _batches(rows: Iterator[tuple], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*batch), SCHEMA.types)], schema=SCHEMA)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Each document is its ids followed by ``end_id``. Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids), ``doc_tokens``, ``sequence_id``,
    ``offset`` and, with ``keep_ids``, ``ids``: the token ids as little-endian
    16-bit integers when the vocabulary allows, else 32-bit. A NULL or empty
    text is the end id alone; a NULL or repeated ``doc_id`` is carried along.
    Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(docs, tokenizer_path))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = word_tokenizer(model.value)
        width = np.uint16 if encoder.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        for batch in (part for whole in batches for part in _parts(whole)):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text"), end_id)):
                start = 0
                for length in cuts(len(ids), capacity):
                    part = ids[start : start + length]
                    packed = part.astype(width).tobytes() if keep_ids else None
                    yield doc_id, start, length, zlib.crc32(part.tobytes()), len(ids), None, None, packed
                    start += length

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_fill(documents(batches), TaskContext.get().partitionId() << 32, capacity, False))

    def again(stage: int, close: bool):
        def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            return _batches(_fill(pieces, stage << 60 | TaskContext.get().partitionId() << 32, capacity, close))

        return refill

    first = materialize(docs.select("doc_id", "text").mapInArrow(worker, PIECES))
    second = materialize(first.filter("sequence_id IS NULL").repartition("length").mapInArrow(again(1, False), PIECES))
    last = second.filter("sequence_id IS NULL").coalesce(1).mapInArrow(again(2, True), PIECES)
    placed = first.filter("sequence_id IS NOT NULL").unionByName(second.filter("sequence_id IS NOT NULL")).unionByName(last)
    return placed if keep_ids else placed.drop("ids")
