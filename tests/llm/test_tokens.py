"""Encoders, counters and packing against the tokenizer libraries."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from tidemark.llm.packing import CAPACITY, WordTokenizer, cuts, pack
from tidemark.llm.sentence_pieces import PieceCodec, token_ids, token_text
from tidemark.llm.word_pieces import piece_counter, token_count

ALPHABET = "aBcdeinorstuvm'll    \n\t▁éñüßΣσİ́̌0123.,!?😀中ﬁ\x00\x85<|endoftext|>"


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def pieces(folder):
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return file.read()


def random_texts(n):
    rng = random.Random(11)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(30))) for _ in range(n)]
    return texts + ["", " ", "x" * 3000, "I'LL", " " * 40 + "a", "a" + " " * 37]


def test_piece_codec_equals_the_library(pieces):
    codec, library = PieceCodec(pieces), SentencePieceProcessor(model_proto=pieces)
    for text in random_texts(4000):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert codec.encode(text).tolist() == ids, text
        assert codec.decode(np.array(ids)) == library.decode(ids), text


def test_word_tokenizer_equals_the_library(folder):
    with open(f"{folder}/word_bpe_49k.json", "rb") as file:
        own = WordTokenizer(file.read(), limit=2000)
    for text in random_texts(4000):
        assert own.encode(text, 2).tolist() == [*own.tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_a_special_token_in_capitals_is_plain_text(folder):
    with open(f"{folder}/word_bpe_49k.json", "rb") as file:
        own = WordTokenizer(file.read())
    for text in ("<|ENDOFTEXT|> A", "A<|endoftext|>B", "a\U000323b6b"):
        assert own.encode(text, 2).tolist() == [*own.tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_frequent_words_are_encoded_once(folder):
    with open(f"{folder}/word_bpe_49k.json", "rb") as file:
        own = WordTokenizer(file.read(), limit=100)
    encoded, pieces = Counter(), own.pieces
    own.pieces = lambda word: encoded.update([word]) or pieces(word)
    letters = "abcdefghij"
    for first in letters:
        texts = [f"Common, {first}{second}{third} common" for second in letters for third in letters]
        coded = own.encode_all(pa.array([*texts, None]), 2)
        for text, ids in zip([*texts, ""], coded, strict=True):
            assert ids.tolist() == [*own.tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert len(encoded) > 1000 and encoded["common"] == 1
    assert len(own) < 300


def test_piece_counts_equal_greedy_word_pieces(pieces):
    counter, library = piece_counter(pieces), SentencePieceProcessor(model_proto=pieces)
    names = [library.id_to_piece(i) for i in range(259, library.vocab_size())]
    vocabulary = {name if name.startswith("▁") else f"##{name}": i for i, name in enumerate(names, 1)} | {"[UNK]": 0}
    greedy = WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10_000, continuing_subword_prefix="##")
    for word in {word for text in random_texts(4000) for word in text.split()}:
        assert counter.count(f"▁{word}") == len(greedy.tokenize(f"▁{word}")), word


def test_columns_take_null_and_empty_texts(spark, pieces):
    docs = spark.createDataFrame([(None,), ("",), (" a\n",)], "text string")
    rows = docs.select(token_ids("text", pieces).alias("ids"), token_count("text", pieces).alias("n")).withColumn(
        "back", token_text("ids", pieces)
    ).collect()
    assert [(r.ids[0], r.ids[-1], r.back) for r in rows] == [(1, 2, ""), (1, 2, ""), (1, 2, " a\n")]
    assert [r.n for r in rows] == [0, 0, 1]


def test_cuts_cover_every_length():
    for length in range(1, 3 * CAPACITY, 7):
        assert sum(cuts(length)) == length and all(0 < piece <= CAPACITY for piece in cuts(length))


def test_packing_places_every_token_once(spark, folder, sf0001):
    path = f"{folder}/word_bpe_49k.json"
    sample = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    rows = [*sample, (9001, None), (9002, ""), (9003, "long text " * 9000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, length string")
    packed = pack(docs, path).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    for places in sequences.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= CAPACITY
    assert sum(r.length for r in packed) > 0.95 * CAPACITY * len(sequences)

    library = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        parts = sorted(documents[doc_id], key=lambda r: r.start)
        assert [i for r in parts for i in np.frombuffer(r.ids, np.uint16)] == ids
        for r in parts:
            piece = np.array(ids[r.start : r.start + r.length], "<u4")
            assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids))


def test_packing_an_empty_table(spark, folder):
    assert pack(spark.createDataFrame([], "doc_id bigint, text string"), f"{folder}/word_bpe_49k.json").count() == 0
