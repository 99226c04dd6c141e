"""Tokenization and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from serieslake.llm.binary_output import best_fit, pack_matrices, unpack_matrices
from serieslake.llm.bpe_transducer import Transducer, decode_ids, decode_stream, encode_text, read_ranks, round_trip, vocabulary
from serieslake.llm.chunks import BYTE_LEVEL_PATTERN, cut_words, piece_of
from serieslake.llm.packing import pack_documents
from serieslake.llm.token_bytes import word_tokenizer
from serieslake.llm.token_counts import count_tokens

LETTERS = " \n\t\r\x1c\x85\xa0ab'strevlmdABé中🎉é12½!?.,-—ΣσİK"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts() -> list[str | None]:
    """Made-up texts: random characters, long runs and special strings."""
    rng = random.Random(5)
    made = ["".join(rng.choices(LETTERS, k=rng.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "\n\n\nb", "a \n b", "x<|endoftext|> y", "ab" * 3000, "a" * 5000, "=-" * 700, " " * 900, "the word " * 4000, *made, *made[:9]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, -i, "x") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, length long, ids string").repartition(3)


@pytest.fixture(scope="module")
def tiktoken_ids():
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [own.encode_ordinary(text or "") for text in odd_texts()]


def test_pieces_make_up_the_text():
    for text in odd_texts():
        assert "".join(map(piece_of, cut_words(text or ""))) == (text or "")


def test_encode_and_decode(docs, tiktoken_ids):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", "text", encode_text(F.col("text"), path).alias("tokens"))
    rows = encoded.select("*", decode_ids(F.col("tokens"), path).alias("back")).collect()
    assert len(rows) == len(tiktoken_ids)
    for row in rows:
        assert row.tokens == tiktoken_ids[row.doc_id]
        assert row.back == (row.text or "")
    for row in docs.select("doc_id", "text", round_trip(F.col("text"), path).alias("both")).collect():
        assert (row.both.ids, row.both.text) == (tiktoken_ids[row.doc_id], row.text or "")


def test_transducer_writes_tokens_of_long_pieces_early():
    transducer = Transducer({bytes([i]): i for i in range(256)} | {b"ab": 256, b"abab": 257, b"ba": 258})
    assert transducer.encode(b"ab" * 5001) == [257] * 2500 + [256]


def test_decoding_joins_characters_split_over_tokens():
    tokens = pa.array([bytes([i]) for i in range(256)] + [None], pa.binary())
    parts = [np.array([byte]) for byte in "é中🎉".encode()]
    assert [*decode_stream(parts, tokens)] == ["", "é", "", "", "中", "", "", "", "🎉", ""]
    assert "".join(decode_stream([np.array([97, 255])], tokens)) == "a�"
    with pytest.raises(ValueError, match="no token"):
        list(decode_stream([np.array([256])], tokens))


def test_token_counts(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in count_tokens(docs, path, limit=50).join(docs.select("doc_id", "text"), "doc_id").collect():
        wanted = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (wanted, len((row.text or "").encode()), wanted > 50)


def test_word_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text, ids in zip(odd_texts(), word_tokenizer(path)(odd_texts()), strict=True):
        assert np.frombuffer(b"".join(ids), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, window=256).toPandas()
    for doc_id, text in enumerate(odd_texts()):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() in {1 << bit for bit in range(9)}


def test_matrices_round_trip(docs, tiktoken_ids):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    packed = pack_matrices(docs, path, 50256, window=256)
    rows = packed.collect()
    for row in rows:
        lengths = np.diff([*row.segment_ends, 256])
        assert len(row.ids) == 4 * 256 and row.segment_ends[-1] == row.n_tokens
        assert np.frombuffer(row.position_ids, "<u4").tolist() == [i for n in lengths for i in range(n)]
    back = unpack_matrices(packed).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in back.groupby("doc_id"):
        assert np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist() == tiktoken_ids[doc_id] + [50256]
    assert back.doc_id.nunique() == len(tiktoken_ids)


def test_best_fit_matches_a_plain_search():
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(400)]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - length)
    packed = best_fit(lengths, 100)
    assert sorted(100 - sum(lengths[i] for i in own) for own in packed) == sorted(rooms)
    assert sorted(i for own in packed for i in own) == list(range(400))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert pack_matrices(none, tokenizer_file("byte_bpe_50k.tiktoken"), 50256).count() == 0
    assert count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))[0].as_py() == b"!"
