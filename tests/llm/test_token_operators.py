"""Encoding, packing and token files: exact round trips and the tokenizer libraries as a check."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from reelstar.llm import byte_bpe, packing, token_files
from reelstar.llm.token_ids import encoder

TEXTS = [
    None,
    "",
    "Hello  world,\n\n it's 12 o'clock\t\x1c!",
    "漢字 and 😀😀 ́x  wide",
    "<|endoftext|> <|startoftext|>",
    " trailing   ",
    "Σίσυφος ΣΑΣ. İi",
    "long " * 6000,
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe(byte_bpe.read_ranks(path("byte_bpe_multi_50k.tiktoken")))


@pytest.fixture(scope="module")
def library(bpe):
    ranks = bpe.transducer.ranks
    return tiktoken.Encoding("check", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'stxe12.éж漢"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_equal_the_library_and_decode_to_the_text(bpe, library, text):
    ids = bpe.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    pieces = bpe.decode(ids[i : i + 4] for i in range(0, len(ids), 4))
    assert "".join(pieces) == text


def test_steps_can_be_forgotten(bpe, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_STEPS", 10)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_RUNS", 3)
    text = "forgetting steps and runs between words changes nothing"
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_encoding_a_table_and_back(spark):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(documents(spark), ranks, decoded=True)
    assert {r.doc_id: r.decoded for r in encoded.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in byte_bpe.decode_ids(encoded, ranks).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def expected_ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]


def test_words_encoded_alone_give_the_ids_of_the_text():
    encode = encoder(path("word_bpe_49k.json")).encode
    got = [np.frombuffer(x, "<u2").tolist() for x in encode([t or "" for t in TEXTS])]
    assert [[*ids, 1] for ids in got] == expected_ids()


def test_best_fit_takes_the_tightest_window():
    window, offset, used = packing.best_fit_decreasing(np.array([7, 6, 4, 3, 2, 10]), 10)
    assert used == 4
    assert sorted(zip(window.tolist(), offset.tolist())) == [(0, 0), (1, 0), (1, 7), (2, 0), (2, 6), (3, 0)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_windows_are_filled_without_gaps(lengths):
    window, offset, used = packing.best_fit_decreasing(np.array(lengths, np.int64), 64)
    ends = [0] * used
    for w, o, n in sorted(zip(window.tolist(), offset.tolist(), lengths)):
        assert o == ends[w]
        ends[w] += n
    assert all(0 < e <= 64 for e in ends)
    assert sum(a + b <= 64 for a, b in zip(sorted(ends), sorted(ends)[1:])) <= 1


def test_every_id_lies_in_one_piece(spark):
    packed = packing.pack(packing.token_pieces(documents(spark), path("word_bpe_49k.json"), size=256), size=256)
    found: dict[int, list[int]] = {}
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.start))
    for row in rows:
        ids = np.frombuffer(row.ids, "<u2").tolist()
        assert row.start == len(found.setdefault(row.doc_id, [])) and row.length == len(ids) <= 256
        found[row.doc_id] += ids
    assert [found[i] for i in range(len(TEXTS))] == expected_ids()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length


def test_token_files_round_trip(spark, scratch):
    files = token_files.write_token_files(documents(spark), f"file://{scratch}/tokens", path("word_bpe_49k.json"))
    got = sorted(token_files.read_token_files(files).collect())
    start = 0
    for row, ids in zip(got, expected_ids(), strict=True):
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_records_are_found_by_the_index_and_damage_is_noticed(spark, scratch):
    files = token_files.write_token_files(documents(spark), f"file://{scratch}/tokens", path("word_bpe_49k.json"))
    for row in files.where("records > 0").collect():
        store, name = fs.FileSystem.from_uri(row.path)
        with store.open_input_stream(f"{name}.index") as file:
            index = np.frombuffer(file.read(), token_files.INDEX)
        with store.open_input_file(name) as file:
            for key, offset in index[::-1].tolist():
                ids = np.frombuffer(token_files.read_record(file, offset), "<u2").tolist()
                assert ids == expected_ids()[key]
            data = bytearray(file.read_at(file.size(), 0))
        data[-5] ^= 1
        with pytest.raises(ValueError):
            token_files.read_record(open_bytes(bytes(data)), int(index["offset"][-1]))


def open_bytes(data: bytes):
    import io

    return io.BytesIO(data)


def test_tables_without_rows(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(empty, path("word_bpe_49k.json"))).count() == 0
    files = token_files.write_token_files(empty, f"file://{scratch}/none", path("word_bpe_49k.json"))
    assert token_files.read_token_files(files).count() == 0
    assert byte_bpe.encode_texts(empty, path("byte_bpe_multi_50k.tiktoken")).count() == 0
