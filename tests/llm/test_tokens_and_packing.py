"""Token files and packed sequences hold exactly the ids of the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest

from subledger.llm import packing, token_store
from subledger.llm.tokens import PieceEncoder, read_spec

ODD = [None, "", " ", "a", "  two  spaces ", "I'm don't, 's 'S it's.\n\nX", "é é .́ x", "a\tb", "²³ 12ab x_y", "<|endoftext|> hi", "ΑΣ İ", "ALİ geldi", "ALİ.", "Ali geldi, ALI.", "hi<|endoftext|> [UNK] <pad>", "x\n", "long " * 3000]


def _rows():
    rng = random.Random(1)
    return ODD + [" ".join(rng.choice(["The", "mat,", "sat.", "on", "cats"]) for _ in range(rng.randrange(900))) for _ in range(60)]


def _ids(name):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    codec = PieceEncoder(read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name)), max_words=3, batch_chars=100)
    assert [x.tolist() for x in codec.encode(_rows(), 7)] == [_ids(name)(t) + [7] for t in _rows()]


def test_plain_words_are_encoded_once_and_remembered():
    codec = PieceEncoder(read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    list(codec.encode(["This is it.\nIt is in."], 7))
    assert {"is", "it", "in"} <= codec.keys()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_remembered_without_the_marks_behind_them(name):
    codec = PieceEncoder(read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    text = "We sat, they sat. So,\nwe sat."
    assert [x.tolist() for x in codec.encode([text], 7)] == [_ids(name)(text) + [7]]
    assert "sat" in codec and not {"sat,", "sat."} & codec.keys()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_mix_of_white_space_and_marks_encodes_like_the_whole(name):
    rng = random.Random(2)
    parts = ["a", "It", "É", "e\u0301", "J\u030c", "ΑΣ", "7", "'s", "don't", ".", ",", "_", "--", " ", " ", " ", "\n", "\t", "\r", "\x1c", "\u00a0", "\u3000"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(4000)]
    codec = PieceEncoder(read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name)), batch_chars=2000)
    assert [x.tolist() for x in codec.encode(texts, 7)] == [ids + [7] for ids in map(_ids(name), texts)]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 5000))
    assert sorted(token_store.PerfectHash.build(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_token_files_round_trip(spark):
    name = "word_bpe_49k.json"
    rows = [(3 * i, t, "x") for i, t in enumerate(_rows())] + [(None, "no id", "x"), (6, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    manifest = token_store.write_token_store(docs, read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name)), 2)
    absent = spark.createDataFrame([(1,), (10**9,), (-5,)], "doc_id long")
    got = token_store.read_token_store(manifest, docs.select("doc_id").unionByName(absent)).orderBy("start").collect()
    crc = {(i, zlib.crc32(np.array(_ids(name)(t) + [2], "<u4").tobytes())) for i, t, _ in rows}
    assert {(r.doc_id, r.ids_crc32) for r in got} == crc and len(got) == len(rows)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == (np.cumsum([r.n_tokens for r in got]) - [r.n_tokens for r in got]).tolist()


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    assert packing.first_fit_decreasing(np.array([3, 7, 5, 2, 3]), 10).tolist() == [0, 0, 1, 1, 1]


def test_packed_sequences_hold_every_id_once(spark):
    name = "byte_bpe_50k.json"
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(_rows())], "doc_id long, text string, start int").repartition(3)
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = packing.pack(docs, spec, 0, length=64, group_pieces=100).collect()
    texts = {i: [] for i in range(len(_rows()))}
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == len(texts[r.doc_id])
        texts[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert texts == {i: _ids(name)(t) + [0] for i, t in enumerate(_rows())}
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(ends.values()) <= 64 and sum(ends.values()) > 0.9 * 64 * len(ends)
