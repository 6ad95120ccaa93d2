"""Token jobs against direct encoding of each text."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from viewtide.llm import word_encoding
from viewtide.llm.bit_packing import bits_for, pack, unpack
from viewtide.llm.sequence_packing import pack_documents, sum_of_squares
from viewtide.llm.token_files import TokenFile, encode_file, read_token_files, write_token_files
from viewtide.llm.token_lengths import length_histogram

FILE = word_encoding.default_tokenizer()
TEXTS = [None, "", "Word. word's 12 ÉÉ <|endoftext|>", "a b " * 700, "a b " * 700, "x" * 3000, "́a  ΑΣ\x1cß"]


@pytest.fixture(scope="module")
def encoder():
    return word_encoding.WordEncoder(FILE)


def direct(encoder, text):
    return encoder._full.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("aAbsStTΣςİé́ \n\x1c\x85.,'<|>09²Ⅳ中😀")), max_size=20), min_size=1, max_size=5))
def test_ids_equal_direct_encoding(encoder, texts):
    (_, _, ids, counts), = encoder.encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in direct(encoder, t)]
    assert counts.tolist() == [len(direct(encoder, t)) for t in texts]


def test_long_texts_are_cut_between_words(encoder, monkeypatch):
    monkeypatch.setattr(word_encoding, "RUN_BYTES", 50)
    texts = ["some words. " * 30, None, "y" * 200, "é b " * 40]
    got = [i for _, _, ids, _ in encoder.encode(pa.array(texts)) for i in ids.tolist()]
    assert got == [i for t in texts for i in direct(encoder, t)]


def test_tasks_share_an_encoder_of_bounded_size():
    encoder = word_encoding.shared_encoder(FILE)
    assert word_encoding.shared_encoder(FILE) is encoder
    words = [f"w{i:x}" for i in range(150_000)]
    for _ in encoder.encode(pa.array([" ".join(words)])):
        assert len(encoder._known) <= 1 << 17
    (_, _, ids, _), = encoder.encode(pa.array([words[-1]]))
    assert ids.tolist() == direct(encoder, words[-1])


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_round_trip(width, values):
    values = np.array([v & ((1 << width) - 1) for v in values], np.uint32)
    packed = pack(values, width)
    assert len(packed) == -(-len(values) // 8) * width
    assert unpack(packed, width, len(values)).tolist() == values.tolist()


def test_token_file_random_access_and_damage():
    ids = np.arange(200_000, dtype=np.uint32) % 49_408
    content = encode_file(np.array([1, 2]), np.array([150_000, 50_000]), ids, bits_for(49_408))
    assert TokenFile(content).slice(65_530, 70_000).tolist() == ids[65_530:135_530].tolist()
    for wrong in (content[:-9], b"XXXX" + content[4:]):
        with pytest.raises(ValueError):
            TokenFile(wrong)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, "p") for i, t in enumerate(texts)], "doc_id long, text string, length int, piece string")


def test_token_files(spark, scratch, encoder):
    write_token_files(documents(spark, TEXTS), f"{scratch}/ids", FILE, 49_408, 1)
    start = 0
    for row in sorted(read_token_files(spark, f"{scratch}/ids").collect()):
        ids = np.array([*direct(encoder, TEXTS[row.doc_id]), 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_sequences(spark, encoder):
    rows = pack_documents(documents(spark, TEXTS), FILE, 1, 256).collect()
    places = {}
    for row in rows:
        ids = np.array([*direct(encoder, TEXTS[row.doc_id]), 1], "<u4")[row.start:row.start + row.length]
        assert row.start == 256 * row.piece and row.length == len(ids) and row.ids_crc32 == zlib.crc32(ids.tobytes())
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    total = sum(len(direct(encoder, t)) + 1 for t in TEXTS)
    assert sum(r.length for r in rows) == total and len(places) <= -(-total // 256) + 1
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_length_histogram(spark, encoder):
    lengths = np.array([len(direct(encoder, t)) for t in TEXTS])
    rows = length_histogram(documents(spark, TEXTS), FILE).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths.tolist()))
    for row in rows:
        over = lengths > row.length
        assert (row.documents, row.documents_over) == ((lengths == row.length).sum(), over.sum())
        assert (row.tokens, row.tokens_over) == (lengths[lengths == row.length].sum(), lengths[over].sum())
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.quantile == pytest.approx((lengths <= row.length).mean())


@given(st.lists(st.integers(1, 12), max_size=60))
def test_pieces_go_where_the_sum_of_squares_is_smallest(lengths):
    sequence, offset = sum_of_squares(np.array(lengths, np.int64), 12)
    gaps = []

    def squares(gaps):
        return sum(n * n for gap, n in Counter(gaps).items() if gap)

    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = sequence[i]
        before = gaps[at] if at < len(gaps) else 12
        assert offset[i] == 12 - before and lengths[i] <= before
        choices = [squares([*gaps[:k], gaps[k] - lengths[i], *gaps[k + 1:]]) for k in range(len(gaps)) if gaps[k] >= lengths[i]]
        fresh = squares([*gaps, 12 - lengths[i]])
        if at == len(gaps):
            gaps.append(12)
            assert not choices or fresh <= min(choices)
            taken = fresh
        else:
            taken = squares([*gaps[:at], before - lengths[i], *gaps[at + 1:]])
        gaps[at] -= lengths[i]
        assert taken <= min([fresh, *choices]) + 1  # near ties go to an open sequence


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    assert length_histogram(none, FILE).count() == pack_documents(none, FILE, 1, 256).count() == 0
    write_token_files(none, f"{scratch}/none", FILE, 49_408, 1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
