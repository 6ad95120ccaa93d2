"""Learned and approximate jobs: held-out accuracy, brute force and round trips."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from viewtide.llm import queries
from viewtide.llm.char_grams import runs
from viewtide.llm.language_id import identify, learn_filters
from viewtide.llm.vector_neighbours import neighbour_pairs, vector_groups
from viewtide.llm.web_archives import frames, read_archives, read_record, record_bytes, write_archives
from viewtide.sources.tables import read_table

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_languages(spark):
    rows = queries.document_languages(spark, DATA).join(read_table(spark, DATA, "documents").select("doc_id", "lang"), "doc_id")
    right, total = rows.where("held_out").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 3000 and right / total > 0.98


def test_texts_are_scanned_in_small_runs():
    sizes = [len(data) for data, _, _ in runs(pa.array([b"word " * 2000] * 400), letters_only=True)]
    assert sum(sizes) > 4_000_000 and max(sizes) < 600_000


def test_language_of_odd_texts(spark):
    docs = read_table(spark, DATA, "documents")
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 ²!", 0.5), (4, "é", 0.5)], "doc_id long, text string, score double")
    found = identify(odd, learn_filters(docs, sample_per_language=200)).collect()
    assert [r.lang_pred == "und" for r in sorted(found)] == [True, True, True, False]


def test_more_languages_than_a_word_has_bits(spark):
    # Made-up languages: each uses letters in its own order.
    random = np.random.default_rng(1)
    words = [["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(12)] for _ in range(70)]
    rows = [(i, " ".join(random.permutation(words[i % 70])), f"l{i % 70}") for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(docs, learn_filters(docs)).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 1380


def test_languages_equal_exact_sets_of_grams(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").select("doc_id", "text", "lang")
    rows = docs.collect()

    def grams(text):
        letters = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in (text or "").encode().lower())
        padded = b"   " + letters + b"   "
        return [g for g in (padded[i:i + 4] for i in range(len(padded) - 3)) if g.strip(b" ")]

    used = {}
    for r in rows:
        if r.lang is not None and zlib.crc32(str(r.doc_id).encode()) % 3 != 1:
            used.setdefault(r.lang, Counter()).update(grams(r.text))
    rate = {lang: {g: n / count.total() for g, n in count.items() if n / count.total() >= 1e-5} for lang, count in used.items()}
    most = Counter()
    for own in rate.values():
        most |= Counter(own)
    known = {lang: {g for g, r in own.items() if r >= 0.2 * most[g]} for lang, own in rate.items()}
    found = {r.doc_id: r for r in identify(docs, learn_filters(docs, sample_per_language=10**9)).collect()}
    assert len(found) == len(rows)
    for r in rows:
        own = grams(r.text)
        share = {lang: sum(g in known[lang] for g in own) / max(1, len(own)) for lang in known}
        if found[r.doc_id].lang_pred != "und":
            # False matches of the filters are corrected on average only.
            assert found[r.doc_id].score == pytest.approx(max(share.values()), abs=0.02)
            assert share[found[r.doc_id].lang_pred] > max(share.values()) - 0.02


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]], ids=["no rows", "no lang"])
def test_nothing_to_learn_languages_from(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in identify(docs, learn_filters(docs)).collect()] == [("und", 0.0)] * len(rows)


def test_held_out_toxicity(spark):
    rows = queries.document_toxicity(spark, DATA).join(read_table(spark, DATA, "labels"), "doc_id").where("held_out")
    found, true, predicted = rows.selectExpr("count_if(predicted = 1 and toxic = 1)", "count_if(toxic = 1)", "sum(predicted)").first()
    assert found / predicted > 0.9 and found / true > 0.7


def test_vector_groups_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centers = random.standard_normal((60, 16))
    # One dense group, some loose ones around the threshold, exact copies.
    rows = np.concatenate([centers[0] + 0.1 * random.standard_normal((150, 16)), np.repeat(centers[1:4], 3, 0),
                           centers[random.integers(4, 60, 200)] + 0.35 * random.standard_normal((200, 16)), centers])
    table = [(i, [float(x) for x in v], 1) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table += [(len(rows) + i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_groups(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(table)
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.9 * near.sum()
    assert links[:150].tolist() == near.sum(1)[:150].tolist()
    assert all(got[len(rows) + i].n_links == 0 and got[len(rows) + i].kept for i in range(len(odd)))


def test_rare_pairs_are_found_with_the_bits_of_large_tables(spark):
    random = np.random.default_rng(3)
    a, b = random.standard_normal((2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    # Only the first 60 have a partner, at cosine 0.901.
    rows = np.concatenate([a, 0.901 * a[:60] + np.sqrt(1 - 0.901**2) * b[:60]])
    angle = float(np.arccos(0.9))
    vectors = spark.createDataFrame([(i, v.tolist(), angle / 2) for i, v in enumerate(rows)], "id long, vector array<double>, reach double")
    found = {(r.src, r.dst) for r in neighbour_pairs(vectors, 17, angle).collect()}
    assert len(found & {(i, 1500 + i) for i in range(60)}) >= 57


def test_vector_groups_of_no_rows(spark):
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_round_trip(spark, scratch):
    page = "<p>é</p>" * 200
    html = {1: page, 2: None, 3: "", 4: page, 5: page, 6: "short", 7: "short", 8: "y" * 999, 9: "y" * 999}
    rows = [(i, None if i % 2 else f"http://host.example/{i} \r\nX: y", text, "r") for i, text in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, f"{scratch}/warc", "2026-01-01T00:00:00Z")
    for r in read_archives(spark, f"{scratch}/warc").collect():
        payload = (html.pop(r.page_id) or "").encode()
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(payload), hashlib.sha1(payload).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, 4) else ("response", None))
    assert not html


def test_damaged_records_are_refused():
    record = record_bytes(1, "http://host.example/", b"payload", None, "2026-01-01T00:00:00Z")
    assert read_record(record)[:2] == (1, 7)
    for wrong in (record[:-1], record.replace(b"payload", b"Payload"), record.replace(b"WARC-Date", b"Date"), b"junk"):
        with pytest.raises(ValueError):
            read_record(wrong)
    with pytest.raises(ValueError):
        list(frames(b"not an archive"))


def test_damaged_archives_cost_their_own_records(spark, scratch):
    from viewtide.llm.web_archives import read_archive

    pages = spark.createDataFrame([(i, "http://a.example", f"page {i} " * 50) for i in range(3)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/warc", "2026-01-01T00:00:00Z")
    archive = bytes(spark.read.format("binaryFile").load(f"{scratch}/warc").where("length > 0").first().content)
    sizes = [len(content) for _, content in frames(archive)]
    assert len([r for r in read_archive(archive) if isinstance(r, bytes)]) == 3
    broken = bytearray(archive)
    broken[8 + sizes[0] + sizes[1] - 1] ^= 1  # the checksum of the first record
    kinds = [type(r) for r in read_archive(bytes(broken))]
    assert kinds == [ValueError, bytes, bytes]
    assert [type(r) for r in read_archive(archive[:8 + sizes[0] + sizes[1] + 10])] == [bytes, ValueError]
    assert read_archives(spark, f"{scratch}/warc").where("problem is null").count() == 3


def test_toxicity_without_labels_or_documents(spark):
    from viewtide.llm.toxicity import learn_toxicity, score_toxicity

    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [(r.score, r.predicted) for r in score_toxicity(docs, model).collect()] == [(0.5, 0)] * 2
    assert score_toxicity(docs.limit(0), model).collect() == []
