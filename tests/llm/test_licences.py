"""Licence phrases against a plain search, notices with changes."""

import re

from viewtide.llm.licence_notices import NOTICES, PHRASES
from viewtide.llm.licence_scan import licence_notices, licence_report

MIT, BSD3 = (next(n.text for n in NOTICES if n.label == label) for label in ("mit", "bsd-3-clause"))
TEXTS = [
    None, "", "--- ...", "Released UNDER the MIT\nLicense.", "under the mit licenses", "under the MIT, license",
    "CC-BY-NC 4.0, cc by nc, Apache License, Version 2.0", "apache license version 20", "mit " * 5000 + "under the mit license",
    "Öunder the mit license", "under under the mit license under the mit license", "the license of the apache version 2",
    MIT, "Copyright (c) A. Author. " + MIT.replace("modify, merge,", "merge,") + " The end.", MIT.replace("free of charge", "for money"),
    BSD3, "of the and " * 3000, "released under the GNU General Public License, version 3",
]


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 5.0) for i, t in enumerate(texts)], "doc_id long, text string, labels string, score double")


def test_phrases_equal_a_plain_search(spark):
    got = {r.doc_id: r for r in licence_report(documents(spark, TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        said = words(text)
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(said)) if said[i:i + len(words(phrase))] == words(phrase))
        row = got[doc_id]
        assert (row.n_words, row.n_base) == (len(said), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_with_changes(spark):
    labels = {r.doc_id: r.labels for r in licence_report(documents(spark, TEXTS)).collect()}
    assert labels[12] == labels[13] == "mit"
    assert labels[14] == labels[11] == labels[16] == ""  # no key phrase, no licence
    assert labels[15] == "bsd-3-clause" and labels[17] == "gpl-3"


def test_every_notice_is_found_where_it_stands(spark):
    texts = ["some words before it " + n.text for n in NOTICES]
    for row in licence_notices(documents(spark, texts)).collect():
        assert (NOTICES[row.doc_id].label, 4) in [(n.label, n.first_word) for n in row.notices]


def test_no_documents(spark):
    assert licence_report(documents(spark, []).limit(0)).collect() == []
