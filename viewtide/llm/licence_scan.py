"""Licence notices in texts, by a positional index of their rarest words.

The words of all notices are indexed with their positions.  How rare a word is
comes from the texts themselves.  In a text only the words are looked up that
are the rarest of some notice; each occurrence says where that notice would
begin, and where enough of them agree, the notice's key phrases are verified.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.licence_notices import NOTICES, PHRASES, Notice

#: Everything in ASCII but letters and digits separates words; A-Z count as a-z.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: A notice is looked up by so many of its rarest words, of which this share must agree.
ANCHORS = 8
AGREEING = 0.5
#: Words that may have been added to or taken out of a notice.
SLACK = 12


def text_words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Template(NamedTuple):
    label: str
    words: list[bytes]
    keys: list[bytes]
    #: Whether the words must stand in the text exactly as they are.
    exact: bool


class Index(NamedTuple):
    templates: list[Template]
    #: Rare word: the templates and places where it stands.
    postings: dict[bytes, list[tuple[int, int]]]
    #: Agreeing words that a template needs.
    needed: list[int]
    rarity: dict[bytes, float]


def notice_templates(notices: Sequence[Notice], phrases: Mapping[str, str]) -> list[Template]:
    def padded(text: str) -> bytes:
        return b" %s " % b" ".join(text_words(text.encode()))

    exact = [Template(label, text_words(phrase.encode()), [], True) for phrase, label in phrases.items()]
    return exact + [Template(n.label, text_words(n.text.encode()), [padded(k) for k in n.key_phrases], False) for n in notices]


def word_rarity(documents: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of the given ``words`` over all texts; those in every text have the least."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            found[b""] += len(batch)  # no word is empty
            for text in batch.column("text"):
                found.update(words.intersection(text_words(text.as_py() or b"")))
        yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    texts = documents.select(F.col("text").cast("string").cast("binary"))
    counts = {bytes(r.word): r.n for r in texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {word: log((counts.get(b"", 0) + 2) / (counts.get(word, 0) + 1)) for word in words}


def build_index(templates: list[Template], rarity: dict[bytes, float]) -> Index:
    postings, needed = defaultdict(list), []
    for number, template in enumerate(templates):
        rarest = sorted(set(template.words), key=lambda w: (-rarity[w], w))[:1 if template.exact else ANCHORS]
        for place, word in enumerate(template.words):
            if word in rarest:
                postings[word].append((number, place))
        needed.append(max(1, round(AGREEING * len(rarest))))
    return Index(templates, dict(postings), needed, rarity)


def find_notices(words: list[bytes], index: Index) -> list[tuple[str, int, float, bool]]:
    """(label, first word, score, exact) of every notice in a text, by first word.

    The score is the share of the notice's words found there, rare ones counting more.
    """
    begins = defaultdict(set)
    for place, word in enumerate(words):
        if word in index.postings:
            for number, at in index.postings[word]:
                begins[number].add((place - at, word))
    found = []
    for number, places in begins.items():
        template, length = index.templates[number], len(index.templates[number].words)
        if template.exact:
            starts = {start for start, _ in places if start >= 0}
            found += [(number, s, 1.0) for s in starts if words[s:s + length] == template.words]
            continue
        ordered, agreeing, last, free = sorted(places), Counter(), 0, -SLACK
        for start, word in ordered:
            # All words that put the beginning at most SLACK words before this one does.
            agreeing[word] += 1
            while ordered[last][0] < start - SLACK:
                agreeing[ordered[last][1]] -= 1
                agreeing += Counter()
                last += 1
            if start < free or len(agreeing) < index.needed[number]:
                continue
            # Where most of them put it.
            near = Counter(s for s, _ in ordered[last:last + 4 * ANCHORS])
            begin = max(0, max(near, key=lambda s: (near[s], -s)))
            part = words[max(0, begin - SLACK):begin + length + SLACK]
            joined = b" %s " % b" ".join(part)
            if all(key in joined for key in template.keys):
                held, whole = set(part), set(template.words)
                score = sum(index.rarity[w] for w in whole & held) / sum(index.rarity[w] for w in whole)
                found.append((number, begin, score))
                free = begin + length
    return sorted(_without_parts(found, index), key=lambda f: (f[1], f[0], not f[3]))


def _without_parts(found: list[tuple[int, int, float]], index: Index) -> Iterator[tuple[str, int, float, bool]]:
    """All notices but those that are only the beginning of another one found there."""
    for number, begin, score in found:
        template = index.templates[number]
        longer = (index.templates[n].words for n, other, _ in found if abs(other - begin) <= SLACK)
        if template.exact or not any(len(w) > len(template.words) and w[:len(template.words)] == template.words for w in longer):
            yield template.label, begin, score, template.exact


def licence_notices(documents: DataFrame, notices: Sequence[Notice] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_words and notices found.

    ``notices`` in the result lists (label, first_word, score, exact), by first word.
    ``phrases`` (phrase: label) count wherever their words follow each other and
    are marked exact; ``notices`` may have some words changed, added or left out,
    but no key phrase.  Words are runs of letters and digits without letter case
    (ASCII) or of any other character; a null text counts as empty.  Texts are
    read twice, first for the rarity of the notices' words.
    """
    templates = notice_templates(notices, phrases)
    index = build_index(templates, word_rarity(documents, {w for t in templates for w in t.words}))
    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("score", pa.float64()), ("exact", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = text_words(text.as_py() or b"")
                counts.append(len(words))
                found.append([dict(zip(("label", "first_word", "score", "exact"), f, strict=True)) for f in find_notices(words, index)])
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "notices"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(scan, "doc_id long, n_words long, notices array<struct<label:string,first_word:long,score:double,exact:boolean>>")


def licence_report(documents: DataFrame) -> DataFrame:
    """Per document the places of plain licence phrases (n_base, first_word,
    last_word, base_labels) and the labels of all notices with the best score.

    Labels are sorted and joined by commas.  Without a phrase, first_word and
    last_word are null; without any notice, labels are empty and the score is 0.
    """
    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return licence_notices(documents).withColumn("base", F.filter("notices", lambda n: n["exact"])).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
    )
