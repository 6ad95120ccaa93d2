"""Stages from documents to sequences on small made-up rows."""

import corpus_pipeline
from viewtide.llm import sequence_packing
from viewtide.session import materialize

SCHEMA = "doc_id long, text string, source string, lang string"


def test_one_row_of_equal_texts_stays(spark):
    words = "one two three four five six seven eight nine ten"
    texts = {"a": words, "b": "tea boils while seven wizards sleep under a very old tree", "c": "rain fell on the harbour all night long and nobody came"}
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "a"), (2, "c")]
    docs = spark.createDataFrame([(i, texts[t], "s", None) for i, t in rows], SCHEMA)
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        docs = materialize(stage(spark, docs, ""))
        if stage is not corpus_pipeline.keep_known_languages:
            assert sorted((r.text, r.doc_id) for r in docs.collect()) == sorted([(texts["a"], 1), (texts["b"], None), (texts["c"], 2)], key=str)


def test_sequences_follow_the_mix(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GROUP_PIECES", 10)
    # No two of these texts fit into one sequence.
    rows = [(i, "word " * (2100 + i * 37 % 50), 39 - i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mix_place long")
    packed = sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda r: r.sequence_id)
    assert [r.doc_id for r in packed] == list(range(39, -1, -1))


def test_other_columns_keep_their_values(spark):
    """Columns with the names that the stages use themselves, and an empty table."""
    texts = ["one two three four five six seven", "tea boils while seven wizards sleep", "rain fell on the harbour all night long"]
    rows = [(i, t, "s", "en", 7.0, "x", i, -i) for i, t in enumerate(texts * 3)]
    schema = SCHEMA + ", score double, lang_pred string, corpus_row int, mix_place int"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        columns, some = docs.columns, docs.count() > 0
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = materialize(stage(spark, docs, ""))
            assert docs.columns[:-1] == columns, name
        got = docs.collect()
        assert {r.text for r in got} == (set(texts) if some else set())
        assert all(r.score == 7.0 and r.lang_pred == "x" and r.corpus_row == r.doc_id == -r.mix_place for r in got)
        assert (corpus_pipeline.pack(spark, docs, "").count() > 0) == some
