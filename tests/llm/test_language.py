"""Tests for language identification, including held-out accuracy and rejection."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthmap import InputError
from hearthmap.llm.language import LanguageIdentifier, LanguageModel
from hearthmap.llm.queries import document_languages
from tests.llm.support import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

# Two synthetic languages, the second of which is written in two scripts.
SYLLABLES = (
    "ka ri to mu ne sa".split(),
    "pel dor wix bran".split(),
    "жи ла мор ве".split(),
)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [generate_text(5 + seed, seed, SYLLABLES[seed % 3]) for seed in range(120)]
    language = F.expr(
        "CASE WHEN doc_id = 0 THEN NULL WHEN doc_id % 3 = 0 THEN 'ka' ELSE 'pel' END"
    )
    return documents(spark, enumerate([*texts, None, "123"])).withColumn(
        "lang", language
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageIdentifier(examples_per_language=60).fit(
        with_conflicting_columns(labelled)
    )


def test_held_out_accuracy(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == true_langs[row.doc_id] for row in held_out
    ) >= 0.99 * len(held_out)
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(medium_dir, "labels") if row["quality"]
    }
    assert len(rows) == len(true_langs) and not any(
        row.rejected for row in rows if row.doc_id in high_quality_ids
    )


def test_predictions_for_known_unknown_and_edge_case_texts(spark, model):
    cases = [
        (generate_text(40, 500, SYLLABLES[0]).upper(), "ka", False),
        (generate_text(50_000, 501, SYLLABLES[1]), "pel", False),
        (generate_text(40, 502, SYLLABLES[2]), "pel", False),
        (generate_text(40, 503, "αβ γο δι λυ".split()) + " kari", "ka", True),
        *((text, "und", True) for text in (None, "", "12 + 3 = 15!", "́")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, case[0]) for case in cases * 2])
    )
    rows = model.predict(docs).collect()
    assert [(row.text, row.lang_pred, row.rejected) for row in rows] == cases * 2
    assert rows[: len(cases)] == rows[len(cases) :]
    assert all((0 < row.score <= 1) == (row.lang_pred != "und") for row in rows)
    assert (
        model.accepted(docs).columns == docs.columns
        and model.accepted(docs).count() == 6
    )


def test_fits_separate_centroids_per_script(spark, model):
    texts = [generate_text(200, 504, syllables) for syllables in SYLLABLES[1:]]
    rows = model.predict(documents(spark, enumerate(texts))).collect()
    assert all(row.score > 0.9 for row in rows)


def test_predicts_undetermined_without_training_data(labelled):
    untrained = LanguageIdentifier().fit(labelled.limit(0))
    for row in untrained.predict(labelled).collect():
        assert row[-3:] == ("und", 0.0, row.text in (None, "123"))
    assert untrained.predict(labelled.limit(0)).count() == 0


def test_document_languages_scores_each_text_once(spark, small_dir, monkeypatch):
    n_scored = spark.sparkContext.accumulator(0)
    original_classify = LanguageModel._classify

    class CountingModel(LanguageModel):
        def _classify(self, texts):
            n_scored.add(len(texts))
            return original_classify(self, texts)

    monkeypatch.setattr("hearthmap.llm.language.LanguageModel", CountingModel)
    rows = document_languages(spark, small_dir).collect()
    assert n_scored.value == len(rows) > 0


@pytest.mark.parametrize("training", ["doc_id % 4 != 1", "false"])
def test_fit_predict_matches_fit_then_predict_on_edge_case_rows(
    spark, labelled, training
):
    outlier_text = generate_text(40, 503, "αβ γο δι λυ".split()) + " kari"
    edge_cases = [
        (None, outlier_text),
        (5, outlier_text),
        (2, None),
        (2, ""),
        (None, None),
        (3, "12 + 3"),
        (6, "́"),
    ]
    docs = labelled.union(
        documents(spark, edge_cases * 2).withColumn("lang", F.lit("ka"))
    )
    docs = with_conflicting_columns(docs.union(labelled.filter("doc_id < 9")))
    identifier = LanguageIdentifier(examples_per_language=60)
    is_training = F.expr(training)
    actual_df = identifier.fit_predict(docs, is_training)
    expected_df = identifier.fit(docs.filter(is_training)).predict(docs)
    assert actual_df.columns == ["doc_id", "lang_pred", "score", "rejected"]
    assert Counter(actual_df.collect()) == Counter(
        expected_df.select(actual_df.columns).collect()
    )
    assert actual_df.filter("rejected AND score > 0").isEmpty() == (training == "false")


def test_fit_predict_handles_empty_input(labelled):
    assert LanguageIdentifier().fit_predict(labelled.limit(0), F.lit(True)).isEmpty()


def test_fit_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(InputError, match="max_languages"):
        LanguageIdentifier(max_languages=1).fit(labelled)
