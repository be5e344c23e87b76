"""Test language identification accuracy on held-out texts, including closely related synthetic languages."""

import zlib
from itertools import combinations
from math import tanh

import numpy as np
import pytest

from rollvault.llm import languages, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sample_dir,
    query_sample_tables,
)
from tests.support.tables import assert_rows

SCHEMA = "doc_id long, text string, lang string"
NORTH = ("ka", "lo", "mi", "sen", "tor", "bru")
SOUTH = ("да", "ни", "ко", "ла", "мир", "ве")
SYLLABLES = {
    "n1": (*NORTH, "th"),
    "n2": (*NORTH, "dh"),
    "n3": (*NORTH, "ø"),
    "s1": (*SOUTH, "ї"),
    "s2": (*SOUTH, "ы"),
}
SYLLABLES |= {"alone": ("山", "川", "の")}
FAMILIES = {"north": ["n1", "n2", "n3"], "south": ["s1", "s2"]}


def make_labelled_texts(seed, count):
    generator = TextGenerator(seed)
    return [
        (n, generator.text(30, syllables=syllables), lang)
        for n, (lang, syllables) in enumerate([*SYLLABLES.items()] * count)
    ]


def predict_languages(spark, rows, model):
    return languages.identify_languages(documents(spark, rows, SCHEMA), model).collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        make_labelled_texts(0, 120)
        + [(*row, None) for row in EDGE_CASE_TEXTS]
        + [(-1, "123", "digits")]
    )
    return languages.train_language_model(
        documents(spark, rows, SCHEMA), FAMILIES, texts_per_language=50
    )


def test_fits_classifiers_between_and_within_families(model):
    assert model.families.weights.shape[1] == 3
    assert {
        family: classifier.rivals for family, classifier in model.languages.items()
    } == {
        "north": ("n1", "n2", "n3"),
        "south": ("s1", "s2"),
        "only alone": ("alone",),
    }


def test_distinguishes_closely_related_languages(spark, model):
    predictions = predict_languages(spark, make_labelled_texts(1, 40), model)
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.97 * len(
        predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_clusters_and_classifies_200_languages_without_predefined_families(spark):
    def make_texts(count):
        lang_syllables = [
            (f"l{n:03}", [*stems[n // 10], chr(0x4E00 + n), chr(0x5E00 + n)])
            for n in range(200)
        ]
        return [
            (n, generator.text(20, syllables=parts), lang)
            for n, (lang, parts) in enumerate(lang_syllables * count)
        ]

    generator = TextGenerator(4)
    stems = [
        ["".join(generator.sample("abdefgiklmnoprstu", 2)) for _ in range(4)]
        for _ in range(20)
    ]
    model = languages.train_language_model(documents(spark, make_texts(5), SCHEMA))
    classifiers = [model.families, *model.languages.values()]
    assert (
        max(len(classifier.rivals) for classifier in classifiers)
        <= languages.MAX_CLASSES_PER_NODE
    )
    assert sum(classifier.weights.shape[1] for classifier in classifiers) < 6 * 200
    predictions = predict_languages(spark, make_texts(2), model)
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.97 * len(
        predictions
    )


def test_sharded_model_matches_single_pass_predictions(spark, model, monkeypatch):
    rows = make_labelled_texts(5, 5) + [(*row, None) for row in EDGE_CASE_TEXTS]
    expected = predict_languages(spark, rows, model)
    monkeypatch.setattr(languages, "MAX_MODEL_BYTES", 100_000)
    assert len(model.parts()) == 3
    assert_rows(predict_languages(spark, rows, model), expected)


def test_one_vs_one_ranks_by_votes_then_margin_then_label_order():
    labels = "abcd"
    pairs = list(combinations("abcd", 2))
    margin_matrix = (
        np.random.default_rng(0).integers(-1, 2, (200, len(pairs))).astype(np.float32)
    )
    binary_models = [(np.arange(200), weights) for weights in margin_matrix.T]
    classifier = languages.Contest.of(dict.fromkeys(labels), True, binary_models)
    predictions, scores = classifier.decide(
        [(np.array([ngram]), np.ones(1)) for ngram in range(200)]
    )
    for margins, prediction, score in zip(margin_matrix.tolist(), predictions, scores):
        pair_margins = dict(zip(pairs, margins)) | {
            (b, a): -margin for (a, b), margin in zip(pairs, margins)
        }
        label_margins = {
            label: [pair_margins[label, other] for other in labels if other != label]
            for label in labels
        }
        assert prediction == max(
            labels,
            key=lambda label: (
                sum(m > 0 for m in label_margins[label]),
                sum(label_margins[label]),
            ),
        )
        assert score == pytest.approx(
            (1 + tanh(2 * min(label_margins[prediction]))) / 2
        )


def test_prediction_uses_full_text(spark, model):
    generator = TextGenerator(2)
    text = f"{generator.text(3000, syllables=SYLLABLES['n1'])} {generator.text(100_000, syllables=SYLLABLES['s2'])}"
    assert predict_languages(spark, [(1, text, "n1")], model)[0].lang_pred == "s2"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        (*row, None)
        for row in [*EDGE_CASE_TEXTS, (1, "12 + 3 = 15!"), (2, "́"), (3, "k")]
    ]
    predictions = predict_languages(spark, rows, model)
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, row.text or "")) else ["und"]
        )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "text", "en")], ("en", 1.0))]
)
def test_empty_and_single_language_models(spark, rows, expected):
    model = languages.train_language_model(documents(spark, rows, SCHEMA))
    assert [
        (row.lang_pred, row.score)
        for row in predict_languages(spark, [(2, "other", None)], model)
    ] == [expected]
    assert predict_languages(spark, [], model) == []


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (n, text, "secret" if zlib.crc32(b"%d" % n) % 3 == 1 else lang)
        for n, text, lang in make_labelled_texts(3, 5)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.language_id(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == {
        n for n, _, lang in rows if lang == "secret"
    }
    assert {row.lang_pred for row in predictions} <= set(SYLLABLES)


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = dict(query_sample_tables("SELECT doc_id, lang FROM documents")[1])
    held_out = queries.language_id(spark, sample_dir()).where("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
