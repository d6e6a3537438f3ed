"""Test language identification against exhaustive segmentation, and check its accuracy on held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from planchet.llm import language_id, queries
from planchet.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import PIECES, make_documents_df

VOCABULARY = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"aba",
    b"ba",
    b" a",
    b"aa",
    b"abcd",
    "é".encode(),
]

# Syllables of two synthetic languages.
SYLLABLES = {
    "north": "sk vik ol fj ard und hj".split(),
    "south": "la mi ño ci ta qué bo".split(),
}


def enumerate_segmentations(text):
    if not text:
        yield ()
    for piece_id, piece in enumerate(VOCABULARY):
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def generate_sentence(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [
        (1, None, "ghost"),
        (2, "123", "ghost"),
        (None, generate_sentence("north", 1), None),
        rows[0],
    ]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return language_id.train_language_model(labelled_df, PIECES, rows_per_language=20)


def test_likelihood_sums_over_all_segmentations(probabilities):
    texts = ["a", "ababa", "aaaa abcd abc", "ABAé aba"]
    scorer = language_id.LanguageScorer(
        language_id.LanguageModel(["one", "two"], VOCABULARY, np.log(probabilities))
    )
    segmentations_per_text = [
        list(enumerate_segmentations(f" {text.lower()}".encode())) for text in texts
    ]
    expected = [
        [math.log(sum(row[list(seg)].prod() for seg in segs)) for row in probabilities]
        for segs in segmentations_per_text
    ]
    assert scorer.log_likelihoods(pa.array(texts))[:, :2] == pytest.approx(
        np.array(expected), rel=1e-6
    )
    assert not scorer.log_likelihoods(pa.array(["12 %%, 3"])).any()


def test_expected_counts_weight_segmentations_by_probability(probabilities):
    fragments = {b"ababa": 2, b" aaabcd": 5}
    expected = np.zeros(len(VOCABULARY))
    for fragment, weight in fragments.items():
        segmentation_probs = {
            seg: probabilities[0, list(seg)].prod()
            for seg in enumerate_segmentations(fragment)
        }
        for seg, prob in segmentation_probs.items():
            np.add.at(
                expected, list(seg), weight * prob / sum(segmentation_probs.values())
            )
    lattice = Lattice(PieceTrie(VOCABULARY), pa.array(fragments.keys()))
    assert lattice.expected_counts(
        np.log(probabilities[0]), np.array([2, 5])
    ) == pytest.approx(expected)


def test_identifies_and_filters_edge_case_texts(spark, model):
    expected_languages = {
        generate_sentence("north", 99).upper(): "north",
        "skvik" * 4000: "north",
        "1 2 %% " * 999 + "lamiño": "south",
    }
    expected_languages[
        generate_sentence("north", 1, 2000) + " " + generate_sentence("south", 1, 9000)
    ] = "south"
    undetermined_texts = [None, "", " 12, 3! ", "🪙"]
    unseen_language_text = "Это совсем другой язык"
    docs_df = make_documents_df(
        spark,
        [
            *expected_languages,
            *undetermined_texts,
            unseen_language_text,
            (None, "lamiño"),
            (None, "lamiño"),
        ],
    )
    results = language_id.identify_language(docs_df, model).collect()
    predictions = {row.text: (row.lang_pred, row.score) for row in results}
    assert model.languages == ["north", "south"] and len(results) == docs_df.count()
    assert all(
        predictions[text] == (language, pytest.approx(1, abs=0.01))
        for text, language in expected_languages.items()
    )
    assert all(predictions[text] == ("und", 0) for text in undetermined_texts)
    assert (
        predictions[unseen_language_text][0] in model.languages
        and predictions[unseen_language_text][1] < 0.01
    )

    filtered_df = language_id.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.text for row in filtered_df.collect()) == Counter(
        [*expected_languages, "lamiño", "lamiño"]
    )


def test_tie_resolves_to_first_label(model):
    tied_model = language_id.LanguageModel(
        ["a", "b"], model.pieces, model.log_probabilities[[0, 0]]
    )
    prediction = language_id.LanguageScorer(tied_model).guess(
        pa.array([generate_sentence("north", 5)])
    )
    assert prediction.to_pylist() == [{"lang_pred": "a", "score": 0.5}]


def test_empty_model_rejects_only_texts_without_letters(spark):
    docs_df = make_documents_df(spark, ["some text", "123", None]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    empty_model = language_id.train_language_model(docs_df, PIECES)
    assert {
        (row.lang_pred, row.score)
        for row in language_id.identify_language(docs_df, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs_df, empty_model).collect()
    ] == [0]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth_df = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(rows) > 250 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.99 * len(rows)
