"""Tests for language identification. The texts generated here are synthetic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank.llm import language, queries
from reelrank.llm.kernels.ftrl import Ftrl, fit_temperature, log_softmax
from reelrank.llm.language import fit_language_model, identify_language
from tests.llm.helpers import DOCS_SCHEMA, sort_rows, prose, table, with_extra_columns

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
LATIN_TO_GREEK = str.maketrans("abcdefghijklmnopqrstuvwx", "αβγδεζηθικλμνξοπρστυφχψω")


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_site_dir):
    corpus = pq.read_table(f"{larger_site_dir}/documents.parquet").to_pydict()
    labels = dict(zip(corpus["doc_id"], corpus["lang"]))
    rows = queries.document_languages(spark, larger_site_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_sample_includes_rare_language_regardless_of_partitioning(spark):
    rows = [(doc_id, prose(doc_id, 8), "common") for doc_id in range(3_000)]
    rows += [
        (doc_id, prose(doc_id, 8).translate(LATIN_TO_GREEK), "rare")
        for doc_id in range(6)
    ]
    docs = table(spark, rows, LABELLED_DOCS_SCHEMA)
    model = fit_language_model(docs, max_examples=60)
    assert model.probabilities(prose(99, 30).translate(LATIN_TO_GREEK)).argmax() == 1
    assert np.array_equal(
        fit_language_model(docs.repartition(5), 60).weights, model.weights
    )


def test_handles_edge_case_rows(spark):
    latin = prose(1, 30)
    greek = prose(2, 30).translate(LATIN_TO_GREEK)
    train_rows = 2 * [(1, latin, "la")] + [
        (2, greek, "el"),
        (3, None, "xx"),
        (4, latin, None),
    ]
    model = fit_language_model(
        with_extra_columns(
            table(spark, train_rows, LABELLED_DOCS_SCHEMA), "label draw count"
        )
    )
    assert model.languages == ["el", "la"]

    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ²"),
        (None, greek),
        (5, latin * 9 + greek * 3_000),
    ]
    docs = with_extra_columns(table(spark, rows), "score lang_pred lang")
    predictions = identify_language(docs, model).selectExpr(
        "doc_id", "lang_pred", "score > 0.5"
    )
    expected = [
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        (None, "el", True),
        (5, "el", True),
    ]
    assert sort_rows(predictions) == sort_rows(expected)
    assert identify_language(docs.limit(0), model).count() == 0

    untrained = fit_language_model(table(spark, [], LABELLED_DOCS_SCHEMA))
    assert set(
        sort_rows(identify_language(docs, untrained).select("lang_pred", "score"))
    ) == {("und", 0)}


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = prose(0, 50)
    features, counts = language.count_ngrams(text)
    assert counts.sum() == 3 * (len(text) + 1)
    monkeypatch.setattr(language, "_CHARS_PER_STEP", 25)
    np.testing.assert_array_equal(language.count_ngrams(text), (features, counts))


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        (np.array([n % 3, 3 + n]), np.ones(2, np.float32), n % 3) for n in range(300)
    ]
    weights = Ftrl(l1=1.5).fit(examples, n_features=303, n_classes=3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_calibration_recovers_a_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4_000, 3))
    labels = [
        rng.choice(3, p=probabilities) for probabilities in np.exp(log_softmax(logits))
    ]
    assert fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.1)
