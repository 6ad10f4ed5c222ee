"""Language identification by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, lit, when

from reelrank.kernels.arrays import iter_slices
from reelrank.llm.columns import null_to_empty, set_default_batch_size, uniform_hash
from reelrank.llm.kernels.buffers import (
    code_points,
    flatten,
    pack,
    split,
    iter_texts,
    unpack,
)
from reelrank.llm.kernels.ftrl import Example, Ftrl, fit_temperature, log_softmax

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
# 32-bit golden ratio constant, the standard multiplier for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_STEP = 1 << 18
_CALIBRATION_STRIDE = 5
# Fraction of the sample allocated equally across languages, regardless of their frequency.
_UNIFORM_SAMPLE_FRACTION = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size depends only on the number of languages."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        """Return the calibrated probability of each language for the full text."""
        features, counts = count_ngrams(text)
        logits = _tf_idf(features, counts, self.idf) @ self.weights.take(
            features, axis=0
        )
        return np.exp(log_softmax(logits.astype(np.float64) / self.temperature))


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a Unicode letter."""
    return null_to_empty(text).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame, max_examples: int = 6000, optimizer: Ftrl = Ftrl(), seed: int = 0
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all eligible rows. The weights are fitted on a
    stratified, hash-based sample of at most ``max_examples`` distinct rows, so that every language
    is represented. A fifth of the sample is held out for temperature calibration. If no rows are
    eligible, the model has no languages.
    """
    set_default_batch_size(docs.sparkSession)
    labelled = docs.select("text", "lang").filter(
        col("lang").isNotNull() & has_letter("text")
    )
    n_rows = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(n_rows)
    idf = np.log((1 + sum(n_rows.values())) / (1 + _document_frequencies(labelled))) + 1
    idf = idf.astype(np.float32)

    training = []
    calibration = []
    n_seen = np.zeros(len(languages), int)
    for example in _sample_examples(labelled, n_rows, idf, max_examples, seed):
        n_seen[example[2]] += 1
        (training if n_seen[example[2]] % _CALIBRATION_STRIDE else calibration).append(
            example
        )
    weights = optimizer.fit(training, _N_FEATURES, len(languages))
    if not calibration:
        return LanguageModel(languages, idf, weights)
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration]
    )
    temperature = fit_temperature(logits, [label for _, _, label in calibration])
    return LanguageModel(languages, idf, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, using the full ``text`` as the only input.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first.
    """
    set_default_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        rows = [_predict_language(local_model, text) for text in iter_texts(texts)]
        return pa.array(
            rows, pa.struct([("lang", pa.string()), ("score", pa.float64())])
        )

    prediction = predict(when(has_letter("text"), col("text")))
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram hashes of the lowercased text and their counts."""
    symbols = code_points(f" {text.lower()} ")
    if len(symbols) > _CHARS_PER_STEP:
        chunks = iter_slices(len(symbols), _CHARS_PER_STEP)
        counts = sum(
            np.bincount(_hash_ngrams(symbols, chunk), minlength=_N_FEATURES)
            for chunk in chunks
        )
        return np.flatnonzero(counts), counts[counts > 0]
    ngrams = _hash_ngrams(symbols, slice(0, len(symbols)))
    ngrams.sort()
    is_boundary = np.ones(len(ngrams) + 1, bool)
    np.not_equal(ngrams[1:], ngrams[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return ngrams[boundaries[:-1]].astype(np.int64), boundaries[1:] - boundaries[:-1]


def _hash_ngrams(symbols: np.ndarray, starts: slice) -> np.ndarray:
    """Return the feature indices of all n-grams that start in the given range."""
    symbols = symbols[starts.start : starts.stop + _MAX_NGRAM_LENGTH - 1]
    hashes = symbols * _MULTIPLIER
    hashes_by_length = [hashes]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ symbols[offset:]) * _MULTIPLIER
        hashes_by_length.append(hashes)
    n_starts = starts.stop - starts.start
    return np.concatenate([part[:n_starts] for part in hashes_by_length]) >> (
        32 - _FEATURE_BITS
    )


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return values / np.sqrt(values @ values)


def _predict_language(model: LanguageModel, text: str) -> tuple[str, float]:
    if not text or not model.languages:
        return UNDETERMINED, 0.0
    probabilities = model.probabilities(text)
    best_index = probabilities.argmax()
    return model.languages[best_index], probabilities[best_index]


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            for text in iter_texts(batch["text"]):
                n_docs[count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(n_docs), "n_docs": n_docs[n_docs > 0]}
        )

    counts = labelled.select("text").mapInArrow(
        count_partition, "feature bigint, n_docs bigint"
    )
    features, totals = counts.groupBy("feature").sum("n_docs").toArrow().columns
    return np.bincount(features.to_numpy(), totals.to_numpy(), _N_FEATURES)


def _sample_examples(
    labelled: DataFrame,
    n_rows: dict[str, int],
    idf: np.ndarray,
    max_examples: int,
    seed: int,
) -> list[Example]:
    """Sample examples in a pseudorandom order that is independent of partitioning."""
    if not n_rows:
        return []
    languages = sorted(n_rows)
    base_rate = max_examples / sum(n_rows.values())
    min_per_lang = _UNIFORM_SAMPLE_FRACTION * max_examples / len(languages)
    fractions = lit(
        [min(max(base_rate, min_per_lang / n_rows[lang]), 1.0) for lang in languages]
    )
    label = array_position(lit(languages), col("lang")).cast("int") - 1
    draw = uniform_hash(seed, "text", "lang") / fractions[label]

    @arrow_udf("features binary, counts binary")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        ngram_counts = [count_ngrams(text) for text in iter_texts(texts)]
        columns = [pack(*flatten(column, np.uint32)) for column in zip(*ngram_counts)]
        return pa.StructArray.from_arrays(columns, ["features", "counts"])

    sample = labelled.select("text", label.alias("label"), draw.alias("draw")).filter(
        "draw < 1"
    )
    ngrams = extract_ngrams("text")
    rows = (
        sample.distinct()
        .select("draw", "label", ngrams["features"], ngrams["counts"])
        .toArrow()
    )
    _, labels, features, counts = rows.sort_by("draw")[:max_examples].columns
    features, counts = (
        split(*unpack(column, np.uint32)) for column in (features, counts)
    )
    return [
        (doc_features, _tf_idf(doc_features, doc_counts, idf), label)
        for doc_features, doc_counts, label in zip(features, counts, labels.to_pylist())
    ]
