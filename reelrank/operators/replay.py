"""Replay submitted ratings in order to measure the gain from online user updates between refits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank import settings
from reelrank.functions.ratings import select_rating_triples
from reelrank.kernels.arrays import iter_blocks, positions_in_runs, find_runs, to_matrix
from reelrank.kernels.ridge import running_predictions
from reelrank.model import FactorModel, TrainingParams
from reelrank.operators.joins import lookup_join
from reelrank.operators.sizes import repartition_for_compute
from reelrank.sources.scratch import materialize

_SUBMISSION_COLUMNS = ["seq", "user_id", "movie_id", "rating"]
_PREDICTION_SCHEMA = (
    "seq bigint, user_id bigint, movie_id bigint, rating double, n_history bigint, "
    "live_score double"
)


def compute_online_predictions(
    accepted: DataFrame,
    ratings: DataFrame,
    model: FactorModel,
    penalty: float = TrainingParams.penalty,
) -> DataFrame:
    """Return each accepted submission with the model's ``saved_score`` and a ``live_score``.

    ``live_score`` uses a user vector fitted to the ``n_history`` prior ratings: finite stored
    ratings and earlier accepted submissions. It is null without history, and ``saved_score`` is
    null for users missing from the model. Movies missing from the model are dropped, so the
    catalog size bounds the number of rows per user.
    """
    block_size = max(settings.rows_per_task(accepted.sparkSession) // 5, 1)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_size, keep_together="user_id"):
            yield from _replay_block(block, penalty).to_batches()

    submissions = materialize(accepted.select(*_SUBMISSION_COLUMNS))
    user_ids = submissions.select("user_id").distinct()
    stored_ratings = lookup_join(
        select_rating_triples(ratings), user_ids, "user_id", "left_semi"
    )
    history = submissions.unionByName(stored_ratings, allowMissingColumns=True)
    vectors = model.movies.select("movie_id", "features")
    if model.catalog.fits_in_memory:
        by_user = repartition_for_compute(history, "user_id").join(
            vectors.hint("broadcast"), "movie_id"
        )
    else:
        by_user = repartition_for_compute(
            lookup_join(history, vectors, "movie_id"), "user_id"
        )
    sorted_history = by_user.sortWithinPartitions("user_id", "seq", "movie_id")
    predictions = sorted_history.mapInArrow(predict, _PREDICTION_SCHEMA)
    scored = model.score(predictions, keep_unknown=True)
    return scored.selectExpr(
        *_SUBMISSION_COLUMNS, "n_history", "score AS saved_score", "live_score"
    )


def _replay_block(block: pa.Table, penalty: float) -> pa.Table:
    """Score each submission in the block from the user's prior ratings.

    The block must contain all rows of each user: stored ratings first, then submissions in order.
    """
    user_ids = block["user_id"].to_numpy()
    ratings = block["rating"].to_numpy()
    vectors = to_matrix(block["features"])
    is_submission = block["seq"].is_valid().to_numpy()
    scores = []
    for start, size in zip(*find_runs(user_ids)):
        user_rows = slice(start, start + size)
        n_stored = size - np.count_nonzero(is_submission[user_rows])
        scores.append(
            running_predictions(
                vectors[user_rows], ratings[user_rows], n_stored, penalty
            )
        )
    n_history = positions_in_runs(user_ids)[is_submission]
    return (
        block.select(_SUBMISSION_COLUMNS)
        .filter(is_submission)
        .append_column("n_history", pa.array(n_history))
        .append_column(
            "live_score", pa.array(np.concatenate(scores), mask=n_history == 0)
        )
    )
