"""Evaluation queries for the saved model and for newly trained models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import evaluation
from reelrank.model import TrainingParams
from reelrank.operators import accuracy, list_quality, roc
from reelrank.operators.factorization import fit, refit
from reelrank.operators.holdout import Holdout
from reelrank.operators.recommend import recommend_top_k
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import JsonLog
from reelrank.sources.scratch import new_scratch_path

MODEL_SAVED_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)

_SCORED_PAIRS = ["user_id", "movie_id", "rating", "score"]


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every finite rating with ``is_test``, using a deterministic 80/20 split."""
    return Holdout().label(Dataset(spark, data_dir)["ratings"])


def score_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out ratings with the saved model, dropping pairs it cannot score."""
    data = Dataset(spark, data_dir)
    return (
        data.saved_model().score(Holdout().test(data["ratings"])).select(*_SCORED_PAIRS)
    )


def predict_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the held-out ratings."""
    train_df, test_df = Holdout().split(Dataset(spark, data_dir)["ratings"])
    return fit(train_df).predict(test_df).select(*_SCORED_PAIRS)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grid and relevance ROC AUC for a model fitted on 80% of the ratings."""
    evaluation_log = JsonLog(spark, new_scratch_path(spark, "evaluations"))
    return evaluation.evaluate(Dataset(spark, data_dir)["ratings"], evaluation_log)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test error for six factor count and penalty settings, flagging the best."""
    tuning_log = JsonLog(spark, new_scratch_path(spark, "tuning"))
    return evaluation.tune(Dataset(spark, data_dir)["ratings"], tuning_log)


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the error and relevance AUC per fold."""
    return evaluation.cross_validate(Dataset(spark, data_dir)["ratings"])


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and relevance AUC for each of the last three years, training on prior years."""
    return evaluation.backtest(Dataset(spark, data_dir)["ratings"])


def grid_labels_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and scores for the full user-movie grid, in sparse weighted form."""
    data = Dataset(spark, data_dir)
    return roc.sparse_grid(data.saved_model(), data["ratings"], Holdout())


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's exact grid and relevance ROC AUC on the held-out ratings."""
    data = Dataset(spark, data_dir)
    return roc.holdout_areas(
        data.saved_model(), data["ratings"], Holdout().test(data["ratings"])
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision curves, used to choose a recommendation score threshold."""
    data = Dataset(spark, data_dir)
    return roc.curve(data.saved_model().score(Holdout().test(data["ratings"])))


def saved_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's training loss, RMSE and MAE on the current ratings."""
    data = Dataset(spark, data_dir)
    return accuracy.training_loss(
        data.saved_model(), data["ratings"], TrainingParams.penalty
    )


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the saved model's error by user activity and movie popularity."""
    data = Dataset(spark, data_dir)
    return accuracy.errors_by_band(data.saved_model(), data["ratings"])


def monthly_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's rating coverage and error by month."""
    data = Dataset(spark, data_dir)
    return accuracy.monthly_drift(data.saved_model(), data["ratings"])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles of the saved model's prediction error per movie."""
    data = Dataset(spark, data_dir)
    return accuracy.error_quantiles(data.saved_model(), data["ratings"])


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-10 ranking metrics per user against movies liked after the model was saved."""
    data = Dataset(spark, data_dir)
    cutoff = int(MODEL_SAVED_AT.timestamp())
    return list_quality.list_metrics(data.saved_model(), data["ratings"], cutoff)


def full_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user AUC with held-out movies as positives and all unrated ones as negatives."""
    data = Dataset(spark, data_dir)
    return list_quality.per_user_auc(data.saved_model(), data["ratings"], Holdout())


def approx_full_grid_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC over the model's full grid, using predicted scores for unrated cells."""
    data = Dataset(spark, data_dir)
    return list_quality.sampled_grid_auc(data.saved_model(), data["ratings"], Holdout())


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the saved model recommends each movie, if ever, alongside its popularity."""
    data = Dataset(spark, data_dir)
    return list_quality.movie_exposure(data.saved_model(), data["ratings"])


def recommendation_genre_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's share of the saved model's recommendations with its share of likes."""
    data = Dataset(spark, data_dir)
    recommendations = recommend_top_k(data["user_factors"], data.catalog())
    return list_quality.genre_lift(recommendations, data["ratings"], data["movies"])


def list_churn_after_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's top-10 churn after a warm-start refit, as a pre-release check."""
    data = Dataset(spark, data_dir)
    saved = data.saved_model()
    refitted = refit(data["ratings"], saved.catalog)
    return list_quality.compare_recommendations(
        *(recommend_top_k(m.users, m.catalog) for m in (saved, refitted))
    )
