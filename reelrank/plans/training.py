"""Query plans for training, extending and promoting models."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import serving, training
from reelrank.operators.baseline import fit_biases
from reelrank.operators.factorization import fit_implicit
from reelrank.operators.holdout import Holdout
from reelrank.operators.recommend import recommend_top_k
from reelrank.sources.dataset import Dataset


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings, save the model, and read back its user and movie vectors."""
    data = Dataset(spark, data_dir)
    return training.train(data["ratings"], data.empty_registry()).model.vectors()


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an initial model, then return each requester's top 10 movies with titles."""
    data = Dataset(spark, data_dir)
    store = data.working_copy("ratings", "movies", "links")
    return serving.train_and_serve(store, data.empty_registry(), data["requests"])


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start 10 iterations on current ratings from the saved movie factors; return all vectors."""
    data = Dataset(spark, data_dir)
    saved = training.warm_start(data["ratings"], data.catalog(), data.empty_registry())
    return saved.model.vectors()


def extend_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vectors for users and movies missing from the saved model, without a full refit."""
    data = Dataset(spark, data_dir)
    extended = training.extend(data["ratings"], data.working_registry())
    return extended.model.vectors().filter("n_ratings IS NOT NULL")


def retrain_with_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a new candidate against the saved model and report which is current afterward."""
    data = Dataset(spark, data_dir)
    return training.train_with_gate(data["ratings"], data.working_registry())


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global mean and per-user and per-movie biases as a baseline for factor models."""
    return fit_biases(Dataset(spark, data_dir)["ratings"])


def implicit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 movies each user is most likely to rate next, based on implicit feedback.

    The holdout set is excluded from training so it can be used to evaluate the recommendations.
    """
    train_df, _ = Holdout().split(Dataset(spark, data_dir)["ratings"])
    model = fit_implicit(train_df)
    return recommend_top_k(model.users, model.catalog, excluded=train_df)
