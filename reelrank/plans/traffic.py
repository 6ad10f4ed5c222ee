"""Query plans for site traffic: rating submissions and recommendation requests."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.intake import add_submissions
from reelrank.operators import requests, submissions
from reelrank.operators.joins import lookup_join
from reelrank.operators.recommend import recommend_for_users
from reelrank.operators.replay import compute_online_predictions
from reelrank.sources.dataset import Dataset


def add_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all submissions and return the ratings table; first write wins per user and movie."""
    data = Dataset(spark, data_dir)
    store = data.working_copy("ratings")
    add_submissions(store, data["submissions"])
    return store.read("ratings")


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid form field with its raw value and error type."""
    return submissions.find_field_errors(Dataset(spark, data_dir)["submissions"])


def retrain_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accepted submissions in consecutive batches of 100; a full one triggers a refit."""
    data = Dataset(spark, data_dir)
    accepted_df = submissions.get_accepted_submissions(
        data["submissions"], data["ratings"]
    )
    return submissions.summarize_refit_batches(accepted_df)


def refused_reratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicate submissions rejected by the first-write-wins rule."""
    data = Dataset(spark, data_dir)
    return submissions.summarize_rejected_duplicates(
        data["submissions"], data["ratings"]
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: whether the saved model can serve it, and if not, why."""
    data = Dataset(spark, data_dir)
    return requests.request_statuses(data["requests"], data["user_factors"])


def request_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of served requests whose user soon rates a recommended movie."""
    data = Dataset(spark, data_dir)
    model = data.saved_model()
    requests_df = requests.timed_requests(data["requests"]).distinct()
    served_df = lookup_join(
        requests_df, model.users.select("user_id"), "user_id", "left_semi"
    )
    recs_df = recommend_for_users(model, requests.requesters(data["requests"]))
    submissions_df = submissions.get_timestamped_submissions(data["submissions"])
    return requests.daily_hit_rate(served_df, recs_df, submissions_df)


def request_model_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's serving model version and count of accepted ratings pending a refit."""
    data = Dataset(spark, data_dir)
    accepted_df = submissions.get_accepted_submissions(
        data["submissions"], data["ratings"]
    )
    return requests.model_staleness(
        requests.timed_requests(data["requests"]).distinct(), accepted_df
    )


def replay_live_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each accepted rating with the saved model and with a user vector updated online."""
    data = Dataset(spark, data_dir)
    accepted_df = submissions.get_accepted_submissions(
        data["submissions"], data["ratings"]
    )
    return compute_online_predictions(accepted_df, data["ratings"], data.saved_model())
