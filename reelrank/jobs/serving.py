"""Jobs that generate and serve recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.jobs.loading import CsvLocations, ingest_delivery
from reelrank.jobs.training import train
from reelrank.model import FactorModel, TrainingParams
from reelrank.operators.recommend import (
    LIST_LENGTH,
    serve_requests,
    with_movie_details,
    recommend_top_k,
)
from reelrank.sources.models import ModelRegistry
from reelrank.sources.store import Store


def publish_recommendations(
    store: Store, model: FactorModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Overwrite and return the ``lists`` table with the top ``k`` movies for each model user."""
    with store.commit() as commit:
        return commit.replace("lists", recommend_top_k(model.users, model.catalog, k))


def train_and_serve(
    store: Store,
    registry: ModelRegistry,
    requests: DataFrame,
    params: TrainingParams = TrainingParams(),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Train and save a model, then serve the requests, all from one snapshot of the store."""
    snapshot = store.snapshot()
    model = train(snapshot.read("ratings"), registry, params).model
    return serve_requests(
        requests, model, snapshot.read("movies"), snapshot.read("links"), k
    )


def build_from_files(
    locations: CsvLocations,
    store: Store,
    registry: ModelRegistry,
    params: TrainingParams = TrainingParams(),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Ingest CSV files, train a model, and write every user's recommendations to ``titled_lists``.

    Each step fully overwrites its output, so rerunning after an interruption gives the same tables.
    """
    ingest_delivery(store, locations)
    model = train(store.read("ratings"), registry, params).model
    recommendations = recommend_top_k(model.users, model.catalog, k)
    with store.commit() as commit:
        enriched = with_movie_details(
            recommendations, commit.read("movies"), commit.read("links")
        )
        return commit.replace("titled_lists", enriched)
