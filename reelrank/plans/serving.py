"""Query plans for recommendations and nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import intake, serving
from reelrank.operators import approximate, neighbors, recommend, segments
from reelrank.operators.catalog import movie_titles
from reelrank.operators.joins import lookup_join
from reelrank.operators.requests import requesters
from reelrank.sources.dataset import Dataset


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies, with title and IMDb ID, for each requesting user in the model."""
    data = Dataset(spark, data_dir)
    model = data.saved_model()
    return recommend.serve_requests(
        data["requests"], model, data["movies"], data["links"]
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of the top 10 movies for each user in the saved model."""
    data = Dataset(spark, data_dir)
    return serving.publish_recommendations(data.working_copy(), data.saved_model())


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies, excluding any for which they have a rating row."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_top_k(
        data["user_factors"], data.catalog(), excluded=data["ratings"]
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to each valid requester, using the most rated ones for cold-start users."""
    data = Dataset(spark, data_dir)
    user_ids = requesters(data["requests"])
    return recommend.recommend_with_popularity_fallback(
        data.saved_model(), user_ids, data["ratings"]
    )


def recommend_in_favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies in their most frequently liked genre."""
    data = Dataset(spark, data_dir)
    recs_df = recommend.recommend_by_favorite_genre(
        data.saved_model(), data["ratings"], data["movies"]
    )
    return recs_df.select("user_id", "rank", "genre", "movie_id", "score")


def recommend_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each user's top 50 candidates for diversity and return 10 of them."""
    return recommend.recommend_with_diversity(Dataset(spark, data_dir).saved_model())


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies, pruning candidates that cannot qualify before scoring."""
    return approximate.recommend_with_norm_pruning(
        Dataset(spark, data_dir).saved_model()
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each of a user's top 10 movies with the most similar movie they already liked."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_with_explanations(data.saved_model(), data["ratings"])


def refresh_changed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new recommendations into ``lists`` for only the users with an accepted submission."""
    data = Dataset(spark, data_dir)
    store = data.working_copy("ratings")
    refresh = intake.UserRefresh(data.catalog())
    intake.add_submissions(store, data["submissions"], [refresh.update_lists])
    return store.read("lists")


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top 10 users by predicted score, excluding those who have rated it."""
    data = Dataset(spark, data_dir)
    return recommend.find_top_users_per_movie(data.saved_model(), data["ratings"])


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbors in the saved model, with their titles."""
    data = Dataset(spark, data_dir)
    titles_df = movie_titles(data["movies"]).toDF("similar_id", "similar_title")
    neighbors_df = neighbors.find_similar_movies(data["movie_factors"])
    return lookup_join(neighbors_df, titles_df, "similar_id", "left").select(
        *neighbors_df.columns, "similar_title"
    )


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbors by co-occurrence of user likes."""
    return neighbors.co_liked(Dataset(spark, data_dir)["ratings"])


def recommend_from_co_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated neighbors of each user's liked movies, as a model-free baseline."""
    ratings_df = Dataset(spark, data_dir)["ratings"]
    return neighbors.recommend_from_neighbors(
        ratings_df, neighbors.co_liked(ratings_df)
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbors per user, avoiding an all-pairs comparison."""
    return approximate.find_similar_users(Dataset(spark, data_dir)["user_factors"])


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the saved model's users into 20 segments, each with its top-scoring movie."""
    return segments.cluster_users(Dataset(spark, data_dir).saved_model())
