"""Streaming inference using models that are persisted before the stream starts."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.blend import with_blend
from starcast.operators.boosting import FULL_MODEL_SETTINGS, BoostedModel, TreeSettings
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.ratings import RatingMatrix
from starcast.sources.commits import CommitLog
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.tables import InputSource
from starcast.streaming.runner import StreamJob


def load_or_fit_neighbourhood(
    spark: SparkSession, inputs: InputSource, path: str
) -> NeighbourhoodModel:
    """Load the model under ``path``, fitting it only if none exists so that scores are consistent across restarts."""
    versions = CommitLog(spark, f"{path}/neighbourhood")
    if not versions.commits:
        with versions.commit("model") as version:
            NeighbourhoodModel.fit(RatingMatrix.from_log(inputs.read("ratings"))).save(
                version.path
            )
    return NeighbourhoodModel.load(spark, versions.latest.path)


def load_or_fit_trees(
    spark: SparkSession,
    inputs: InputSource,
    path: str,
    settings: TreeSettings = FULL_MODEL_SETTINGS,
) -> BoostedModel:
    """Like ``load_or_fit_neighbourhood``, but for the boosted tree model and its feature tables."""
    versions = CommitLog(spark, f"{path}/boosted")
    if not versions.commits:
        with versions.commit("model") as version:
            BoostedModel.fit(inputs, settings).save_with_feature_tables(version.path)
    return BoostedModel.load(spark, versions.latest.path)


def score_requests(
    requests_df: DataFrame,
    neighbourhood_model: NeighbourhoodModel,
    boosted_model: BoostedModel,
    path: str,
) -> StreamJob:
    """Score each request with both models, and append both scores and their blend to the predictions table."""
    predictions_log = CommitLog(requests_df.sparkSession, f"{path}/predictions")

    def store_batch(batch_df: DataFrame, label: str) -> None:
        if not predictions_log.has(label):
            cf_scored_df = neighbourhood_model.narrowed_to(batch_df).predict(
                batch_df, "cf_score"
            )
            predictions_log.append(
                label,
                rows=with_blend(cf_scored_df, boosted_model.narrowed_to(batch_df)),
            )

    return StreamJob(
        requests_df.select("line_no", *PAIR_KEY),
        path,
        store_batch,
        lambda: predictions_log.read_all("rows"),
    )
