"""Score delivered pair files by collaborative filtering, writing one output per file.

Files are committed in batches. Each batch is a commit under ``scored``, with the CSV outputs under
``predictions/file_id=<id>``, the scored rows in ``scores``, and each id's ``file_name`` in ``files``. After an
interruption, the next run skips committed files. A known file name with new content is treated as a new file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.jobs.ingest import quarantine_once
from starcast.operators.joins import salted_lookup_join
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.ratings import RatingMatrix
from starcast.sources.commits import CommitLog
from starcast.sources.csv_lines import (
    check_pair_lines,
    check_rating_lines,
    parse_pairs,
    parse_ratings,
    rejected,
)
from starcast.sources.deliveries import identify_files, new_files
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize, scratch_scope
from starcast.sources.sinks import write_predictions

FILES_PER_COMMIT = 200


def score_delivery(
    base_ratings: DataFrame,
    rating_lines: DataFrame,
    pair_lines: DataFrame,
    output: str,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Train on ``base_ratings`` followed by the delivered ratings, and return the pair files' committed scores."""
    spark = base_ratings.sparkSession
    rejected_lines = rejected(check_rating_lines(rating_lines)).unionByName(
        rejected(check_pair_lines(pair_lines))
    )
    quarantine_once(rejected_lines, f"{output}/quarantine")

    commit_log = CommitLog(spark, f"{output}/scored")
    input_files = materialize(identify_files(pair_lines))
    with scratch_scope(spark):
        pending_files = new_files(input_files, commit_log)
        if not (commit_log.commits and pending_files.isEmpty()):
            pairs = salted_lookup_join(
                parse_pairs(pair_lines),
                pending_files,
                "file_name",
                ["line_no"],
                "inner",
            )
            pairs = materialize(
                pairs.select("file_id", "line_no", "file_name", *PAIR_KEY)
            )
            model = NeighbourhoodModel.fit(
                RatingMatrix.from_logs(base_ratings, parse_ratings(rating_lines)), pairs
            )
            scores = materialize(model.predict(pairs).sortWithinPartitions("file_id"))
            _commit_scored_files(pending_files, scores, commit_log, files_per_commit)
    return salted_lookup_join(
        commit_log.read_all("scores"), input_files, "file_id", ["line_no"], "left_semi"
    ).drop("file_id")


def _commit_scored_files(
    files: DataFrame, scores: DataFrame, commit_log: CommitLog, files_per_commit: int
) -> None:
    pair_counts = scores.groupBy("file_id").agg(F.count("*").alias("n_pairs"))
    pending_files = files = materialize(
        files.join(pair_counts, "file_id", "left").fillna(0)
    )
    while batch := pending_files.orderBy("file_id").take(files_per_commit):
        in_batch = F.col("file_id").between(batch[0].file_id, batch[-1].file_id)
        with commit_log.commit("files") as commit:
            write_predictions(
                scores.filter(in_batch), f"{commit.path}/predictions", "file_id"
            )
            for file_id in (file.file_id for file in batch if not file.n_pairs):
                write_predictions(
                    scores.limit(0), f"{commit.path}/predictions/file_id={file_id}"
                )
            commit.write("scores", scores.filter(in_batch))
            commit.write("files", files.filter(in_batch))
        pending_files = files.filter(F.col("file_id") > batch[-1].file_id)
    if not commit_log.commits:
        commit_log.append("files", scores=scores, files=files)
