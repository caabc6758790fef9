"""Predict how users rate businesses. Paths may be files, folders or glob patterns on any Spark-supported storage."""

import argparse
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.scoring import CF_BLEND_WEIGHT
from starcast.jobs import ingest, predict
from starcast.jobs.promotion import Registry
from starcast.jobs.score_delivery import score_delivery
from starcast.operators import blend
from starcast.operators.boosting import FULL_MODEL_SETTINGS, BoostedModel, TreeSettings
from starcast.operators.entities import AS_OF_YEAR
from starcast.plans.catalogue import discover_queries, accepts_store
from starcast.session import build_session
from starcast.sources.commits import KeyedTable
from starcast.sources.data_folder import (
    FILE_NAMES,
    DataFolder,
    read_pairs,
    read_training_ratings,
)
from starcast.sources.filesystem import folder_size
from starcast.sources.json_fields import warn_of_missing_fields
from starcast.sources.json_lines import FEED_OF_TABLE, FEEDS
from starcast.sources.lines import read_lines
from starcast.sources.scratch import materialize, scratch_scope

Handler = Callable[[SparkSession, argparse.Namespace], None]


def _open_data_folder(spark: SparkSession, args: argparse.Namespace) -> DataFolder:
    return DataFolder(spark, args.data_folder, dict(args.field), args.ratings_file)


def _build_tree_settings(args: argparse.Namespace) -> TreeSettings:
    return TreeSettings(n_trees=args.trees, held_out_percent=args.hold_out)


def _run_blend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the test file with both models, write the blended predictions and report error metrics."""
    data = _open_data_folder(spark, args)
    result = predict.run_blended(
        data,
        args.test_file,
        args.output,
        _build_tree_settings(args),
        args.alpha,
        args.as_of_year,
    )
    buckets = result.report.orderBy("bucket").collect()
    print(f"predictions  {args.output}")
    print(f"rmse         {buckets[0].rmse}")
    for row in buckets:
        print(f"error {row.bucket}  {row.n}")
    print(f"seconds      {buckets[0].duration_seconds:.1f}")


def _run_collaborative_filtering(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a test CSV by collaborative filtering over a training CSV."""
    predict.run_neighbourhood(spark, args.train_file, args.test_file, args.output)


def _run_boosted_trees(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a test CSV with boosted trees trained on a data folder."""
    predict.run_boosted(
        _open_data_folder(spark, args),
        args.test_file,
        args.output,
        _build_tree_settings(args),
        args.as_of_year,
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the boosted-tree model and save it with its feature definitions."""
    model = BoostedModel.fit(
        _open_data_folder(spark, args), _build_tree_settings(args), args.as_of_year
    )
    print(predict.publish_model(spark, model, args.model))


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a test CSV with the latest saved model and the metadata in a data folder."""
    pairs = read_pairs(spark, args.test_file)
    predict.score_with_saved_model(
        args.model, _open_data_folder(spark, args), pairs, args.output
    )


def _run_score_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a training CSV plus delivered ratings, and score each delivered pair file not yet processed."""
    base_ratings = read_training_ratings(spark, args.train_file)
    scores = score_delivery(
        base_ratings,
        read_lines(spark, args.rating_files),
        read_lines(spark, args.pair_files),
        args.output,
    )
    print(f"{scores.count()} predictions under {args.output}")


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a delivery folder, retrain, serve the better blended model, and score the pair files with it."""

    def read_delivery(name: str) -> DataFrame:
        return read_lines(spark, f"{args.delivery_folder}/{FILE_NAMES[name]}")

    data = _open_data_folder(spark, args)
    registry = Registry(spark, args.store)
    feeds = [
        read_delivery(name).withColumn("feed", F.lit(feed))
        for name, feed in FEED_OF_TABLE.items()
    ]
    registry.delivered(data).take_in(
        read_delivery("ratings"),
        read_delivery("reviews"),
        reduce(DataFrame.union, feeds),
    )
    decision = registry.retrain(
        data, read_pairs(spark, args.test_file), _build_tree_settings(args)
    )
    registry.score(read_lines(spark, args.pair_files), args.output)
    print(f"served       {decision.served}")
    print(f"old rmse     {decision.old_rmse}")
    print(f"new rmse     {decision.new_rmse}")


def _run_cross_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune the blend weight by five-fold cross-validation on a data folder."""
    summary = blend.summarize_folds(
        blend.cross_validate(_open_data_folder(spark, args), _build_tree_settings(args))
    )
    print(f"best alpha   {summary.best_percent}%")
    print(f"rmse         {summary.rmse}")


def _run_field_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the fields in a data folder's metadata files, and warn about missing model fields."""
    audit = materialize(DataFolder(spark, args.data_folder).field_audit())
    audit.orderBy(F.desc("is_model_field"), "feed", "is_attribute", "field").show(
        200, truncate=False
    )
    warn_of_missing_fields(audit)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate raw files and load them into typed tables. Ingestion is idempotent."""
    lines = read_lines(spark, args.files)
    if args.kind == "rating":
        ingest.ingest_ratings(lines, args.store).groupBy("status").count().orderBy(
            "status"
        ).show()
    elif args.kind == "review":
        ingest.ingest_reviews(lines, args.store).orderBy("accepted", "file_name").show(
            truncate=False
        )
    else:
        print(
            f"{ingest.ingest_metadata(lines, args.kind, args.store).count()} records under {args.store}"
        )


def _run_list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the size in bytes and path of each folder that a table no longer references. Nothing is deleted."""
    for folder in KeyedTable(spark, args.table, keys=[]).superseded_folders():
        print(f"{folder_size(spark, folder)}\t{folder}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables, and write its result to a new Parquet folder."""
    options = {"store": args.store} if args.store else {}
    discover_queries()[args.name](spark, args.tables, **options).write.parquet(
        args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    field_options = argparse.ArgumentParser(add_help=False)
    field_options.add_argument(
        "--field",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "JSON_FIELD"),
        help="read a metadata column from a JSON field of another name; may be repeated",
    )
    field_options.add_argument(
        "--ratings-file",
        help="the ratings within the data folder; default: its one *train.csv",
    )
    training_options = argparse.ArgumentParser(add_help=False, parents=[field_options])
    training_options.add_argument(
        "--trees",
        type=int,
        default=FULL_MODEL_SETTINGS.n_trees,
        help="default: %(default)s",
    )
    training_options.add_argument(
        "--hold-out",
        type=int,
        default=0,
        metavar="PERCENT",
        help="stop adding trees when these pairs stop improving",
    )
    training_options.add_argument(
        "--as-of-year",
        type=int,
        default=AS_OF_YEAR,
        help="for tenure; default: %(default)s",
    )

    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    def add_path_args(subparser: argparse.ArgumentParser, *names: str) -> None:
        for name in names:
            subparser.add_argument(name)

    blend_parser = add_command("blend", _run_blend, training_options)
    blend_parser.add_argument(
        "--alpha",
        type=float,
        default=CF_BLEND_WEIGHT,
        help="the neighbourhood's share; default: %(default)s",
    )
    add_path_args(blend_parser, "data_folder", "test_file", "output")
    add_path_args(
        add_command("neighbourhood", _run_collaborative_filtering),
        "train_file",
        "test_file",
        "output",
    )
    add_path_args(
        add_command("trees", _run_boosted_trees, training_options),
        "data_folder",
        "test_file",
        "output",
    )
    add_path_args(
        add_command("train", _run_train, training_options), "data_folder", "model"
    )
    add_path_args(
        add_command("score", _run_score, field_options),
        "model",
        "data_folder",
        "test_file",
        "output",
    )
    add_path_args(
        add_command("score-delivery", _run_score_delivery),
        "train_file",
        "rating_files",
        "pair_files",
        "output",
    )
    retrain_parser = add_command("retrain", _run_retrain, training_options)
    add_path_args(
        retrain_parser,
        "data_folder",
        "test_file",
        "delivery_folder",
        "pair_files",
        "store",
        "output",
    )
    add_path_args(
        add_command("cross-validate", _run_cross_validate, training_options),
        "data_folder",
    )
    add_path_args(add_command("fields", _run_field_report), "data_folder")
    add_path_args(add_command("superseded", _run_list_superseded), "table")

    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument("kind", choices=["rating", "review", *FEEDS])
    add_path_args(ingest_parser, "files", "store")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--store",
        help="where an upsert or a stream keeps its tables from one run to the next",
    )
    add_path_args(query_parser, "tables", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one CLI command. Invalid arguments exit with a usage error before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.handler is _run_query
        and args.store
        and not accepts_store(discover_queries()[args.name])
    ):
        parser.error(f"{args.name} stores nothing, so it takes no --store")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.handler(spark, args)
