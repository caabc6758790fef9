import json

from starcast.operators import similarity
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.numbering import IdIndexer
from starcast.sources.buckets import BucketedTable
from tests.brute_force import ReferenceModel, generate_rating_log
from tests.support import assert_same_rows, numbered, table
from tests.test_similarity import build_rating_matrix


def test_indices_are_contiguous_and_ordered_by_id_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys_df = session.range(300).selectExpr("md5(string(id % 100)) AS key")
    indexer = IdIndexer.build(keys_df, "key", "number")
    assert [row.number for row in sorted(indexer.table.collect())] == list(
        range(1, 101)
    )
    assert_same_rows(indexer.decode(indexer.encode(keys_df)), keys_df)


def test_legacy_model_saved_with_string_ids_still_predicts(spark, tmp_path):
    ratings = generate_rating_log(5)
    matrix = build_rating_matrix(spark, ratings)
    means_df = matrix.businesses.selectExpr(
        "business_id AS neighbour_id", "business_mean AS neighbour_mean"
    )
    links_df = similarity.build_neighbour_weights(similarity.similarities(matrix)).join(
        means_df, "neighbour_id"
    )
    for name, df in {"ratings": matrix.current, "users": matrix.users}.items():
        BucketedTable.write(df, str(tmp_path / name), "user_id")
    for name, df in {"businesses": matrix.businesses, "links": links_df}.items():
        BucketedTable.write(df, str(tmp_path / name), "business_id")
    (tmp_path / "model.json").write_text(
        json.dumps({"global_mean": 3.0, "max_history": 64, "history_limit": 64})
    )
    batch_df = table(spark, "user_id string, business_id string", [("u1", "b2")])
    predictions_df = (
        NeighbourhoodModel.load(spark, str(tmp_path))
        .narrowed_to(batch_df)
        .predict(batch_df)
    )
    assert_same_rows(
        predictions_df, [("u1", "b2", *ReferenceModel(ratings).score("u1", "b2"))]
    )
