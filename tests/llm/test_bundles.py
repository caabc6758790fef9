import numpy as np
import pyarrow as pa

from starcast.llm.bundles import shuffle_to_buckets, cogroup_buckets
from tests.llm.corpus import to_multiset


def test_shuffle_routes_rows_correctly_with_millions_of_buckets(spark):
    n_buckets = 20_000_000

    def assign_buckets(batch):
        ids = batch["id"].to_numpy()
        return [pa.table({"id": ids, "bucket": ids % 100 * 1_234_567 % n_buckets})]

    def add_bucket_column(bucket, table):
        return table.append_column("bucket", [np.full(len(table), bucket)])

    result_df = cogroup_buckets(
        [shuffle_to_buckets(spark.range(300), assign_buckets, n_buckets)],
        add_bucket_column,
        "id long, bucket long",
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (i, i % 100 * 1_234_567 % n_buckets) for i in range(300)
    )
