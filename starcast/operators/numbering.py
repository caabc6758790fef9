"""Integer indices that replace user and business ids in joins with a large fan-out.

Ids are long random strings, which do not compress and make up most of a shuffled row. Indices preserve the ids' sort
order, so comparisons and tie-breaks are unchanged. An index is valid only for the indexer that assigned it.
"""

from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import narrow_lookup_join
from starcast.sources.scratch import materialize

PAIR_INDEX_COLUMNS = ("user_no", "business_no")
# The low bits of ``monotonically_increasing_id``, which hold the row number within a partition.
_ROW_BITS = 33


def _short_form(key: str) -> Column:
    return F.when(F.col(key).isNotNull(), F.xxhash64(key))


@dataclass(frozen=True)
class IdIndexer:
    """Maps ids in column ``key`` to indices in column ``number``. If ``table`` is None, the ids are already indices."""

    table: DataFrame | None
    key: str
    number: str

    @classmethod
    def build(cls, rows: DataFrame, key: str, number: str) -> Self:
        """Index the distinct ids consecutively from 1. Collects one count per sorted partition to the driver."""
        sorted_ids = materialize(
            rows.select(key)
            .distinct()
            .orderBy(key)
            .withColumn("at", F.monotonically_increasing_id())
        )
        partition_id = F.shiftright("at", _ROW_BITS)
        row_offset = F.col("at") % (1 << _ROW_BITS)
        partition_sizes = dict(sorted_ids.groupBy(partition_id).count().collect())
        start_indices = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
        return cls(
            sorted_ids.select(
                key,
                (
                    F.lit(list(start_indices))[partition_id.cast("int")] + row_offset
                ).alias(number),
            ),
            key,
            number,
        )

    def with_ids(self, rows: DataFrame) -> DataFrame:
        """Like ``decode``, but keeps the indices in the ``number`` column."""
        return self.decode(rows.withColumn(self.number, F.col(self.key)))

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` (``key`` by default) with their indices. Unknown ids become null."""
        return self._translate(rows, columns, self.key, self.number)

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace indices with their original ids. The inverse of ``encode``."""
        return self._translate(rows, columns, self.number, self.key)

    def shortened(self, rows: DataFrame) -> tuple[Self, DataFrame]:
        """Return this indexer and ``rows`` with ids replaced by 64-bit hashes, or unchanged on a hash collision.

        The table must contain every id in ``rows``, since an unknown id could collide with a known one.
        """
        if self.table is None:
            return self, rows
        hashed_table = self.table.withColumn(self.key, _short_form(self.key))
        if not hashed_table.groupBy(self.key).count().filter("count > 1").isEmpty():
            return self, rows
        return replace(self, table=hashed_table), rows.withColumn(
            self.key, _short_form(self.key)
        )

    def _translate(
        self, rows: DataFrame, columns: tuple[str, ...], source: str, target: str
    ) -> DataFrame:
        if self.table is None:
            return rows
        for column in columns or [self.key]:
            mapping = self.table.selectExpr(
                f"{source} AS {column}", f"{target} AS _translated"
            )
            joined = narrow_lookup_join(rows, mapping, column)
            rows = joined.withColumn(column, F.col("_translated")).select(*rows.columns)
        return rows


@dataclass(frozen=True)
class PairIndexer:
    """Indexers for both ids of a (user, business) pair."""

    users: IdIndexer = IdIndexer(None, "user_id", "user_no")
    businesses: IdIndexer = IdIndexer(None, "business_id", "business_no")

    @classmethod
    def of_pairs(cls, pairs: DataFrame) -> Self:
        return cls(
            IdIndexer.build(pairs, "user_id", "user_no"),
            IdIndexer.build(pairs, "business_id", "business_no"),
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        return self.users.encode(self.businesses.encode(rows))

    def encode_own(self, rows: DataFrame) -> DataFrame:
        """Like ``encode``, for the rows this indexer was built from. Hashes their ids first to reduce shuffle size."""
        user_indexer, rows = self.users.shortened(rows)
        business_indexer, rows = self.businesses.shortened(rows)
        return user_indexer.encode(business_indexer.encode(rows))

    def decode(self, rows: DataFrame) -> DataFrame:
        return self.users.decode(self.businesses.decode(rows))
