"""Persisted feature tables, updated incrementally from deliveries of raw metadata lines.

Each delivery is identified by its label (by default a fingerprint of its lines) and is applied at most once.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import entities
from starcast.operators.entities import AS_OF_YEAR, Vocabulary
from starcast.operators.features import FeatureStore
from starcast.sources.commits import CommitLog, KeyedTable, fingerprint
from starcast.sources.filesystem import read_text, write_text
from starcast.sources.json_lines import parse_metadata
from starcast.sources.scratch import materialize


class FeatureTables:
    """User, business and activity feature tables stored under one path.

    ``load_*`` performs a full load, skipped if the same records were loaded before. ``merge_*`` upserts a delivery.
    The ``as_of_year`` of the first load is persisted and used for all later runs.
    """

    def __init__(self, spark: SparkSession, path: str, as_of_year: int = AS_OF_YEAR):
        self.spark = spark
        self.users = KeyedTable(spark, f"{path}/user_features", ["user_id"])
        self.businesses = KeyedTable(
            spark, f"{path}/business_features", ["business_id"]
        )
        self.activity = KeyedTable(spark, f"{path}/activity_features", ["business_id"])
        self._vocabulary = CommitLog(spark, f"{path}/vocabulary")
        self._years = CommitLog(spark, f"{path}/as_of_year")
        self.as_of_year = (
            int(self._years.latest.label) if self._years.commits else as_of_year
        )

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(
            **json.loads(
                read_text(self.spark, f"{self._vocabulary.latest.path}/vocabulary.json")
            )
        )

    def feature_store(self) -> FeatureStore:
        """Return the current snapshot of the tables for training or scoring."""
        businesses = self.businesses.read().join(
            self.activity.read(), "business_id", "full"
        )
        return FeatureStore(
            self.users.read(), businesses, self.vocabulary, self.as_of_year
        )

    def load_users(self, profiles: DataFrame) -> None:
        if not self._years.commits:
            self._years.append(str(self.as_of_year))
        self.users.load(
            entities.user_features(profiles, self.as_of_year), fingerprint(profiles)
        )

    def load_businesses(self, records: DataFrame) -> None:
        """Fit the vocabulary and load business features.

        Merges never refit the vocabulary, so flag positions stay compatible with trained models.
        """
        label = fingerprint(records)
        if not self.businesses.has(label):
            with self._vocabulary.commit(label) as commit:
                write_text(
                    self.spark,
                    f"{commit.path}/vocabulary.json",
                    json.dumps(asdict(Vocabulary.learn(records))),
                )
            self.businesses.load(
                entities.business_features(records, self.vocabulary), label
            )

    def load_activity(self, checkins: DataFrame, photos: DataFrame) -> None:
        label = f"{fingerprint(checkins)}-{fingerprint(photos)}"
        self.activity.load(
            entities.activity_features(checkins, photos).fillna(0), label
        )

    def merge_users(self, lines: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert user features, replacing matched rows entirely. Return the table with each row's ``outcome``."""
        updates = entities.user_features(parse_metadata(lines, "user"), self.as_of_year)
        return _upsert_rows(self.users, updates, label or fingerprint(lines))

    def merge_businesses(self, lines: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert business features like ``merge_users``, using the stored vocabulary."""
        updates = entities.business_features(
            parse_metadata(lines, "business"), self.vocabulary
        )
        return _upsert_rows(self.businesses, updates, label or fingerprint(lines))

    def merge_activity(
        self, checkin_lines: DataFrame, photo_lines: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Overwrite check-in totals and increment photo counts. Return the table with a ``delivered`` flag."""
        updates = materialize(
            entities.activity_features(
                parse_metadata(checkin_lines, "checkin"),
                parse_metadata(photo_lines, "photo"),
            )
        )
        existing = self.activity.rows_of(updates).toDF(
            "business_id", "checkins", "photos"
        )
        merged = updates.join(existing, "business_id", "left").select(
            "business_id",
            F.coalesce("checkin_count", "checkins", F.lit(0)).alias("checkin_count"),
            (
                F.coalesce("photo_count", F.lit(0)) + F.coalesce("photos", F.lit(0))
            ).alias("photo_count"),
        )
        self.activity.upsert(
            merged, label or fingerprint(checkin_lines.unionByName(photo_lines))
        )
        delivered_flags = updates.select("business_id", F.lit(True).alias("delivered"))
        return (
            self.activity.read()
            .join(delivered_flags, "business_id", "left")
            .fillna(False)
        )


def _upsert_rows(table: KeyedTable, updates: DataFrame, label: str) -> DataFrame:
    updates = materialize(updates)
    existing_keys = table.read().select(*table.keys, F.lit("replaced").alias("outcome"))
    outcomes = (
        updates.select(*table.keys)
        .join(existing_keys, table.keys, "left")
        .fillna("inserted", ["outcome"])
    )
    table.upsert(updates, label)
    return outcomes.join(table.read(), table.keys, "right").fillna("kept", ["outcome"])
