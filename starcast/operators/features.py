"""Feature vectors for (user, business) pairs, with 65 dimensions when the vocabularies are full."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import entities
from starcast.operators.entities import AS_OF_YEAR, FEATURE_DEFAULTS, Vocabulary
from starcast.operators.joins import narrow_lookup_join
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize
from starcast.sources.tables import InputSource
from starcast.threads import run_concurrently

# Model input order: these scalar features, then the category and city flags, then the feature crosses.
SCALAR_FEATURES = (
    "user_review_count",
    "user_avg_stars",
    "user_fans",
    "user_useful",
    "user_funny",
    "user_cool",
    "user_is_elite",
    "biz_stars",
    "biz_review_count",
    "is_open",
    "price_range",
    "checkin_count",
    "photo_count",
    "latitude",
    "longitude",
    "user_tenure",
    "user_compliments",
    "outdoor_seating",
    "bike_parking",
    "has_food_category",
    "has_restaurant_category",
    "good_for_kids",
    "has_tv",
    "noise_level",
    "attire",
    "delivery_available",
    "good_for_groups",
    "accepts_reservations",
    "has_takeout",
    "accepts_credit_cards",
    "has_parking_garage",
    "has_parking_street",
    "has_parking_validated",
    "has_parking_lot",
    "has_parking_valet",
)
PRODUCT_FEATURES = {
    "cross_stars": ("user_avg_stars", "biz_stars"),
    "cross_review_counts": ("user_review_count", "biz_review_count"),
    "cross_useful_tv": ("user_useful", "has_tv"),
    "cross_price_fans": ("price_range", "user_fans"),
    "cross_delivery_street": ("delivery_available", "has_parking_street"),
}

# Long-tailed counts, log-transformed after the feature crosses are computed.
LOG_SCALED_FEATURES = {
    "user_review_count",
    "user_fans",
    "user_useful",
    "user_funny",
    "user_cool",
    "checkin_count",
    "photo_count",
    "user_compliments",
    "cross_review_counts",
    "cross_price_fans",
}

# Name prefixes for each feature group. Unmatched features belong to the "attributes" group.
_GROUP_PREFIXES = {
    "user": ("user_",),
    "business": ("biz_", "is_open", "price_range", "latitude", "longitude"),
    "activity": ("checkin_count", "photo_count"),
    "encoding": ("cat_", "city_"),
    "cross": ("cross_",),
}
FEATURE_GROUPS = (*_GROUP_PREFIXES, "attributes")


def get_feature_group(name: str) -> str:
    """Return the group in ``FEATURE_GROUPS`` that a feature belongs to."""
    return next(
        (
            group
            for group, prefixes in _GROUP_PREFIXES.items()
            if name.startswith(prefixes)
        ),
        "attributes",
    )


def feature_side(name: str) -> str:
    """Return the entity that a scalar feature describes: ``user`` or ``business``."""
    return "user" if get_feature_group(name) == "user" else "business"


def feature_sql(name: str) -> str:
    """Build the SQL expression for a scalar feature or feature cross, applying defaults and log scaling."""
    input_cols = PRODUCT_FEATURES.get(name, [name])
    expr = " * ".join(
        f"double(coalesce({column}, {FEATURE_DEFAULTS.get(column, 0)}))"
        for column in input_cols
    )
    return f"coalesce(log1p({expr}), 0)" if name in LOG_SCALED_FEATURES else expr


def select_labelled_pairs(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the pairs with non-null ``stars``, aliased as ``label``."""
    return df.filter(F.col("stars").isNotNull()).select(
        *extra_cols, *PAIR_KEY, F.col("stars").alias("label")
    )


@dataclass(frozen=True)
class FeatureStore:
    """User and business feature tables, shared by training and scoring to keep their features consistent."""

    users: DataFrame
    businesses: DataFrame
    vocabulary: Vocabulary
    as_of_year: int

    @classmethod
    def build(
        cls,
        inputs: InputSource,
        vocabulary: Vocabulary | None = None,
        as_of_year: int = AS_OF_YEAR,
    ) -> Self:
        """Build both feature tables. Business features are pre-joined so pairs need only one join on ``business_id``."""
        records = inputs.read("businesses")
        vocabulary = vocabulary or Vocabulary.learn(records)
        activity = entities.activity_features(
            inputs.read("checkins"), inputs.read("photos")
        )
        businesses = entities.business_features(records, vocabulary).join(
            activity, "business_id", "full"
        )
        return cls(
            entities.user_features(inputs.read("user_profiles"), as_of_year),
            businesses,
            vocabulary,
            as_of_year,
        )

    def materialized(self) -> Self:
        """Return a copy with both tables materialized. Use this when the store is joined more than once."""
        spark = self.users.sparkSession
        users, businesses = run_concurrently(
            spark, lambda: materialize(self.users), lambda: materialize(self.businesses)
        )
        return replace(self, users=users, businesses=businesses)

    @property
    def names(self) -> list[str]:
        """The feature names in model input order, with one name per flag."""
        categories = [f"cat_{category}" for category in self.vocabulary.categories]
        cities = [f"city_{city}" for city in self.vocabulary.cities]
        return [*SCALAR_FEATURES, *categories, *cities, *PRODUCT_FEATURES]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the named feature columns to each row. IDs without a record get defaults, so no feature is null."""
        return _join_feature_tables(df, self.users, self.businesses).selectExpr(
            *df.columns,
            *[f"{feature_sql(name)} AS {name}" for name in SCALAR_FEATURES],
            *[
                f"{flags_sql} AS {name}"
                for name, flags_sql in self.flag_lists().items()
            ],
            *[f"{feature_sql(name)} AS {name}" for name in PRODUCT_FEATURES],
        )

    def attach_array(self, df: DataFrame) -> DataFrame:
        """Add the features to each row as a single ``features`` array, in the order of ``names``.

        Consecutive features from the same table are assembled once per ID before the join, minimizing work per pair.
        Assembling the columns from ``attach`` instead would also make a filter on a score depend on dozens of
        aliases, and Catalyst's constraint propagation is exponential in the number of aliases.
        """
        tables = {"user": self.users, "business": self.businesses}
        array_exprs = []
        for i, (entity, feature_names) in enumerate(
            groupby(SCALAR_FEATURES, feature_side)
        ):
            exprs, defaults = zip(
                *[
                    (feature_sql(name), FEATURE_DEFAULTS.get(name, 0))
                    for name in feature_names
                ],
                strict=True,
            )
            tables[entity] = tables[entity].selectExpr(
                "*", f"{_array_sql(exprs)} AS _run_{i}"
            )
            array_exprs.append(f"coalesce(_run_{i}, {_array_sql(defaults)})")
        array_exprs += [
            *self.flag_lists().values(),
            _array_sql(map(feature_sql, PRODUCT_FEATURES)),
        ]
        features = F.expr(f"concat({', '.join(array_exprs)})")
        return _join_feature_tables(df, tables["user"], tables["business"]).select(
            *df.columns, features.alias("features")
        )

    def with_record_flags(self, df: DataFrame) -> DataFrame:
        """Add ``has_user_record`` and ``has_business_record``, false for IDs that have no profile and use defaults."""
        users = self.users.selectExpr("user_id", "true AS has_user_record")
        businesses = self.businesses.selectExpr(
            "business_id", "biz_stars IS NOT NULL AS has_business_record"
        )
        flag_cols = ["has_user_record", "has_business_record"]
        return (
            _join_feature_tables(df, users, businesses)
            .select(*df.columns, *flag_cols)
            .fillna(False, flag_cols)
        )

    def flag_lists(self) -> dict[str, str]:
        """Return the SQL for each flag array, defaulting to a full-length array of zeros for a missing business."""
        vocabularies = {
            "category_flags": self.vocabulary.categories,
            "city_flags": self.vocabulary.cities,
        }
        return {
            name: f"coalesce({name}, array_repeat(0, {len(terms)}))"
            for name, terms in vocabularies.items()
        }


def _array_sql(elements: Iterable[object]) -> str:
    return f"array({', '.join(map(str, elements))})"


def _join_feature_tables(
    df: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Join both feature tables. The narrower user table goes first, as its columns are carried through the second join."""
    return narrow_lookup_join(
        narrow_lookup_join(df, users, "user_id"), businesses, "business_id"
    )
