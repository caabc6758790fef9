"""User and business feature tables, with one row per ID built from its latest record."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions import profile_fields as fields
from starcast.functions.numeric import flag
from starcast.functions.scoring import NEUTRAL_STARS
from starcast.operators.ordering import latest_per_key
from starcast.sources.schemas import (
    ATTIRE_KEY,
    COMPLIMENT_FIELDS,
    NOISE_KEY,
    PARKING_KEY,
    PRICE_KEY,
    BOOLEAN_ATTRIBUTES,
)

AS_OF_YEAR = 2025
N_CATEGORIES = 15
N_CITIES = 10

# Default values for when a field or the whole record is missing. Unlisted features default to 0.
FEATURE_DEFAULTS = {
    "user_avg_stars": NEUTRAL_STARS,
    "biz_stars": NEUTRAL_STARS,
    "is_open": 1,
    "price_range": 2,
    "noise_level": 1,
}

# Ordinal encodings for attribute values, and the keywords behind the binary flags.
NOISE_LEVELS = {"quiet": 0, "average": 1, "loud": 2, "very_loud": 3}
ATTIRE_LEVELS = {"casual": 0, "dressy": 1, "formal": 2}
PARKING_KINDS = ("garage", "street", "validated", "lot", "valet")
CATEGORY_SUBSTRINGS = {
    "has_food_category": "Food",
    "has_restaurant_category": "Restaurants",
}


def fill_feature_defaults(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Fill nulls in the given feature columns with their default values."""
    return df.fillna({name: FEATURE_DEFAULTS.get(name, 0) for name in features})


def most_frequent(df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` values of a single-column DataFrame with count and rank, breaking ties by code point."""
    (column,) = df.columns
    order = [F.desc("n"), F.asc(column)]
    top = df.groupBy(column).agg(F.count("*").alias("n")).orderBy(*order).limit(n)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def top_categories(businesses: DataFrame, n: int = N_CATEGORIES) -> DataFrame:
    """Return the ``n`` most frequent categories, counting every entry in every record, including superseded ones."""
    entries = fields.category_entries(F.col("categories"))
    return most_frequent(businesses.select(F.explode(entries).alias("category")), n)


def top_cities(businesses: DataFrame, n: int = N_CITIES) -> DataFrame:
    """Return the ``n`` most frequent cities across all records. A missing city counts as the empty string."""
    return most_frequent(
        businesses.select(fields.normalize_city(F.col("city")).alias("city")), n
    )


@dataclass(frozen=True)
class Vocabulary:
    """The categories and cities to encode as binary flags. A trained model depends on their order."""

    categories: list[str]
    cities: list[str]

    @classmethod
    def learn(
        cls,
        businesses: DataFrame,
        n_categories: int = N_CATEGORIES,
        n_cities: int = N_CITIES,
    ) -> Self:
        """Build a vocabulary from the most frequent categories and cities, in descending order of frequency."""
        categories = top_categories(businesses, n_categories)
        cities = top_cities(businesses, n_cities)
        unioned = categories.unionByName(cities, allowMissingColumns=True)
        entries = sorted(unioned.collect(), key=lambda row: row.rank_no)
        return cls(
            [row.category for row in entries if row.category is not None],
            [row.city for row in entries if row.city is not None],
        )

    def flags(self) -> dict[str, Column]:
        """Build the category and city flag arrays. A null city sets no flag, not even the empty-string flag."""
        entries = fields.category_entries(F.col("categories"))
        flag_lists = {
            "category_flags": [
                flag(F.array_contains(entries, category))
                for category in self.categories
            ],
            "city_flags": [flag(F.col("city") == city) for city in self.cities],
        }
        return {
            name: F.array(*flags).cast("array<int>")
            for name, flags in flag_lists.items()
        }


def user_features(profiles: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Build nine features per user. Tenure is relative to ``as_of_year``, so results do not depend on the run date."""
    features = {
        "user_review_count": F.col("review_count"),
        "user_avg_stars": F.col("average_stars"),
        **{f"user_{name}": F.col(name) for name in ("fans", "useful", "funny", "cool")},
        "user_compliments": F.expr(
            " + ".join(f"coalesce({name}, 0)" for name in COMPLIMENT_FIELDS)
        ),
        "user_tenure": fields.tenure_years(F.col("member_since"), as_of_year),
        "user_is_elite": fields.is_elite(F.col("elite")),
    }
    return fill_feature_defaults(
        _extract_latest_features(profiles, "user_id", features), features
    )


def business_features(
    businesses: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Build profile, attribute and parking features, followed by the flag arrays if a vocabulary is given."""

    def get_attribute(key: str) -> Column:
        return F.try_element_at("attributes", F.lit(key))

    parking = get_attribute(PARKING_KEY)
    features = {
        "biz_stars": F.col("stars"),
        "biz_review_count": F.col("review_count"),
        **{name: F.col(name) for name in ("is_open", "latitude", "longitude")},
        "price_range": fields.small_count(get_attribute(PRICE_KEY)),
        "noise_level": fields.encode_ordinal(get_attribute(NOISE_KEY), NOISE_LEVELS),
        "attire": fields.encode_ordinal(get_attribute(ATTIRE_KEY), ATTIRE_LEVELS),
        **{
            name: fields.is_true(get_attribute(key))
            for name, key in BOOLEAN_ATTRIBUTES.items()
        },
        **{
            f"has_parking_{kind}": fields.has_parking_type(parking, kind)
            for kind in PARKING_KINDS
        },
        **{
            name: flag(F.col("categories").contains(substring))
            for name, substring in CATEGORY_SUBSTRINGS.items()
        },
    }
    flags = vocabulary.flags() if vocabulary else {}
    return fill_feature_defaults(
        _extract_latest_features(businesses, "business_id", features | flags), features
    )


def vocabulary_flags(businesses: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each business as a 0/1 flag for every category and city in the vocabulary."""
    return _extract_latest_features(businesses, "business_id", vocabulary.flags())


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Sum check-ins per business. Each record is a snapshot of the whole week, so only the latest is used."""
    return _extract_latest_features(
        checkins,
        "business_id",
        {"checkin_count": fields.sum_map_values(F.col("time_counts"))},
    )


def photo_counts(photos: DataFrame) -> DataFrame:
    """Count photo records per business, including duplicates."""
    return photos.groupBy("business_id").agg(F.count("*").alias("photo_count"))


def activity_features(checkins: DataFrame, photos: DataFrame) -> DataFrame:
    """Join check-in and photo counts per business. A count is null if the business has no record of that type."""
    return checkin_totals(checkins).join(photo_counts(photos), "business_id", "full")


def _extract_latest_features(
    records: DataFrame, key: str, features: dict[str, Column]
) -> DataFrame:
    """Return the latest features per key, computed before deduplication to avoid shuffling maps and strings."""
    features_df = records.select(key, "line_no", *features.values()).toDF(
        key, "line_no", *features
    )
    return latest_per_key(features_df, [key]).drop("line_no")
