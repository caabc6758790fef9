"""Feature engineering queries for the tree model."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import entities
from starcast.operators.entities import AS_OF_YEAR, Vocabulary
from starcast.operators.features import FeatureStore, select_labelled_pairs
from starcast.operators.point_in_time import compute_point_in_time_features
from starcast.sources.tables import TableReader


def user_features(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Build activity, vote, compliment, tenure and elite status features for each user."""
    return entities.user_features(
        TableReader(spark, data_dir).read("user_profiles"), as_of_year
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each business's profile fields, attributes and parking options as numeric features."""
    return entities.business_features(TableReader(spark, data_dir).read("businesses"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent categories, used as the vocabulary for multi-hot encoding."""
    return entities.top_categories(TableReader(spark, data_dir).read("businesses"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 cities with the most business records, used as the vocabulary for one-hot encoding."""
    return entities.top_cities(TableReader(spark, data_dir).read("businesses"))


def business_vocabulary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each business as binary flags for the most frequent categories and cities."""
    businesses = TableReader(spark, data_dir).read("businesses")
    return entities.vocabulary_flags(businesses, Vocabulary.learn(businesses))


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each business's check-ins across all hours of the week."""
    return entities.checkin_totals(TableReader(spark, data_dir).read("checkins"))


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photo records for each business."""
    return entities.photo_counts(TableReader(spark, data_dir).read("photos"))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rated review to the features of its user-business pair, using its stars as the label."""
    tables = TableReader(spark, data_dir)
    return FeatureStore.build(tables).attach(
        select_labelled_pairs(tables.read("reviews"), "review_id")
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test row to the features of its user-business pair. The label may be null."""
    tables = TableReader(spark, data_dir)
    return FeatureStore.build(tables).attach(
        tables.read("test_pairs").withColumnRenamed("stars", "label")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and business review counts and mean stars from strictly earlier reviews to avoid label leakage."""
    return compute_point_in_time_features(TableReader(spark, data_dir).read("reviews"))


USER_FEATURES_SQL = """
SELECT user_id, coalesce(review_count, 0) AS user_review_count, coalesce(average_stars, 3.5) AS user_avg_stars,
       coalesce(fans, 0) AS user_fans, coalesce(useful, 0) AS user_useful,
       coalesce(funny, 0) AS user_funny, coalesce(cool, 0) AS user_cool,
       coalesce(list_sum(list_value(*COLUMNS('^compliment_'))), 0)::BIGINT AS user_compliments,
       2025 - CASE WHEN regexp_matches(member_since, '^[0-9]{4}') THEN member_since[:4]::INT ELSE 2000 END
           AS user_tenure,
       (coalesce(elite, 'None') <> 'None')::INT AS user_is_elite
FROM user_profiles QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
"""

LATEST_BUSINESS_RECORDS_SQL = "SELECT * FROM businesses QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)"

BUSINESS_FEATURES_SQL = rf"""
WITH records AS (
    SELECT *, coalesce([e.key FOR e IN map_entries(attributes) IF e.value = 'True'], []) AS yes,
           CASE WHEN attributes['BusinessParking'] LIKE '{{%}}'
                THEN regexp_extract_all(attributes['BusinessParking'], '[''"](\w+)[''"]\s*:\s*True\b', 1)
                ELSE [] END AS parking
    FROM ({LATEST_BUSINESS_RECORDS_SQL})
)
SELECT business_id, coalesce(stars, 3.5) AS biz_stars, coalesce(review_count, 0) AS biz_review_count,
       coalesce(is_open, 1) AS is_open, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
       CASE WHEN regexp_full_match(attributes['RestaurantsPriceRange2'], '[0-9]{{1,9}}')
            THEN attributes['RestaurantsPriceRange2']::INT ELSE 2 END AS price_range,
       CASE lower(attributes['NoiseLevel']) WHEN 'quiet' THEN 0 WHEN 'loud' THEN 2 WHEN 'very_loud' THEN 3 ELSE 1 END
           AS noise_level,
       CASE lower(attributes['RestaurantsAttire']) WHEN 'dressy' THEN 1 WHEN 'formal' THEN 2 ELSE 0 END AS attire,
       ('OutdoorSeating' IN yes)::INT AS outdoor_seating, ('BikeParking' IN yes)::INT AS bike_parking,
       ('GoodForKids' IN yes)::INT AS good_for_kids, ('HasTV' IN yes)::INT AS has_tv,
       ('RestaurantsDelivery' IN yes)::INT AS delivery_available,
       ('RestaurantsGoodForGroups' IN yes)::INT AS good_for_groups,
       ('RestaurantsReservations' IN yes)::INT AS accepts_reservations,
       ('RestaurantsTakeOut' IN yes)::INT AS has_takeout,
       ('BusinessAcceptsCreditCards' IN yes)::INT AS accepts_credit_cards,
       ('garage' IN parking)::INT AS has_parking_garage, ('street' IN parking)::INT AS has_parking_street,
       ('validated' IN parking)::INT AS has_parking_validated, ('lot' IN parking)::INT AS has_parking_lot,
       ('valet' IN parking)::INT AS has_parking_valet,
       coalesce(categories LIKE '%Food%', false)::INT AS has_food_category,
       coalesce(categories LIKE '%Restaurants%', false)::INT AS has_restaurant_category
FROM records
"""

TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank_no
FROM (SELECT unnest(string_split(categories, ', ')) AS category FROM businesses WHERE categories <> '')
GROUP BY category QUALIFY rank_no <= 15
"""

TOP_CITIES_SQL = """
SELECT city, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, city)::INT AS rank_no
FROM (SELECT coalesce(city, '') AS city FROM businesses) GROUP BY city QUALIFY rank_no <= 10
"""

CATEGORY_LIST_SQL = (
    f"SELECT coalesce(list(category ORDER BY rank_no), []) FROM ({TOP_CATEGORIES_SQL})"
)

CITY_LIST_SQL = (
    f"SELECT coalesce(list(city ORDER BY rank_no), []) FROM ({TOP_CITIES_SQL})"
)

BUSINESS_VOCABULARY_FLAGS_SQL = f"""
SELECT business_id,
       [coalesce(list_contains(string_split(nullif(categories, ''), ', '), c), false)::INT FOR c IN category_list]
           AS category_flags,
       [coalesce(city = c, false)::INT FOR c IN city_list] AS city_flags
FROM (SELECT *, ({CATEGORY_LIST_SQL}) AS category_list, ({CITY_LIST_SQL}) AS city_list
      FROM ({LATEST_BUSINESS_RECORDS_SQL}))
"""

CHECKIN_TOTALS_SQL = """
SELECT business_id, coalesce(list_sum(map_values(time_counts)), 0)::BIGINT AS checkin_count
FROM checkins QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

PHOTO_COUNTS_SQL = (
    "SELECT business_id, count(*) AS photo_count FROM photos GROUP BY business_id"
)

# The enclosing statement must define a ``pairs`` table. Counts are integers, so all negative counts scale to 0.
PAIR_FEATURES_SQL = f"""
SELECT p.*,
       ln(1 + greatest(u.user_review_count, 0)) AS user_review_count,
       coalesce(u.user_avg_stars, 3.5) AS user_avg_stars,
       ln(1 + greatest(COLUMNS('^user_(fans|useful|funny|cool)$'), 0)),
       coalesce(user_is_elite, 0e0) AS user_is_elite,
       coalesce(b.biz_stars, 3.5) AS biz_stars, coalesce(b.biz_review_count, 0e0) AS biz_review_count,
       coalesce(is_open, 1e0) AS is_open, coalesce(b.price_range, 2e0) AS price_range,
       ln(1 + greatest(COLUMNS('^(checkin|photo)_count$'), 0)),
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
       coalesce(user_tenure, 0e0) AS user_tenure, ln(1 + greatest(user_compliments, 0)) AS user_compliments,
       coalesce(COLUMNS('^(outdoor_seating|bike_parking|has_.*_category)$'), 0e0),
       coalesce(COLUMNS('^(good_for_kids|has_tv)$'), 0e0),
       coalesce(noise_level, 1e0) AS noise_level,
       coalesce(COLUMNS('^(attire|delivery_available|good_for_groups|accepts_.*|has_takeout|has_parking_.*)$'), 0e0),
       coalesce(category_flags, list_resize([0], len(({CATEGORY_LIST_SQL})), 0)) AS category_flags,
       coalesce(city_flags, list_resize([0], len(({CITY_LIST_SQL})), 0)) AS city_flags,
       coalesce(u.user_avg_stars, 3.5) * coalesce(b.biz_stars, 3.5) AS cross_stars,
       ln(1 + greatest(u.user_review_count * b.biz_review_count, 0)) AS cross_review_counts,
       coalesce(u.user_useful * b.has_tv, 0e0) AS cross_useful_tv,
       ln(1 + greatest(coalesce(b.price_range, 2) * u.user_fans, 0)) AS cross_price_fans,
       coalesce(b.delivery_available * b.has_parking_street, 0e0) AS cross_delivery_street
FROM pairs p
LEFT JOIN ({USER_FEATURES_SQL}) u USING (user_id)
LEFT JOIN ({BUSINESS_FEATURES_SQL}) b USING (business_id)
LEFT JOIN ({BUSINESS_VOCABULARY_FLAGS_SQL}) USING (business_id)
LEFT JOIN ({CHECKIN_TOTALS_SQL}) USING (business_id)
LEFT JOIN ({PHOTO_COUNTS_SQL}) USING (business_id)
"""

TRAINING_MATRIX_SQL = f"""
WITH pairs AS (SELECT review_id, user_id, business_id, stars AS label FROM reviews WHERE stars IS NOT NULL)
{PAIR_FEATURES_SQL}
"""

SCORING_MATRIX_SQL = f"""
WITH pairs AS (SELECT line_no, user_id, business_id, stars AS label FROM test_pairs)
{PAIR_FEATURES_SQL}
"""

POINT_IN_TIME_FEATURES_SQL = """
SELECT *, user_avg_stars * biz_stars AS cross_stars, user_review_count * biz_review_count AS cross_review_counts
FROM (
    SELECT review_id, user_id, business_id, stars AS label,
           count(*) OVER of_user AS user_review_count, coalesce(avg(stars) OVER of_user, 3.5) AS user_avg_stars,
           count(*) OVER of_business AS biz_review_count, coalesce(avg(stars) OVER of_business, 3.5) AS biz_stars
    FROM (SELECT DISTINCT review_id, user_id, business_id, stars, epoch_us(reviewed_at) AS moment FROM reviews)
    WHERE stars IS NOT NULL AND moment IS NOT NULL
    WINDOW of_user AS (PARTITION BY user_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           of_business AS (PARTITION BY business_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""
