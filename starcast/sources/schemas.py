"""Explicit input schemas. Schema inference costs an extra scan and causes schema drift on sparse JSON."""

from collections.abc import Mapping

Fields = Mapping[str, str]

PAIR_KEY = ("user_id", "business_id")

COMPLIMENT_FIELDS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

# Keys in the business attributes map that are used as features.
BOOLEAN_ATTRIBUTES = {
    "outdoor_seating": "OutdoorSeating",
    "bike_parking": "BikeParking",
    "good_for_kids": "GoodForKids",
    "has_tv": "HasTV",
    "delivery_available": "RestaurantsDelivery",
    "good_for_groups": "RestaurantsGoodForGroups",
    "accepts_reservations": "RestaurantsReservations",
    "has_takeout": "RestaurantsTakeOut",
    "accepts_credit_cards": "BusinessAcceptsCreditCards",
}
PRICE_KEY = "RestaurantsPriceRange2"
NOISE_KEY = "NoiseLevel"
ATTIRE_KEY = "RestaurantsAttire"
PARKING_KEY = "BusinessParking"
ATTRIBUTE_KEYS = (
    *BOOLEAN_ATTRIBUTES.values(),
    PRICE_KEY,
    NOISE_KEY,
    ATTIRE_KEY,
    PARKING_KEY,
)

RATING_FIELDS = {"user_id": "string", "business_id": "string", "stars": "double"}
REVIEW_FIELDS = {
    "review_id": "string",
    **RATING_FIELDS,
    "reviewed_at": "timestamp_ntz",
    "review_text": "string",
}
USER_FIELDS = {
    "user_id": "string",
    "review_count": "bigint",
    "average_stars": "double",
    "member_since": "string",
    "elite": "string",
    "fans": "bigint",
    "useful": "bigint",
    "funny": "bigint",
    "cool": "bigint",
    **dict.fromkeys(COMPLIMENT_FIELDS, "bigint"),
}
BUSINESS_FIELDS = {
    "business_id": "string",
    "business_name": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "stars": "double",
    "review_count": "bigint",
    "is_open": "int",
    "categories": "string",
    "attributes": "map<string,string>",
}
CHECKIN_FIELDS = {"business_id": "string", "time_counts": "map<string,bigint>"}
PHOTO_FIELDS = {
    "photo_id": "string",
    "business_id": "string",
    "caption": "string",
    "photo_label": "string",
}

# A record's position in its source. Deduplication keeps the record with the highest line number.
LINE_NO_FIELDS = {"line_no": "bigint"}
FILE_LINE_FIELDS = {**LINE_NO_FIELDS, "file_name": "string", "raw_line": "string"}

TABLE_SCHEMAS = {
    "ratings": LINE_NO_FIELDS | RATING_FIELDS,
    "test_pairs": LINE_NO_FIELDS | RATING_FIELDS,
    "reviews": REVIEW_FIELDS,
    "user_profiles": LINE_NO_FIELDS | USER_FIELDS,
    "businesses": LINE_NO_FIELDS | BUSINESS_FIELDS,
    "checkins": LINE_NO_FIELDS | CHECKIN_FIELDS,
    "photos": PHOTO_FIELDS,
    "rating_lines": FILE_LINE_FIELDS,
    "pair_lines": FILE_LINE_FIELDS,
    "review_lines": FILE_LINE_FIELDS,
    "metadata_lines": {**LINE_NO_FIELDS, "feed": "string", "raw_line": "string"},
}


def to_ddl(fields: Fields) -> str:
    """Convert ``fields`` to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
