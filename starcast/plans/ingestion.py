"""Queries that parse raw input lines. Results are written under ``store``, which defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.jobs import ingest
from starcast.operators.audits import count_metadata_line_outcomes
from starcast.operators.evaluation import truth_table
from starcast.sources.csv_lines import parse_pairs
from starcast.sources.json_fields import audit_fields, warn_of_missing_fields
from starcast.sources.json_lines import lines_of_feed
from starcast.sources.schemas import COMPLIMENT_FIELDS
from starcast.sources.scratch import materialize, new_scratch_path
from starcast.sources.tables import TableReader


def ingest_rating_csv(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store valid rating lines, quarantine the rest, and return the status of each line."""
    return ingest.ingest_ratings(
        TableReader(spark, data_dir).read("rating_lines"),
        store or new_scratch_path(spark, "store"),
    )


def ingest_pair_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user-business pairs to score, including their stars when present and valid."""
    return parse_pairs(TableReader(spark, data_dir).read("pair_lines"))


def load_truth_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ground-truth ratings, deduplicated to the last rated line for each pair."""
    return truth_table(ingest_pair_csv(spark, data_dir))


def ingest_user_json(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store and return the well-formed user records, with types cast but no defaults applied."""
    lines = lines_of_feed(TableReader(spark, data_dir).read("metadata_lines"), "user")
    return ingest.ingest_metadata(
        lines, "user", store or new_scratch_path(spark, "store")
    )


def ingest_business_json(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the well-formed business records, and return them with attributes as sorted ``key=value`` entries."""
    lines = lines_of_feed(
        TableReader(spark, data_dir).read("metadata_lines"), "business"
    )
    records = ingest.ingest_metadata(
        lines, "business", store or new_scratch_path(spark, "store")
    )
    entries = F.transform(
        F.map_entries("attributes"),
        lambda entry: F.concat(entry.key, F.lit("="), entry.value),
    )
    sorted_entries = F.coalesce(F.sort_array(F.array_compact(entries)), F.array())
    return records.withColumn("attribute_entries", sorted_entries).drop("attributes")


def ingest_reviews_strict(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store only the review files with no invalid lines, and return each file's validation result."""
    return ingest.ingest_reviews(
        TableReader(spark, data_dir).read("review_lines"),
        store or new_scratch_path(spark, "store"),
    )


def metadata_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw metadata lines by ingestion status to expose silently dropped or overwritten records."""
    return count_metadata_line_outcomes(
        TableReader(spark, data_dir).read("metadata_lines")
    )


def metadata_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the raw metadata, and warn about model fields missing from every record.

    ``DataFolder.field_audit`` is the equivalent for a directory of raw files.
    """
    audit = materialize(
        audit_fields(TableReader(spark, data_dir).read("metadata_lines"))
    )
    warn_of_missing_fields(audit)
    return audit


_PADDING_SQL = "' ' || chr(9) || chr(13)"

_STARS_SQL = rf"""
CASE WHEN regexp_full_match(trim(f[3], {_PADDING_SQL}), '[0-9]+(\.[0-9]+)?')
          AND try_cast(trim(f[3], {_PADDING_SQL}) AS DOUBLE) BETWEEN 1 AND 5
     THEN try_cast(trim(f[3], {_PADDING_SQL}) AS DOUBLE) END
"""

RATING_LINE_STATUS_SQL = f"""
SELECT line_no, file_name,
       CASE WHEN trim(raw_line, {_PADDING_SQL}) = '' THEN 'blank'
            WHEN f[1] = 'user_id' THEN 'header'
            WHEN f[1] = '' OR coalesce(f[2], '') = '' THEN 'bad_ids'
            WHEN {_STARS_SQL} IS NULL THEN 'bad_stars'
            ELSE 'ok' END AS status,
       CASE status WHEN 'ok' THEN f[1] END AS user_id, CASE status WHEN 'ok' THEN f[2] END AS business_id,
       CASE status WHEN 'ok' THEN {_STARS_SQL} END AS stars
FROM (SELECT *, string_split(raw_line, ',') AS f FROM rating_lines)
"""

DELIVERED_PAIRS_SQL = f"""
SELECT line_no, file_name, f[1] AS user_id, f[2] AS business_id, {_STARS_SQL} AS stars
FROM (SELECT *, string_split(trim(raw_line, {_PADDING_SQL}), ',') AS f FROM pair_lines)
WHERE f[1] NOT IN ('', 'user_id') AND f[2] <> ''
"""

DELIVERED_TRUTH_SQL = f"""
SELECT user_id, business_id, arg_max(stars, line_no) AS stars, max(line_no) AS line_no, count(*) AS n_lines,
       count(DISTINCT p.stars) > 1 AS conflicting
FROM ({DELIVERED_PAIRS_SQL}) p WHERE p.stars IS NOT NULL GROUP BY user_id, business_id
"""

_OBJECT_SQL = "CASE WHEN json_type(try_cast(raw_line AS JSON)) = 'OBJECT' THEN try_cast(raw_line AS JSON) END"

METADATA_OBJECTS_SQL = f"""
SELECT *, CASE WHEN json_type(j -> id_field) = 'VARCHAR' THEN nullif(j ->> id_field, '') END AS entity_id
FROM (SELECT *, {_OBJECT_SQL} AS j, CASE feed WHEN 'user' THEN 'user_id' ELSE 'business_id' END AS id_field
      FROM metadata_lines)
"""

VALID_METADATA_SQL = (
    f"SELECT * FROM ({METADATA_OBJECTS_SQL}) WHERE entity_id IS NOT NULL"
)

_INTEGER_FIELD_SQL = "try_cast(regexp_extract(j ->> '{0}', '^-?[0-9]+$') AS {1}) AS {0}"
_DOUBLE_FIELD_SQL = (
    "try_cast(regexp_extract(j ->> '{0}', '^-?[0-9][0-9.eE+-]*$') AS DOUBLE) AS {0}"
)
_USER_COUNTS_SQL = ", ".join(
    _INTEGER_FIELD_SQL.format(name, "BIGINT")
    for name in ("fans", "useful", "funny", "cool", *COMPLIMENT_FIELDS)
)

DELIVERED_USERS_SQL = f"""
SELECT line_no, entity_id AS user_id,
       {_INTEGER_FIELD_SQL.format("review_count", "BIGINT")}, {_DOUBLE_FIELD_SQL.format("average_stars")},
       j ->> 'member_since' AS member_since, j ->> 'elite' AS elite, {_USER_COUNTS_SQL}
FROM ({VALID_METADATA_SQL}) WHERE feed = 'user'
"""

DELIVERED_BUSINESS_RECORDS_SQL = f"""
SELECT line_no, entity_id AS business_id, j ->> 'business_name' AS business_name, j ->> 'city' AS city,
       {_DOUBLE_FIELD_SQL.format("latitude")}, {_DOUBLE_FIELD_SQL.format("longitude")},
       {_DOUBLE_FIELD_SQL.format("stars")}, {_INTEGER_FIELD_SQL.format("review_count", "BIGINT")},
       {_INTEGER_FIELD_SQL.format("is_open", "INT")}, j ->> 'categories' AS categories,
       try_cast(j -> 'attributes' AS MAP(VARCHAR, VARCHAR)) AS attributes
FROM ({VALID_METADATA_SQL}) WHERE feed = 'business'
"""

DELIVERED_BUSINESSES_SQL = f"""
SELECT * EXCLUDE (attributes),
       coalesce(list_sort([e.key || '=' || e.value FOR e IN map_entries(attributes) IF e.value IS NOT NULL]), [])
           AS attribute_entries
FROM ({DELIVERED_BUSINESS_RECORDS_SQL})
"""

CHECKED_REVIEW_LINES_SQL = f"""
SELECT line_no, file_name, raw_line, j ->> 'user_id' AS user_id, j ->> 'business_id' AS business_id,
       {_DOUBLE_FIELD_SQL.format("stars")}, try_strptime(j ->> 'reviewed_at', '%Y-%m-%d %H:%M:%S') AS reviewed_at,
       coalesce(json_type(j -> 'user_id') = 'VARCHAR' AND json_type(j -> 'business_id') = 'VARCHAR'
                AND user_id <> '' AND business_id <> ''
                AND (stars IS NOT NULL OR coalesce(j ->> 'stars', '') = ''), false) AS good
FROM (SELECT *, {_OBJECT_SQL} AS j FROM review_lines) WHERE trim(raw_line, {_PADDING_SQL}) <> ''
"""

REVIEW_FILE_VERDICTS_SQL = f"""
SELECT file_name, count(good) AS n_lines, count(*) FILTER (NOT good) AS n_bad,
       min(line_no) FILTER (NOT good) AS first_bad_line_no, n_bad = 0 AS accepted,
       CASE WHEN accepted THEN n_lines ELSE 0 END AS n_loaded,
       CASE WHEN accepted THEN count(stars) ELSE 0 END AS n_labelled,
       CASE WHEN accepted THEN avg(stars) END AS mean_label
FROM (SELECT DISTINCT file_name FROM review_lines) LEFT JOIN ({CHECKED_REVIEW_LINES_SQL}) USING (file_name)
GROUP BY file_name
"""

METADATA_LINE_AUDIT_SQL = f"""
WITH fates AS (
    SELECT feed, line_no,
           CASE WHEN trim(raw_line, {_PADDING_SQL}) = '' THEN 'blank'
                WHEN j IS NULL THEN 'malformed'
                WHEN entity_id IS NULL THEN 'no_id'
                WHEN feed <> 'photo' AND line_no < max(line_no) OVER (PARTITION BY feed, entity_id) THEN 'superseded'
                ELSE 'kept' END AS status
    FROM ({METADATA_OBJECTS_SQL})
)
SELECT feed, status, count(*) AS n_lines, min(line_no) AS first_line_no,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM fates GROUP BY feed, status
"""
