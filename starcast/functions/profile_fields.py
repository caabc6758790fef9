"""Feature extraction from the loosely typed fields of user and business records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numeric import flag

CATEGORY_SEPARATOR = ", "
DEFAULT_JOIN_YEAR = 2000


def is_true(text: Column) -> Column:
    """Return 1 for the exact string ``True`` and 0 for anything else, including the JSON boolean ``true``."""
    return flag(text == "True")


def encode_ordinal(text: Column, levels: Mapping[str, int]) -> Column:
    """Map ``text`` to its code in ``levels``, ignoring case. Unknown values become null."""
    return F.coalesce(
        *[
            F.when(text.rlike(rf"(?i)\A\Q{level}\E\z"), code)
            for level, code in levels.items()
        ]
    )


def small_count(text: Column) -> Column:
    """Parse a string of one to nine digits as an int. Other values become null."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def has_parking_type(text: Column, parking_type: str) -> Column:
    """Return 1 if ``text`` sets ``parking_type`` to ``True``, otherwise 0.

    ``text`` must be a dict literal with both braces, such as ``{'garage': False, 'street': True}``.
    """
    pattern = rf"""(['"]){parking_type}\1\s*:\s*True\s*[,}}]"""
    return flag(text.startswith("{") & text.endswith("}") & text.rlike(pattern))


def category_entries(categories: Column) -> Column:
    """Split a category list without normalizing its entries. Return null if the list is null or empty."""
    return F.when(categories != "", F.split(categories, CATEGORY_SEPARATOR))


def normalize_city(city: Column) -> Column:
    """Return the city grouping key, replacing null with the empty string."""
    return F.coalesce(city, F.lit(""))


def tenure_years(member_since: Column, as_of_year: int) -> Column:
    """Return the years since the leading four-digit year of ``member_since``, or since ``DEFAULT_JOIN_YEAR``."""
    year = F.regexp_extract(member_since, r"\A[0-9]{4}", 0).try_cast("int")
    return as_of_year - F.coalesce(year, F.lit(DEFAULT_JOIN_YEAR))


def is_elite(elite: Column) -> Column:
    """Return 0 for null or the exact string ``None``, and 1 for any other string, including the empty string."""
    return flag(elite != "None")


def sum_map_values(counts: Column) -> Column:
    """Sum a map's values, treating null values and a null map as 0."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(
            F.map_values(counts), zero, lambda acc, x: acc + F.coalesce(x, zero)
        ),
        zero,
    )
