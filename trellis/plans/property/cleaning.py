"""Property-sales import cleaning: dates, address imputation and splitting, flag recoding, dedupe.

Steps run in a fixed order on one table: the address fill happens before
deduplication because the dedupe key includes the filled address. Functions named
``*_as_written`` reproduce the original string handling (kept spaces, periods treated
as separators) for comparison with the corrected default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.text import after_first, before_first
from trellis.operators.clean import fill_from_group, recode_values, value_counts
from trellis.operators.dedupe import asc, keep_first

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,7})?)?)?\z"
LONG_DATE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
#: Sold-as-vacant codes and their full spelling.
VACANT_CODES = {"Y": "Yes", "N": "No"}
DEDUPE_KEY = ("parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")


def sale_date(c: Column | str = "sale_date") -> Column:
    """Calendar date of 'YYYY-MM-DD[ time]' or 'Month D, YYYY' (any case); NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    iso = F.when(c.rlike(ISO_DATE), F.substring(c, 1, 10).try_cast("date"))
    long = F.when(c.rlike(LONG_DATE), F.try_to_date(F.initcap(F.lower(c)), "MMMM d, yyyy"))
    return F.coalesce(iso, long)


def with_sale_date(housing: DataFrame) -> DataFrame:
    return housing.withColumn("saledateconverted", sale_date())


def fill_candidates(housing: DataFrame) -> DataFrame:
    """Preview pairs: each sale missing its address with every other sale of its parcel."""
    a = housing.where(F.col("property_address").isNull()).select(
        F.col("unique_id").alias("a_unique_id"),
        F.col("parcel_id").alias("a_parcel_id"),
        F.col("property_address").alias("a_property_address"),
    )
    b = housing.select(
        F.col("unique_id").alias("b_unique_id"),
        F.col("parcel_id").alias("b_parcel_id"),
        F.col("property_address").alias("b_property_address"),
    )
    pairs = a.join(b, (a["a_parcel_id"] == b["b_parcel_id"]) & (a["a_unique_id"] != b["b_unique_id"]), "inner")
    return pairs.withColumn("fill_value", F.coalesce("a_property_address", "b_property_address"))


def fill_address(housing: DataFrame) -> DataFrame:
    """Housing rows with NULL addresses filled from the smallest address of the same parcel."""
    return fill_from_group(housing, "parcel_id", "property_address")


def split_address(c: Column | str = "property_address", as_written: bool = False) -> tuple[Column, Column]:
    """(street, city) split at the first comma; trimmed unless ``as_written``."""
    street, city = before_first(c, ","), after_first(c, ",")
    if as_written:
        return street, city
    return F.trim(street), F.trim(city)


def split_owner(c: Column | str = "owner_address", as_written: bool = False) -> tuple[Column, Column, Column]:
    """(street, city, state) counted from the right.

    Corrected: split at commas only, each part trimmed, the street being everything
    before the last two parts. As written: commas become periods and the text is cut
    at periods into at most four parts (more gives NULLs), spaces kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    if as_written:
        parts = F.split(F.regexp_replace(c, ",", "."), r"\.")
        n = F.size(parts)
        pick = lambda k: F.when((n >= k) & (n <= 4), F.element_at(parts, -k))
        return pick(3), pick(2), pick(1)
    parts = F.split(c, ",")
    n = F.size(parts)
    state = F.trim(F.element_at(parts, -1))
    city = F.when(n >= 2, F.trim(F.element_at(parts, -2)))
    street = F.when(n >= 3, F.trim(F.array_join(F.slice(parts, 1, n - 2), ",")))
    return street, city, state


def recode_vacant(c: Column | str = "sold_as_vacant") -> Column:
    return recode_values(c, VACANT_CODES)


def vacant_counts(housing: DataFrame) -> DataFrame:
    return value_counts(housing, "sold_as_vacant")


def dedupe(housing: DataFrame) -> DataFrame:
    """Drop double imports: the lowest unique_id per (parcel, filled address, price, date, reference).

    One aggregation per key keeps the survivor's whole row, so the table is shuffled once.
    """
    filled = fill_address(housing)
    return keep_first(filled, list(DEDUPE_KEY), asc("unique_id")).select(*housing.columns)


CLEAN_COLUMNS = (
    "unique_id",
    "parcel_id",
    "land_use",
    "sale_price",
    "legal_reference",
    "sold_as_vacant",
    "owner_name",
    "acreage",
    "land_value",
    "building_value",
    "total_value",
    "year_built",
    "bedrooms",
    "full_bath",
    "half_bath",
)


def clean(housing: DataFrame) -> DataFrame:
    """All steps in order, then drop the raw address, owner address, tax district and date columns."""
    rows = dedupe(housing)
    street, city = split_address("property_address")
    o_street, o_city, o_state = split_owner("owner_address")
    return rows.select(
        *[recode_vacant().alias(c) if c == "sold_as_vacant" else F.col(c) for c in CLEAN_COLUMNS],
        sale_date().alias("saledateconverted"),
        street.alias("propertysplitaddress"),
        city.alias("propertysplitcity"),
        o_street.alias("ownersplitaddress"),
        o_city.alias("ownersplitcity"),
        o_state.alias("ownersplitstate"),
    )
