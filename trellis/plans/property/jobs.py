"""Property jobs over the ``housing`` import under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.plans.property import cleaning, index, market
from trellis.session import checkpointed
from trellis.sources.tables import read_table, target_dir, write_table


def _housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing")


def property_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _housing(spark, data_dir).select("unique_id", cleaning.sale_date().alias("saledateconverted"))


def property_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_candidates(_housing(spark, data_dir))


def property_fill_address(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = cleaning.fill_address(_housing(spark, data_dir))
    return filled.select("unique_id", F.col("property_address").alias("propertyaddress"))


def _split_address(spark: SparkSession, data_dir: str, as_written: bool) -> DataFrame:
    filled = cleaning.fill_address(_housing(spark, data_dir))
    street, city = cleaning.split_address("property_address", as_written)
    return filled.select("unique_id", street.alias("propertysplitaddress"), city.alias("propertysplitcity"))


def property_split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_address(spark, data_dir, as_written=True)


def property_split_address_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_address(spark, data_dir, as_written=False)


def _split_owner(spark: SparkSession, data_dir: str, as_written: bool) -> DataFrame:
    street, city, state = cleaning.split_owner("owner_address", as_written)
    return _housing(spark, data_dir).select(
        "unique_id", street.alias("ownersplitaddress"), city.alias("ownersplitcity"), state.alias("ownersplitstate")
    )


def property_split_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_owner(spark, data_dir, as_written=True)


def property_split_owner_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_owner(spark, data_dir, as_written=False)


def property_vacant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.vacant_counts(_housing(spark, data_dir))


def property_recode_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _housing(spark, data_dir).select("unique_id", cleaning.recode_vacant().alias("soldasvacant"))


def property_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe(_housing(spark, data_dir))


def property_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job; writes the cleaned table (replacing it) and returns it."""
    path = f"{target_dir(spark, data_dir, "housing")}/housing_clean"
    write_table(cleaning.clean(_housing(spark, data_dir)), path)
    return spark.read.parquet(path)


def property_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and prices per city and sale year, over the cleaned and de-duplicated sales."""
    return market.sales_by_city(cleaning.clean(_housing(spark, data_dir)))


def property_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per acre by land use and tax district, over the de-duplicated sales."""
    return market.median_price(checkpointed(cleaning.dedupe(_housing(spark, data_dir)).select("land_use", "tax_district", "sale_price", "acreage")))


def property_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price index of repeat sales, over the de-duplicated sales."""
    return index.price_index(cleaning.dedupe(_housing(spark, data_dir)).select("parcel_id", "sale_date", "sale_price"))
