"""Market summaries over the cleaned property-sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.percentiles import exact_percentiles


def sales_by_city(clean: DataFrame) -> DataFrame:
    """Sales, total and mean price, and mean price per acre per (city, sale year).

    Reads the output of the cleaning job (one row per distinct sale, with the address
    split into street and city and the sale date parsed). Rows without a city or a date
    form their own groups. Price per acre only counts sales with a positive acreage.
    One hash aggregation with partial sums before the shuffle.
    """
    per_acre = F.when(F.col("acreage") > 0, F.col("sale_price") / F.col("acreage"))
    return clean.groupBy(
        F.col("propertysplitcity").alias("city"), F.year("saledateconverted").alias("sale_year")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum("sale_price").alias("total_sale_price"),
        F.avg("sale_price").alias("avg_sale_price"),
        F.avg(per_acre).alias("avg_price_per_acre"),
    )


def median_price(sales: DataFrame) -> DataFrame:
    """Median price per acre by land use and tax district, over sales with a price and a positive acreage.

    ``sales`` counts all sales of the group, ``priced_sales`` those the median is taken of.
    """
    keys = ["land_use", "tax_district"]
    priced = sales.select(*keys, F.when(F.col("acreage") > 0, F.col("sale_price") / F.col("acreage")).alias("_price"))
    medians = exact_percentiles(priced, keys, "_price", {"median_price_per_acre": 50}, "_n").select(*[F.col(k).alias(f"_{k}") for k in keys], "median_price_per_acre")
    counts = priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"), F.count("_price").alias("priced_sales"))
    same = F.col("land_use").eqNullSafe(F.col("_land_use")) & F.col("tax_district").eqNullSafe(F.col("_tax_district"))
    return counts.join(medians, same, "left").select(*counts.columns, "median_price_per_acre")
