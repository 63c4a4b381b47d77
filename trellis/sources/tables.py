"""Typed readers for the raw exports and writers for the job targets.

The raw tables are read with explicit schemas (no inference pass over the files), so a
scan prunes to the columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Spark DDL schema of every raw table the jobs read.
SCHEMAS: dict[str, str] = {
    # app telemetry staging exports
    "installs": "usr_id string, platform string, install_time string",
    "launch_resume": (
        "usr_id string, session_id int, client_time string, event_client_time_local string, "
        "time_spent int, time_between_sessions int"
    ),
    "ftue": (
        "usr_id string, ftue_steps string, ftue_stage string, action_order smallint, "
        "client_time string, time_spent int"
    ),
    "toy_unlock": (
        "usr_id string, session_id int, client_time string, toy_amount smallint, toy_name string, "
        "unlock_cause string, isnewtoy boolean, toy_unlocked_method string"
    ),
    # delivery
    "customer_orders": (
        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, "
        "order_time timestamp_ntz"
    ),
    "runner_orders": (
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
        "cancellation string"
    ),
    "runners": "runner_id bigint, registration_date date",
    "pizza_recipes": "pizza_id int, pizza_name string, toppings string",
    "pizza_toppings": "topping_id int, topping_name string",
    "order_ratings": "order_id bigint, promised_time timestamp_ntz, rating int",
    # restaurant loyalty
    "restaurant_sales": "customer_id bigint, order_date date, product_id int",
    "restaurant_menu": "product_id int, product_name string, price int",
    "restaurant_members": "customer_id bigint, join_date date",
    # epidemic series
    "covid_deaths": (
        "iso_code string, continent string, location string, date date, population double, "
        "total_cases double, new_cases double, total_deaths double, new_deaths double"
    ),
    "covid_vaccinations": (
        "iso_code string, continent string, location string, date date, new_vaccinations double, "
        "total_vaccinations double, people_vaccinated double"
    ),
    # property sales import
    "housing": (
        "unique_id bigint, parcel_id string, land_use string, property_address string, "
        "sale_date string, sale_price double, legal_reference string, sold_as_vacant string, "
        "owner_name string, owner_address string, acreage double, tax_district string, "
        "land_value double, building_value double, total_value double, year_built int, "
        "bedrooms int, full_bath int, half_bath int"
    ),
    # shared star schema and event stream
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to stream from and, where ``path`` is a single file, the file's name.

    A stream source reads folders only, so a file is read from its parent folder with
    the name as filter.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(location) and files.getFileStatus(location).isFile():
        return location.getParent().toString(), location.getName()
    return path, None


def target_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``trellis.warehouse.dir`` wins when set; otherwise the tables go under the session's
    ``spark.sql.warehouse.dir``, the shared folder a cluster uses for managed tables.
    """
    explicit = spark.conf.get("trellis.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/trellis"


def target_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Target folder for the tables that ``job`` loads from the raw exports in ``data_dir``.

    Every stored table has one writing job: jobs that run at the same time, or one after
    the other, never touch each other's tables.

    Each source folder gets its own target, so insert-if-absent loads from one source
    never mix with another while reruns on the same source find their earlier output.
    """
    source = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = os.path.basename(source.rstrip("/")) or "root"
    return f"{target_root(spark)}/{base}-{digest}/{job}"


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a previously written target table, or ``None`` when it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)
