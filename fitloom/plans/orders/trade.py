"""Joins, unions and aggregations over the customer, supplier and order tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from fitloom.functions import calendar
from fitloom.functions.numeric import finite, is_finite
from fitloom.functions.text import search_key
from fitloom.operators import joins, matrices
from fitloom.operators.timeseries import resample
from fitloom.plans.catalogue import job
from fitloom.plans.outputs import Outputs
from fitloom.runtime.storage import stash
from fitloom.sources.tables import read_table


@job
def customer_order_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, how="outer"
) -> DataFrame:
    """Join orders to customers and their nations, with ``merge_side`` indicating which sides each row came from."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_totalprice"
    )
    customers = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_name", "c_acctbal", "c_nationkey"
    )
    Outputs(spark, output_dir, "customer_order_merge").write(
        unknown_customer_keys=joins.key_difference(
            orders, customers, "o_custkey", "c_custkey"
        ),
        customers_without_orders=joins.key_difference(
            customers, orders, "c_custkey", "o_custkey"
        ),
    )
    nations = read_table(spark, data_dir, "nation").selectExpr(
        "n_nationkey AS c_nationkey", "n_name"
    )
    customers = joins.lookup(customers, nations, "c_nationkey")
    joined_df = joins.merge(
        orders,
        customers,
        "o_custkey",
        "c_custkey",
        how,
        indicator="side",
        match_nulls=False,
        many_to_one=True,
    )
    return joined_df.selectExpr(
        "map('both', 'both', 'left_only', 'order_only', 'right_only', 'customer_only')[side] AS merge_side",
        "coalesce(o_orderkey, c_custkey) AS row_key",
        "coalesce(o_custkey, c_custkey) AS customer_key",
        "o_totalprice",
        "c_name",
        "c_acctbal",
        "n_name",
    )


@job
def party_concat(
    spark: SparkSession, data_dir: str, shared_only: bool = False
) -> DataFrame:
    """Union customers and suppliers, optionally keeping only their shared columns, and add a search key."""
    shared_cols = ["party_kind", "party_key", "party_name", "nation_key", "balance"]
    customers = read_table(spark, data_dir, "customer").select(
        lit("customer"),
        "c_custkey",
        "c_name",
        "c_nationkey",
        "c_acctbal",
        "c_mktsegment",
    )
    suppliers = read_table(spark, data_dir, "supplier").select(
        lit("supplier"), "s_suppkey", "s_name", "s_nationkey", "s_acctbal"
    )
    parties = joins.concat(
        [customers.toDF(*shared_cols, "segment"), suppliers.toDF(*shared_cols)],
        shared_only,
    )
    search_name = search_key("party_name")
    return parties.withColumns(
        {"search_name": search_name, "name_length": length(search_name)}
    )


@job
def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by calendar month, including empty months, with each month's quarter and last business day."""
    aggregates = {"n_orders": count("*"), "revenue": F.sum(finite("o_totalprice"))}
    monthly_df = resample(
        read_table(spark, data_dir, "orders"),
        "o_orderdate",
        "month",
        aggregates,
        name="month",
    )
    last_business_morning = calendar.last_business_day("month").cast(
        "timestamp_ntz"
    ) + calendar.duration(9, timedelta(hours=1))
    return monthly_df.fillna(0).select(
        col("month").cast("date").alias("month_start"),
        *aggregates,
        calendar.quarter_label("month").alias("quarter_label"),
        calendar.quarter_label(calendar.shift_period("month", "quarter", 3)).alias(
            "quarter_plus_3"
        ),
        calendar.convert_period("month", "quarter", "month")
        .cast("date")
        .alias("quarter_last_month"),
        calendar.convert_period("month", "quarter", "hour").alias("quarter_last_hour"),
        last_business_morning.alias("last_business_morning"),
    )


@job
def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity-weighted part co-occurrence as ``A.T @ A``, where ``A`` is the order-by-part quantity matrix."""
    line_items = read_table(spark, data_dir, "lineitem").filter(
        col("l_partkey").isNotNull() & is_finite("l_quantity")
    )
    quantities = stash(
        matrices.from_entries(line_items, "l_orderkey", "l_partkey", "l_quantity")
    )
    return matrices.multiply(matrices.transpose(quantities), quantities)
