"""Revenue reports.

There are two revenue measures, which may differ. Product reports sum order lines before discounts
(gross). Period reports sum stored order totals after discounts (net).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lag, lit, when

from tillworks.functions.dates import in_date_range, utc_date, utc_month
from tillworks.functions.money import AMOUNT_TYPE, line_revenue, percent, ratio, total
from tillworks.functions.text import first_matching_label
from tillworks.operators import windows
from tillworks.sources.scratch import materialize

# Orders in these statuses are excluded from revenue.
NON_SALE_STATUSES = ("cancelled", "refunded")

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_THRESHOLDS_PCT = {"A": 80, "B": 95}


def filter_sales_orders(orders: DataFrame) -> DataFrame:
    """Return sales orders: those that were neither cancelled nor refunded."""
    return orders.filter(~col("status").isin(*NON_SALE_STATUSES))


def sold_lines(
    order_items: DataFrame, orders: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return the lines of sales orders, joined with the given order columns."""
    return order_items.join(
        filter_sales_orders(orders).select("order_id", *order_columns), "order_id"
    )


def compute_product_sales(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute units sold and revenue per product from sales orders."""
    return (
        sold_lines(order_items, orders)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_qty"), total(line_revenue()).alias("revenue")
        )
    )


def product_revenue(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return each sold product's revenue, name and category, excluding unknown products and categories."""
    return materialize(
        compute_product_sales(order_items, orders)
        .join(
            products.selectExpr("product_id", "category_id", "name AS product"),
            "product_id",
        )
        .join(categories.selectExpr("category_id", "name AS category"), "category_id")
        .select("category_id", "category", "product_id", "product", "revenue")
    )


def _rank_by_revenue(revenue: DataFrame, partition_by: list[str]) -> DataFrame:
    ranked = windows.over(
        revenue,
        by=partition_by,
        order=[-col("revenue")],
        tiebreak="product_id",
        place=windows.rank(),
    )
    return ranked.select(
        *revenue.columns, col("place").cast("int").alias("rank_in_category")
    )


def rank_in_category(revenue: DataFrame) -> DataFrame:
    """Rank ``product_revenue`` rows within each category. Ties share a rank and leave a gap."""
    return _rank_by_revenue(revenue, ["category_id"]).orderBy(
        "category", "rank_in_category", "product_id"
    )


def compute_category_share(revenue: DataFrame) -> DataFrame:
    """Add each ``product_revenue`` row's percentage of its category total, or null if that total is 0."""
    category_totals = revenue.groupBy("category_id").agg(
        F.sum("revenue").alias("whole")
    )
    return (
        revenue.join(materialize(category_totals), "category_id")
        .select(
            *revenue.columns,
            percent(col("revenue"), col("whole"), 2).alias("pct_of_category"),
        )
        .orderBy("category", desc("revenue"), "product_id")
    )


def top_products_by_revenue(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
    limit: int = 10,
) -> DataFrame:
    """Return the top products by revenue in an inclusive date range, breaking ties by lowest product ID."""
    return (
        compute_product_sales(
            order_items,
            orders.filter(in_date_range("created_at", start_date, end_date)),
        )
        .join(products, "product_id")
        .selectExpr("product_id", "name AS product_name", "total_qty", "revenue")
        .orderBy(desc("revenue"), "product_id")
        .limit(limit)
    )


def product_abc_classes(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign ABC classes by cumulative revenue share."""
    positive_sales = (
        compute_product_sales(order_items, orders)
        .filter("revenue > 0")
        .join(products, "product_id", "left_semi")
    )
    ranked = windows.over(
        materialize(positive_sales.select("product_id", "revenue")),
        order=[-col("revenue")],
        tiebreak="product_id",
        position=windows.row_number(),
        reached=windows.running_sum("revenue"),
        whole=windows.group_sum("revenue"),
    )
    classes = {
        name: expr(f"(reached - revenue) * 100 < whole * {pct}")
        for name, pct in ABC_THRESHOLDS_PCT.items()
    }
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        percent(col("reached"), col("whole"), 2, digits=5).alias("cumulative_pct"),
        first_matching_label(classes, "C").alias("abc_class"),
    )


def monthly_category_leaders(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and category, including ties, with their prior-month rank."""
    revenue = (
        sold_lines(order_items, orders, utc_month("created_at").alias("month"))
        .groupBy("month", "product_id")
        .agg(total(line_revenue()).alias("revenue"))
        .join(products.select("product_id", "category_id"), "product_id")
    )
    ranked = materialize(
        _rank_by_revenue(materialize(revenue), ["month", "category_id"])
    )
    previous_ranks = ranked.selectExpr(
        "add_months(month, 1) AS month", "product_id", "rank_in_category AS prev_rank"
    )
    return (
        ranked.filter(col("rank_in_category") <= top_n)
        .join(previous_ranks, ["month", "product_id"], "left")
        .select(
            "month",
            "category_id",
            "product_id",
            "revenue",
            "rank_in_category",
            "prev_rank",
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute the sales order count and revenue per UTC day. Also supports streaming DataFrames."""
    return (
        filter_sales_orders(orders)
        .groupBy(utc_date("created_at").alias("day"))
        .agg(count("*").alias("orders_count"), total("total_amount").alias("revenue"))
    )


def with_moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Add the revenue moving average over the last ``days`` days with sales. Other days are skipped."""
    # An unpartitioned window is safe here: there is one row per day, regardless of order volume.
    trailing_window = Window.orderBy("day").rowsBetween(1 - days, 0)
    moving_avg = ratio(
        F.sum("revenue").over(trailing_window), count("*").over(trailing_window), 2
    )
    return daily.withColumn(f"moving_avg_{days}d", moving_avg)


def compute_revenue_moving_average(orders: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily revenue and its moving average."""
    return with_moving_average(
        daily_revenue(orders).drop("orders_count"), days
    ).orderBy("day")


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth over the previous month with sales, if that month's revenue was positive."""
    monthly = (
        filter_sales_orders(orders)
        .groupBy(utc_month("created_at").alias("month"))
        .agg(total("total_amount").alias("revenue"), count("*").alias("orders_count"))
    )
    previous = col("prev_revenue")
    # An unpartitioned window is safe here: there is only one row per month.
    return (
        monthly.withColumn("prev_revenue", lag("revenue").over(Window.orderBy("month")))
        .withColumn(
            "growth_pct",
            when(previous > 0, percent(col("revenue") - previous, previous, 1)),
        )
        .orderBy("month")
    )


def allocate_totals(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocate each sales order's stored total to its lines as ``net_amount``, using the largest remainder method.

    Lines are weighted by gross amount, with negative amounts treated as 0, or equally if none is positive.
    Cents left over after rounding down go to the largest remainders, with ties broken by lowest item ID.
    """
    lines = materialize(
        sold_lines(order_items, orders, "total_amount").select(
            "item_id",
            "order_id",
            "product_id",
            line_revenue().cast(AMOUNT_TYPE).alias("gross_amount"),
            greatest(line_revenue() * 100, lit(0)).cast("decimal(21)").alias("weight"),
            expr("CAST(total_amount * 100 AS decimal(16)) AS cents"),
        )
    )
    order_weights = materialize(
        lines.groupBy("order_id").agg(
            F.sum("weight").alias("weights"), count("*").alias("lines")
        )
    )
    numerator = "abs(cents) * if(weights > 0, weight, 1)"
    denominator = "if(weights > 0, weights, lines)"
    shares = lines.join(order_weights, "order_id").selectExpr(
        *lines.columns,
        f"{numerator} DIV {denominator} AS share",
        f"{numerator} % {denominator} AS remainder",
    )
    ranked = windows.over(
        materialize(shares),
        by=["order_id"],
        order=[-col("remainder")],
        tiebreak="item_id",
        place=windows.row_number(),
        shared=windows.group_sum("share"),
    )
    net_amount_sql = "CAST(share + int(place <= abs(cents) - shared) AS decimal(16)) * if(cents < 0, -0.01, 0.01)"
    net_amount = expr(net_amount_sql).cast(orders.schema["total_amount"].dataType)
    return ranked.select(
        "item_id",
        "order_id",
        "product_id",
        "gross_amount",
        net_amount.alias("net_amount"),
    )
