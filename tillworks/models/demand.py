"""Forecast unit demand per product for the next period.

Most products sell only a few units per period, so a single period is a poor predictor of the next. The shop's
total is much more stable. A forecast is therefore the product's smoothed share of total units,
multiplied by the total units sold in the latest period.
"""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    datediff,
    expr,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tillworks.functions.dates import before, utc_date
from tillworks.operators.sales import sold_lines
from tillworks.sources.scratch import materialize

# Exponential decay factor: the weight of each period relative to the next one.
DECAY = 0.8

# The median minimizes absolute error, and for sparse counts it lies about this far below the mean.
MEDIAN_GAP = 0.5


def forecast_demand(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start_date: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return ``forecast_units`` per active product for the ``horizon_days`` starting on ``start_date``.

    All earlier orders contribute, with weights that decay with age. ``previous_units`` covers the preceding
    period. Orders on or after ``start_date`` only populate ``actual_units``, for evaluating the forecast.
    """

    def periods_ago(timestamp_col: str) -> Column:
        return ceil(
            datediff(lit(start_date), utc_date(timestamp_col)) / horizon_days
        ).cast("int")

    orders_in_range = orders.filter(
        before("created_at", start_date + timedelta(horizon_days))
    )
    product_units = materialize(
        sold_lines(
            order_items.filter("quantity > 0"),
            orders_in_range,
            periods_ago("created_at").alias("age"),
        )
        .groupBy("product_id", "age")
        .agg(F.sum("quantity").alias("units"))
    )
    # Safe to collect: there is one row per period, so the date range bounds the size.
    totals_by_age = dict(
        product_units.filter("age > 0").groupBy("age").sum("units").collect()
    )
    weighted_totals = [
        DECAY**age * totals_by_age.get(age, 0)
        for age in range(max(totals_by_age, default=0) + 1)
    ]

    def lookup_by_age(values: list[float], age_col: str) -> Column:
        return get(lit(values), least(greatest(age_col, lit(0)), lit(len(values) - 1)))

    def sum_if(value: Column, condition: str) -> Column:
        """Sum over the matching rows, using decimals so that the result does not depend on row order."""
        return F.sum(
            when(expr(condition), value).otherwise(0).cast("decimal(38,15)")
        ).cast("double")

    weighted_product_units = sum_if(expr(f"pow({DECAY}, age) * units"), "age > 0")
    # Exclude periods before a product was listed from the denominator, unless it had sales in them.
    weighted_shop_units = lookup_by_age(
        list(accumulate(weighted_totals)), "listed"
    ) + sum_if(lookup_by_age(weighted_totals, "age"), "age > listed")
    expected_units = try_divide(
        weighted_product_units, weighted_shop_units
    ) * totals_by_age.get(1, 0)
    return (
        products.filter("is_active")
        .select("product_id", periods_ago("created_at").alias("listed"))
        .join(product_units, "product_id", "left")
        .groupBy("product_id", "listed")
        .agg(
            expr("sum(if(age = 1, units, 0)) AS previous_units"),
            F.round(greatest(expected_units - MEDIAN_GAP, lit(0.0)), 3).alias(
                "forecast_units"
            ),
            expr("sum(if(age = 0, units, 0)) AS actual_units"),
        )
        .drop("listed")
    )
