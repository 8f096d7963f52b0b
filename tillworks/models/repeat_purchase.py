"""Predict repeat purchase probability with logistic regression on recency, frequency and tenure."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, exp, expr, lit, when

from tillworks.functions.dates import before, utc_date
from tillworks.operators.sales import filter_sales_orders
from tillworks.sources.scratch import materialize

# Aggregates over a buyer's orders, where `age` is the number of days from the order to the prediction date.
FEATURES = {
    "log_orders": "ln(count(age))",
    "log_orders_in_quarter": "ln(1 + count_if(age <= 91))",
    "log_orders_in_year": "ln(1 + count_if(age <= 365))",
    "log_days_since_last": "ln(min(age))",
    "years_since_last": "min(age) / 365",
    "log_days_since_first": "ln(max(age))",
}

REGULARISATION = 0.001

# Round the weights to remove floating-point noise caused by nondeterministic summation order.
WEIGHT_PLACES = 6


def predict_repeat_purchases(
    orders: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Predict each existing buyer's ``probability`` of ordering in the ``horizon_days`` starting on ``as_of``.

    The model is trained on a snapshot one horizon earlier, whose labels are known by ``as_of``. Later
    orders only populate ``ordered_again``, for evaluating the prediction.
    """
    order_history = orders.filter(before("created_at", as_of))
    probability = _fit(
        materialize(
            _build_buyer_features(
                order_history, as_of - timedelta(horizon_days), horizon_days
            )
        )
    )
    return _build_buyer_features(orders, as_of, horizon_days).select(
        "customer_id", probability.alias("probability"), "ordered_again"
    )


def _build_buyer_features(
    orders: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build each buyer's point-in-time features at ``as_of``, with the ``ordered_again`` label for the horizon."""
    age = when(
        before("created_at", as_of), datediff(lit(as_of), utc_date("created_at"))
    )
    return (
        filter_sales_orders(orders)
        .filter(before("created_at", as_of + timedelta(horizon_days)))
        .withColumn("age", age)
        .groupBy("customer_id")
        .agg(
            expr("bool_or(age IS NULL) AS ordered_again"),
            *(expr(feature).alias(name) for name, feature in FEATURES.items()),
        )
        .filter("log_days_since_last IS NOT NULL")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the probability as an expression over the features, or a constant if a class is missing."""
    total_count, repeat_count = examples.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if repeat_count in (0, total_count):
        return lit((repeat_count + 1) / (total_count + 2))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=REGULARISATION).fit(
        vectors.withColumn("label", col("ordered_again").cast("double"))
    )
    terms = (
        col(name) * round(float(weight), WEIGHT_PLACES)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, WEIGHT_PLACES)))))
