"""Predict ratings as the global mean plus a product bias and a customer bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, expr, greatest, least, lit

from tillworks.sources.scratch import materialize

MIDDLE_RATING = 3.0

# Shrink each offset towards zero, as if there were this many extra reviews with zero residual.
PRIOR_REVIEWS = 3

# Alternating fit: each step fits the offsets for one key to the residuals left by the other.
FITTING_ORDER = ("product_id", "customer_id", "product_id")


@dataclass(frozen=True)
class RatingModel:
    """The global mean rating, and a DataFrame of offsets from it for each id column."""

    mean: float
    offsets: dict[str, DataFrame]

    @classmethod
    def fit(cls, reviews: DataFrame) -> "RatingModel":
        """Fit on the reviews that count towards ratings. The input is scanned several times."""
        model = cls(reviews.agg(avg("rating")).first()[0] or MIDDLE_RATING, {})
        for key in FITTING_ORDER:
            other_offsets = {
                name: offsets for name, offsets in model.offsets.items() if name != key
            }
            fitted_offsets = (
                cls(model.mean, other_offsets)
                .predict(reviews)
                .groupBy(key)
                .agg(
                    expr(
                        f"round(sum(rating - predicted_rating) / (count(*) + {PRIOR_REVIEWS}), 9) AS {key}_offset"
                    )
                )
            )
            model = cls(model.mean, other_offsets | {key: materialize(fitted_offsets)})
        return model

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clamped to [1, 5]. Unseen products and customers get a zero offset."""
        joined, rating = pairs, lit(self.mean)
        for key, offsets in self.offsets.items():
            joined = joined.join(offsets, key, "left")
            rating += coalesce(f"{key}_offset", lit(0.0))
        clamped_rating = least(greatest(rating, lit(1.0)), lit(5.0))
        return joined.select(*pairs.columns, clamped_rating.alias("predicted_rating"))
