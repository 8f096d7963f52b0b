"""Product catalog reports and image records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode, expr, lit

from tillworks.functions.money import or_zero
from tillworks.operators.reviews import (
    counted_reviews,
    mean_rating,
    compute_rating_totals,
)
from tillworks.operators.rows import assign_ids, conform_to_schema
from tillworks.sources.schema import PRODUCT_IMAGES

IMAGE_BASE_URL = "https://cdn.shop.example/img/"


def build_product_catalog(
    products: DataFrame, categories: DataFrame, brands: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return active products with category, brand, mean rating and review count (both 0 if unreviewed)."""
    return (
        products.filter("is_active")
        .join(categories.selectExpr("category_id", "name AS category"), "category_id")
        .join(brands.selectExpr("brand_id", "name AS brand"), "brand_id", "left")
        .join(compute_rating_totals(counted_reviews(reviews)), "product_id", "left")
        .select(
            "product_id",
            col("name").alias("product_name"),
            "sku",
            "price",
            "stock_qty",
            "category",
            "brand",
            coalesce(mean_rating(), expr("0.0")).alias("avg_rating"),
            or_zero("review_count"),
        )
    )


def never_purchased(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return active products that appear in no order, not even a cancelled one, oldest first."""
    return (
        products.filter("is_active")
        .join(order_items.select("product_id").distinct(), "product_id", "left_anti")
        .orderBy("created_at", "product_id")
        .select("product_id", "name", "sku", "price", "stock_qty")
    )


def product_images(
    products: DataFrame, base_url: str = IMAGE_BASE_URL, images_per_product: int = 2
) -> DataFrame:
    """Generate image rows for every product, with URLs built from SKU and position and ids starting at 1."""
    return conform_to_schema(
        assign_ids(
            products.select("product_id", "sku"), "product_no", in_order_of="product_id"
        )
        .withColumn("sort_order", explode(lit(list(range(1, images_per_product + 1)))))
        .withColumns(
            {
                "image_id": (col("product_no") - 1) * images_per_product
                + col("sort_order"),
                "url": concat(
                    lit(base_url), "sku", lit("_"), "sort_order", lit(".webp")
                ),
            }
        ),
        PRODUCT_IMAGES,
    )
