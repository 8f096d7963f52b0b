"""Schemas for the shop's tables: columns, keys, check constraints and foreign keys.

Parquet does not enforce constraints. Loads, audits and deletes all use these declarations
as their single source of truth.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

# Allowed values for the enumerated columns.
ORDER_STATUSES = (
    "new",
    "confirmed",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "refunded",
)
PAYMENT_METHODS = ("card", "cash", "online_wallet", "bank_transfer")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")

# Sentinel default that resolves to the load timestamp.
LOAD_TIME = "load time"


class OnDelete(Enum):
    """Referential action applied to child rows when their parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points, and ``default`` applies to omitted values."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the id of the ``parent`` table."""

    column: str
    parent: str
    on_delete: OnDelete


@dataclass(frozen=True)
class Table:
    """A table definition. The first ``key_width`` columns form the primary key.

    ``checks`` maps each check constraint's name to a SQL condition, which a row passes unless it is
    false. A table without its own id column sets ``dated_by`` to the timestamp column used for deduplication.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    unique: tuple[tuple[str, ...], ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    dated_by: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.fields)

    @property
    def key(self) -> tuple[str, ...]:
        return self.columns[: self.key_width]

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def parents(self) -> set[str]:
        return {foreign_key.parent for foreign_key in self.foreign_keys}

    @property
    def senior_by(self) -> str:
        """The ordering column for deduplication. Among rows with the same key, the lowest value is kept."""
        return self.dated_by or self.id

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)


BRANDS = Table(
    "brands",
    (
        Field("brand_id", "bigint"),
        Field("name", "string", 100),
        Field("country", "string", 60, required=False),
    ),
    unique=(("name",),),
)

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", "bigint"),
        Field("name", "string", 100),
        Field("slug", "string", 100),
        Field("parent_id", "bigint", required=False),
    ),
    unique=(("slug",),),
    foreign_keys=(ForeignKey("parent_id", "categories", OnDelete.SET_NULL),),
)

PROMO_CODES = Table(
    "promo_codes",
    (
        Field("promo_id", "bigint"),
        Field("code", "string", 30),
        Field("discount_pct", "decimal(5,2)"),
        Field("valid_from", "date"),
        Field("valid_until", "date"),
        Field("max_uses", "int", required=False),
        Field("times_used", "int", default=0),
    ),
    unique=(("code",),),
    checks={
        "discount_pct": "discount_pct > 0 AND discount_pct <= 100",
        "valid_until": "valid_until >= valid_from",
    },
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("first_name", "string", 60),
        Field("last_name", "string", 60),
        Field("email", "string", 120),
        Field("phone", "string", 20, required=False),
        Field("password_hash", "string", 256),
        Field("registered_at", "timestamp", default=LOAD_TIME),
        Field("is_deleted", "boolean", default=False),
    ),
    unique=(("email",),),
)

ADDRESSES = Table(
    "addresses",
    (
        Field("address_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("city", "string", 100),
        Field("street", "string", 200),
        Field("building", "string", 20),
        Field("apartment", "string", 20, required=False),
        Field("postal_code", "string", 10),
        Field("is_default", "boolean", default=False),
    ),
    foreign_keys=(ForeignKey("customer_id", "customers", OnDelete.CASCADE),),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", "bigint"),
        Field("name", "string", 200),
        Field("sku", "string", 50),
        Field("description", "string", required=False),
        Field("price", "decimal(10,2)"),
        Field("stock_qty", "int", default=0),
        Field("category_id", "bigint"),
        Field("brand_id", "bigint", required=False),
        Field("weight_kg", "decimal(7,3)", required=False),
        Field("created_at", "timestamp", default=LOAD_TIME),
        Field("is_active", "boolean", default=True),
    ),
    unique=(("sku",),),
    checks={"price": "price > 0", "stock_qty": "stock_qty >= 0"},
    foreign_keys=(
        ForeignKey("category_id", "categories", OnDelete.RESTRICT),
        ForeignKey("brand_id", "brands", OnDelete.SET_NULL),
    ),
)

PRODUCT_IMAGES = Table(
    "product_images",
    (
        Field("image_id", "bigint"),
        Field("product_id", "bigint"),
        Field("url", "string", 500),
        Field("sort_order", "smallint", default=0),
    ),
    foreign_keys=(ForeignKey("product_id", "products", OnDelete.CASCADE),),
)

# Each price change uses the id of the product update that caused it.
PRICE_HISTORY = Table(
    "price_history",
    (
        Field("id", "bigint"),
        Field("product_id", "bigint"),
        Field("old_price", "decimal(10,2)"),
        Field("new_price", "decimal(10,2)"),
        Field("changed_at", "timestamp", default=LOAD_TIME),
    ),
    foreign_keys=(ForeignKey("product_id", "products", OnDelete.CASCADE),),
)

SHOP_ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("address_id", "bigint", required=False),
        Field("promo_id", "bigint", required=False),
        Field("status", "string", 30, default="new"),
        Field("total_amount", "decimal(12,2)"),
        Field("created_at", "timestamp", default=LOAD_TIME),
        Field("shipped_at", "timestamp", required=False),
        Field("delivered_at", "timestamp", required=False),
    ),
    checks={"status": f"status IN {ORDER_STATUSES}"},
    foreign_keys=(
        ForeignKey("customer_id", "customers", OnDelete.RESTRICT),
        ForeignKey("address_id", "addresses", OnDelete.SET_NULL),
        ForeignKey("promo_id", "promo_codes", OnDelete.SET_NULL),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("item_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("unit_price", "decimal(10,2)"),
    ),
    checks={"quantity": "quantity > 0"},
    foreign_keys=(
        ForeignKey("order_id", "shop_orders", OnDelete.CASCADE),
        ForeignKey("product_id", "products", OnDelete.RESTRICT),
    ),
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("order_id", "bigint"),
        Field("method", "string", 30),
        Field("status", "string", 30, default="pending"),
        Field("paid_at", "timestamp", required=False),
        Field("amount", "decimal(12,2)"),
    ),
    unique=(("order_id",),),
    checks={
        "method": f"method IN {PAYMENT_METHODS}",
        "status": f"status IN {PAYMENT_STATUSES}",
    },
    foreign_keys=(ForeignKey("order_id", "shop_orders", OnDelete.CASCADE),),
)

REVIEWS = Table(
    "reviews",
    (
        Field("review_id", "bigint"),
        Field("product_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("rating", "smallint"),
        Field("comment", "string", required=False),
        Field("created_at", "timestamp", default=LOAD_TIME),
    ),
    unique=(("product_id", "customer_id"),),
    checks={"rating": "rating BETWEEN 1 AND 5"},
    foreign_keys=(
        ForeignKey("product_id", "products", OnDelete.CASCADE),
        ForeignKey("customer_id", "customers", OnDelete.CASCADE),
    ),
)

WISHLISTS = Table(
    "wishlists",
    (
        Field("customer_id", "bigint"),
        Field("product_id", "bigint"),
        Field("added_at", "timestamp", default=LOAD_TIME),
    ),
    key_width=2,
    foreign_keys=(
        ForeignKey("customer_id", "customers", OnDelete.CASCADE),
        ForeignKey("product_id", "products", OnDelete.CASCADE),
    ),
    dated_by="added_at",
)

ORDER_REQUESTS = Table(
    "order_requests",
    (
        Field("request_id", "bigint"),
        Field("customer_id", "bigint", required=False),
        Field("address_id", "bigint", required=False),
        Field("product_ids", "array<bigint>", required=False),
        Field("quantities", "array<int>", required=False),
        Field("promo_code", "string", required=False),
        Field("requested_at", "timestamp"),
    ),
)

PRODUCT_UPDATES = Table(
    "product_updates",
    (
        Field("update_id", "bigint"),
        Field("product_id", "bigint", required=False),
        Field("new_price", "decimal(10,2)", required=False),
        Field("new_stock", "int", required=False),
        Field("new_active", "boolean", required=False),
        Field("listing", "string", required=False),
        Field("changed_at", "timestamp"),
    ),
)

ORDER_CANCELLATIONS = Table(
    "order_cancellations",
    (
        Field("cancellation_id", "bigint"),
        Field("order_id", "bigint", required=False),
        Field("reason", "string", required=False),
        Field("requested_at", "timestamp"),
    ),
)

# Staging table for a text export of products, parsed into columns but not yet cast.
STAGED_PRODUCTS = Table(
    "staged_products",
    (
        Field("row_id", "bigint"),
        *(Field(name, "string", required=False) for name in PRODUCTS.columns),
    ),
)

# A table references only itself or tables in earlier tiers.
DEPENDENCY_TIERS = (
    (BRANDS, CATEGORIES, PROMO_CODES, CUSTOMERS),
    (ADDRESSES, PRODUCTS),
    (PRODUCT_IMAGES, PRICE_HISTORY, SHOP_ORDERS, REVIEWS, WISHLISTS),
    (ORDER_ITEMS, PAYMENTS),
)

TABLES = {table.name: table for tier in DEPENDENCY_TIERS for table in tier}

# Unvalidated inputs with at-least-once delivery: rows that share an id are duplicates.
FEEDS = {
    table.name: table
    for table in (ORDER_REQUESTS, PRODUCT_UPDATES, ORDER_CANCELLATIONS)
}

DECLARED_TABLES = TABLES | FEEDS | {STAGED_PRODUCTS.name: STAGED_PRODUCTS}

# Jobs produce these tables, so they are optional in the source extracts.
DERIVED_TABLE_NAMES = (PRODUCT_IMAGES.name, PRICE_HISTORY.name, PAYMENTS.name)
