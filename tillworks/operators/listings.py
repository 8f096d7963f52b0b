"""Parse and validate new product listings, which suppliers send as JSON objects of string values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    regexp_replace,
    sha2,
    size,
    when,
)

from tillworks.functions.parsing import try_parse
from tillworks.functions.text import all_matching_labels, first_matching_label
from tillworks.operators.audits import (
    has_violation,
    check_constraint_rules,
    not_null_rules,
    max_length_rules,
)
from tillworks.operators.rows import exclude_existing_keys, assign_ids
from tillworks.sources.schema import PRODUCTS, Field, Table
from tillworks.sources.scratch import materialize

_PRODUCT_FIELDS = {field.name: field for field in PRODUCTS.fields}

# A listing is a product that references its category by slug and its brand by name.
LISTING = Table(
    "listing",
    (
        *(
            _PRODUCT_FIELDS[name]
            for name in ("name", "sku", "description", "price", "stock_qty")
        ),
        Field("category", "string"),
        Field("brand", "string", required=False),
        *(_PRODUCT_FIELDS[name] for name in ("weight_kg", "is_active")),
    ),
    checks=PRODUCTS.checks,
)

NON_STRING_COLUMNS = sorted(
    field.name for field in LISTING.fields if field.type != "string"
)

# Anchored at the end of the previous match. Group 1 is the text before the next unquoted JSON number; group 2 is the number.
JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def conform_listings(updates: DataFrame) -> DataFrame:
    """Parse each distinct ``listing`` into typed product columns, applying defaults for missing keys.

    ``bad_fields`` lists the fields set to null because they failed to parse or overflowed. It is
    ``['listing']`` if the payload is not a JSON object.
    """
    raw_listings = (
        updates.filter("listing IS NOT NULL")
        .select("update_id", "listing", "changed_at")
        .distinct()
    )
    parsed = _with_json_entries(raw_listings).withColumns(
        {field.name: _parse_field(field) for field in LISTING.fields}
    )
    parse_failures = {
        name: expr(f"{name} IS NULL AND entries['{name}'] IS NOT NULL")
        for name in NON_STRING_COLUMNS
    }
    return parsed.select(
        "update_id",
        *LISTING.columns,
        col("changed_at").alias("created_at"),
        all_matching_labels(parse_failures | {"listing": isnull("entries")}).alias(
            "bad_fields"
        ),
        "listing",
    )


def _with_json_entries(raw_listings: DataFrame) -> DataFrame:
    """Add ``entries``, a map of the listing's raw values, or null unless it is exactly one JSON object.

    Spark's JSON parser would convert unquoted numbers through a double, so they are quoted first. It also
    ignores trailing content after the first value. To detect that, the listing is wrapped in an array and
    followed by a sentinel object holding its checksum, which the payload cannot forge.
    """
    quoted = regexp_replace("listing", JSON_NUMBER_PATTERN, '$1"$2"')
    checksum = sha2("listing", 256)
    wrapped_json = concat(lit("["), quoted, lit(',{"checksum":"'), checksum, lit('"}]'))
    is_single_object = get("objects", 1)["checksum"] == checksum
    parsed = raw_listings.withColumn(
        "objects",
        from_json(wrapped_json, "array<map<string,string>>", STRICT_JSON_OPTIONS),
    )
    return parsed.withColumn("entries", when(is_single_object, get("objects", 0)))


def _parse_field(field: Field) -> Column:
    value = col("entries")[field.name]
    if field.name in NON_STRING_COLUMNS:
        value = try_parse(value, field.type)
    if field.default is not None:
        value = when(~map_contains_key("entries", field.name), field.default).otherwise(
            value
        )
    return value


def evaluate_listings(
    listings: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    brands: DataFrame,
    last_product_id: int,
) -> DataFrame:
    """Add an ``outcome`` to conformed listings, plus product, category and brand ids for those ``inserted``.

    If several valid listings share a SKU, the first is inserted, unless a product with that SKU already exists.
    """
    category_lookup = categories.groupBy(col("slug").alias("category")).agg(
        F.min("category_id").alias("category_id")
    )
    brand_lookup = brands.groupBy(col("name").alias("brand")).agg(
        F.min("brand_id").alias("brand_id")
    )
    rules = {
        "malformed": size("bad_fields") > 0,
        "not_null": has_violation(not_null_rules(LISTING)),
        "too_long": has_violation(max_length_rules(LISTING)),
        "check": has_violation(check_constraint_rules(LISTING)),
        "unknown_category": isnull("category_id"),
        "unknown_brand": expr("brand IS NOT NULL AND brand_id IS NULL"),
    }
    validated = materialize(
        listings.join(category_lookup, "category", "left")
        .join(brand_lookup, "brand", "left")
        .withColumn("fault", first_matching_label(rules))
    )
    first_per_sku = (
        validated.filter("fault IS NULL")
        .groupBy("sku")
        .agg(F.min("update_id").alias("update_id"))
    )
    to_insert = exclude_existing_keys(
        first_per_sku, products.select("sku").distinct(), ["sku"]
    ).select("update_id")
    assigned_ids = assign_ids(
        to_insert, "product_id", in_order_of="update_id", after=last_product_id
    )
    is_inserted = isnotnull("product_id")
    return validated.join(assigned_ids, "update_id", "left").select(
        *listings.columns,
        coalesce(
            "fault", first_matching_label({"inserted": is_inserted}, "duplicate_sku")
        ).alias("outcome"),
        "product_id",
        *(
            when(is_inserted, col(name)).alias(name)
            for name in ("category_id", "brand_id")
        ),
    )
