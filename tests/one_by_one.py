"""Row-by-row reference implementations for verifying batch jobs that cannot be expressed in SQL."""

import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tillworks.sources.schema import DERIVED_TABLE_NAMES, ORDER_STATUSES, TABLES

CENT = Decimal("0.01")


class Rejected(Exception):
    def __init__(self, reason, line_no=None):
        self.reason, self.line_no = reason, line_no


class SequentialShop:
    """Reference model that processes order requests and product updates in call order."""

    def __init__(self, shop):
        self.products = {row["product_id"]: dict(row) for row in shop["products"]}
        self.codes = {row["code"]: dict(row) for row in shop["promo_codes"]}
        self.customers = {row["customer_id"] for row in shop["customers"]}
        self.addresses = {None} | {row["address_id"] for row in shop["addresses"]}
        self.order_id = max((row["order_id"] for row in shop["shop_orders"]), default=0)
        self.item_id = max((row["item_id"] for row in shop["order_items"]), default=0)
        self.outcomes = []
        self.rejected = []
        self.orders = []
        self.lines = []
        self.price_history = []

    def update(self, update):
        product = self.products.get(update["product_id"])
        price = update["new_price"]
        stock = update["new_stock"]
        if (
            product is None
            or (price is not None and price <= 0)
            or (stock is not None and stock < 0)
        ):
            return
        if price not in (None, product["price"]):
            price_change = {
                name: update[name] for name in ("product_id", "new_price", "changed_at")
            }
            self.price_history.append(
                price_change
                | {"id": update["update_id"], "old_price": product["price"]}
            )
        new_values = {
            "price": price,
            "stock_qty": stock,
            "is_active": update["new_active"],
        }
        product.update(
            {column: value for column, value in new_values.items() if value is not None}
        )

    def serve(self, request):
        try:
            total = self._place(request)
            result = {
                "outcome": "accepted",
                "order_id": self.order_id,
                "total_amount": total,
            }
        except Rejected as rejection:
            result = {
                "outcome": rejection.reason,
                "order_id": None,
                "total_amount": None,
            }
            self.rejected.append(request | vars(rejection))
        self.outcomes.append({"request_id": request["request_id"]} | result)

    def _code(self, request):
        if request["promo_code"] is None:
            return {"promo_id": None, "discount_pct": 0, "times_used": 0}
        promo = self.codes.get(request["promo_code"])
        if (
            not promo
            or not promo["valid_from"]
            <= request["requested_at"].date()
            <= promo["valid_until"]
        ):
            raise Rejected("invalid_promo")
        if promo["max_uses"] is not None and promo["times_used"] >= promo["max_uses"]:
            raise Rejected("invalid_promo")
        return promo

    def _place(self, request):
        product_ids = request["product_ids"] or []
        quantities = request["quantities"] or []
        if product_ids and quantities and len(product_ids) != len(quantities):
            raise Rejected("length_mismatch")
        promo = self._code(request)
        if request["customer_id"] not in self.customers:
            raise Rejected("unknown_customer")
        if request["address_id"] not in self.addresses:
            raise Rejected("unknown_address")
        if not product_ids:
            raise Rejected("empty_order")

        reserved_units, gross = Counter(), Decimal(0)
        for line_no, (product_id, quantity) in enumerate(
            zip(product_ids, quantities or [None]), 1
        ):
            product = self.products.get(product_id)
            if not product or not product["is_active"]:
                raise Rejected("unknown_product", line_no)
            if (
                quantity is not None
                and quantity > product["stock_qty"] - reserved_units[product_id]
            ):
                raise Rejected("insufficient_stock", line_no)
            if quantity is None or quantity < 1:
                raise Rejected("invalid_quantity", line_no)
            reserved_units[product_id] += quantity
            gross += quantity * product["price"]
            if abs(gross) >= 10**10:
                raise Rejected("total_overflow", line_no)

        total = (gross * (100 - max(promo["discount_pct"], 0)) / 100).quantize(
            CENT, ROUND_HALF_UP
        )
        if abs(total) >= 10**10:
            raise Rejected("total_overflow", len(product_ids))

        self.order_id += 1
        promo["times_used"] += promo["discount_pct"] > 0
        for product_id, quantity in zip(product_ids, quantities):
            self.item_id += 1
            self.products[product_id]["stock_qty"] -= quantity
            line = {
                "item_id": self.item_id,
                "order_id": self.order_id,
                "product_id": product_id,
                "quantity": quantity,
            }
            self.lines.append(line | {"unit_price": self.products[product_id]["price"]})
        self.orders.append(
            {name: request[name] for name in ("customer_id", "address_id")}
            | {
                "order_id": self.order_id,
                "promo_id": promo["promo_id"],
                "status": "new",
                "total_amount": total,
            }
            | {
                "created_at": request["requested_at"],
                "shipped_at": None,
                "delivered_at": None,
            }
        )
        return total


def _deduplicate(records, key):
    return [row for _, row in sorted({row[key]: row for row in records}.items())]


def place_orders(shop):
    reference = SequentialShop(shop)
    for request in _deduplicate(shop["order_requests"], "request_id"):
        reference.serve(request)
    return reference


def place_orders_with_updates(shop):
    reference = SequentialShop(shop)
    events = [
        (row["changed_at"], reference.update, row)
        for row in _deduplicate(shop["product_updates"], "update_id")
    ]
    events += [
        (row["requested_at"], reference.serve, row)
        for row in _deduplicate(shop["order_requests"], "request_id")
    ]
    for _, handler, row in sorted(events, key=lambda event: event[0]):
        handler(row)
    return reference


def _parse_decimal(text, step, limit):
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        value = Decimal(text).quantize(Decimal(step), ROUND_HALF_UP)
        return value if abs(value) < limit else None
    return None


def _parse_integer(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


FIELD_PARSERS = {
    "price": lambda text: _parse_decimal(text, "0.01", 10**8),
    "weight_kg": lambda text: _parse_decimal(text, "0.001", 10**4),
    "stock_qty": _parse_integer,
    "is_active": lambda text: {"true": True, "false": False}.get(text.lower()),
}


def conform_listings(shop):
    for update in _deduplicate(shop["product_updates"], "update_id"):
        if update["listing"] is None:
            continue
        try:
            payload = json.loads(update["listing"], parse_int=str, parse_float=str)
        except ValueError:
            payload = None
        bad_fields = [] if isinstance(payload, dict) else ["listing"]
        payload = (
            {} if bad_fields else {"stock_qty": "0", "is_active": "true"} | payload
        )
        row = {
            name: payload.get(name)
            for name in (
                "name",
                "sku",
                "description",
                "category",
                "brand",
                *FIELD_PARSERS,
            )
        }
        for name, parse in sorted(FIELD_PARSERS.items()):
            if row[name] is not None:
                row[name] = parse(row[name].strip(" "))
                bad_fields += [name] if row[name] is None else []
        yield row | {
            "update_id": update["update_id"],
            "created_at": update["changed_at"],
            "bad_fields": bad_fields,
        }


def import_listings(shop):
    category_ids_by_slug = {
        row["slug"]: row["category_id"] for row in shop["categories"]
    }
    brand_ids_by_name = {None: None} | {
        row["name"]: row["brand_id"] for row in shop["brands"]
    }
    existing_skus = {row["sku"] for row in shop["products"]}
    product_id = max(row["product_id"] for row in shop["products"])
    required_fields = ("name", "sku", "price", "stock_qty", "category", "is_active")
    checks = {
        "malformed": lambda row: row["bad_fields"],
        "not_null": lambda row: any(row[name] is None for name in required_fields),
        "too_long": lambda row: len(row["name"]) > 200 or len(row["sku"]) > 50,
        "check": lambda row: row["price"] <= 0 or row["stock_qty"] < 0,
        "unknown_category": lambda row: row["category"] not in category_ids_by_slug,
        "unknown_brand": lambda row: row["brand"] not in brand_ids_by_name,
        "duplicate_sku": lambda row: row["sku"] in existing_skus,
    }
    for row in conform_listings(shop):
        outcome = next(
            (name for name, is_violated in checks.items() if is_violated(row)),
            "inserted",
        )
        ids = dict.fromkeys(("product_id", "category_id", "brand_id"))
        if outcome == "inserted":
            product_id += 1
            existing_skus.add(row["sku"])
            ids = {
                "product_id": product_id,
                "category_id": category_ids_by_slug[row["category"]],
                "brand_id": brand_ids_by_name[row["brand"]],
            }
        yield {"update_id": row["update_id"], "outcome": outcome} | ids


def store_cycle(shop):
    """Apply listings, updates, requests and cancellations, then return metrics for each product on sale."""
    conformed_listings = {row["update_id"]: row for row in conform_listings(shop)}
    new_products = [
        conformed_listings[row["update_id"]] | row
        for row in import_listings(shop)
        if row["outcome"] == "inserted"
    ]
    reference = SequentialShop(shop | {"products": shop["products"] + new_products})
    for update in _deduplicate(shop["product_updates"], "update_id"):
        reference.update(update)
    for request in _deduplicate(shop["order_requests"], "request_id"):
        reference.serve(request)

    statuses = {
        row["order_id"]: row["status"] for row in shop["shop_orders"] + reference.orders
    }
    order_ids_to_cancel = {row["order_id"] for row in shop["order_cancellations"]}
    restocked_units, open_units = Counter(), Counter()
    for line in shop["order_items"] + reference.lines:
        status = statuses.get(line["order_id"])
        if line["order_id"] in order_ids_to_cancel and status in (
            "new",
            "confirmed",
            "processing",
        ):
            restocked_units[line["product_id"]] += max(line["quantity"], 0)
        elif status == "new":
            open_units[line["product_id"]] += line["quantity"]
    price_change_counts = Counter(row["product_id"] for row in reference.price_history)
    category_ids = {row["category_id"] for row in shop["categories"]}
    return [
        (
            product_id,
            row["price"],
            row["stock_qty"] + restocked_units[product_id],
            price_change_counts[product_id],
            open_units[product_id],
        )
        for product_id, row in sorted(reference.products.items())
        if row["is_active"] and row["category_id"] in category_ids
    ]


VALUE_RULES = {
    "promo_codes": lambda row: 0 < row["discount_pct"] <= 100
    and row["valid_until"] >= row["valid_from"],
    "products": lambda row: row["price"] > 0 and row["stock_qty"] >= 0,
    "shop_orders": lambda row: row["status"] in ORDER_STATUSES,
    "order_items": lambda row: row["quantity"] > 0,
    "reviews": lambda row: 1 <= row["rating"] <= 5,
}


def _find_row_violation(table, row):
    if any(column.required and row[column.name] is None for column in table.fields):
        return "not_null"
    if any(
        column.max_length and len(row[column.name] or "") > column.max_length
        for column in table.fields
    ):
        return "too_long"
    return (
        None
        if table.name not in VALUE_RULES or VALUE_RULES[table.name](row)
        else "check"
    )


def load(shop, load_time):
    """Validate each source table and return its rows tagged with their load outcome."""
    results, loaded_ids = defaultdict(list), {}
    for name, table in TABLES.items():
        if name in DERIVED_TABLE_NAMES:
            continue
        seen_rows = set()
        for raw_row in shop[name]:
            row = raw_row | (
                {"added_at": raw_row["added_at"] or load_time}
                if name == "wishlists"
                else {}
            )
            outcome = (
                "repeated"
                if tuple(raw_row.values()) in seen_rows
                else _find_row_violation(table, row)
            )
            results[name].append(row | {"outcome": outcome})
            seen_rows.add(tuple(raw_row.values()))

        orphans = True
        while orphans:
            valid_rows = [row for row in results[name] if not row["outcome"]]
            loaded_ids[name] = {None} | {row[table.id] for row in valid_rows}
            orphans = [
                row
                for row in valid_rows
                for fk in table.foreign_keys
                if row[fk.column] not in loaded_ids[fk.parent]
            ]
            for row in orphans:
                row["outcome"] = "orphan"

        seen_keys = set()
        for row in sorted(
            valid_rows, key=lambda row: row.get("added_at", row[table.id])
        ):
            keys = {
                tuple((column, row[column]) for column in key)
                for key in (table.key, *table.unique)
            }
            row["outcome"] = "duplicate" if keys & seen_keys else "loaded"
            seen_keys |= keys
        loaded_ids[name] = {None} | {
            row[table.id] for row in valid_rows if row["outcome"] == "loaded"
        }
    return results
