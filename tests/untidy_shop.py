"""A small synthetic shop dataset covering the data quality issues of real extracts and feeds.

Columns have low cardinality, so ties are common. Foreign keys are skewed: one customer, order, product and
category each account for a third of the rows that reference their table.
"""

import json
import random
from datetime import timedelta

from tests.support import at
from tillworks.sources.schema import PRODUCTS

UNKNOWN_ID = 9_999
FIRST_ID = 2**33
PRICES = ["0.00", "0.01", "4.99", "10.05", "10.05", "250.00", "99999999.99"]
STATUSES = [
    "new",
    "new",
    "confirmed",
    "shipped",
    *["delivered"] * 3,
    "cancelled",
    "refunded",
    "Cancelled",
]
EMAILS = ["{}@é.example", " {}@É.example", "{}@b.example", "{}@c.example", " "]
PHONES = ["n/a", "555-01{}", "+0 (555) 010{}", "0555010{}"]
NAMES = ["Zoë", "zoë ", "Ярослав", "", "Ann", "Ann", "🙂" * 60, "x" * 61]
BOUNDARY_DATES = [
    "2024-12-31",
    "2025-01-01",
    "2025-03-01",
    "2025-07-01",
    "2025-10-01",
    "2025-12-04",
    "2026-01-01",
]
PARSING_EDGE_CASES = [
    None,
    "",
    " 7 ",
    "\t7",
    "+007",
    "1,5",
    "1e3",
    "９",
    "TRUE",
    "yes",
    "2147483648",
    "9999.9995",
    "9" * 41,
]
PARSING_EDGE_CASES += [
    "99999999.994",
    "-99999999.995",
    "2025-03-01 14:00:00",
    "2025-02-29 14:00:00",
    "2025-03-01T14:00:00",
]

# Category id to parent id: a root with a deep chain, a cycle with a descendant, a self-reference and an orphan.
CATEGORY_PARENTS = {
    1: None,
    2: 30,
    30: 1,
    3: 4,
    4: 5,
    5: 3,
    6: 5,
    7: 7,
    8: UNKNOWN_ID,
    9: 8,
    10: None,
    11: 2,
}
CATEGORY_PARENTS |= {child: child - 1 for child in range(12, 29)}


def generate_dirty_shop(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count):
        return [FIRST_ID + 7 * i for i in range(count)]

    def sample_key(valid_keys, *extra_keys):
        if rng.random() < 0.05:
            return choice([UNKNOWN_ID, *extra_keys])
        return valid_keys[1] if rng.random() < 1 / 3 else choice(valid_keys)

    def sample_past_timestamp():
        return at(choice(BOUNDARY_DATES)) - choice(
            [timedelta(0), timedelta(microseconds=1), timedelta(rng.randrange(40))]
        )

    def sample_feed_timestamp():
        return at("2026-01-09") + timedelta(hours=3 * rng.randrange(30))

    def shuffle_with_duplicates(feed):
        feed = feed + rng.choices(feed, k=len(feed) // 10) + [feed[3]] * 20
        rng.shuffle(feed)
        return feed

    customer_ids = make_ids(40)
    address_ids = make_ids(50)
    product_ids = make_ids(30)
    order_ids = make_ids(150)
    promo_ids = make_ids(8)

    def make_request(request_id):
        item_count = choice([1, 1, 2, 2, 3, 6])
        requested_ids = [sample_key(product_ids, None) for _ in range(item_count)]
        quantities = [
            (
                choice([0, -2, None, 150, 2 * 10**9])
                if rng.random() < 0.06
                else choice([1, 1, 2, 5])
            )
            for _ in requested_ids
        ]
        return {
            "request_id": request_id,
            "customer_id": sample_key(customer_ids, None),
            "address_id": choice([None, sample_key(address_ids)]),
            "product_ids": choice([None, []]) if rng.random() < 0.04 else requested_ids,
            "quantities": (
                choice([None, [], [*quantities, 1]])
                if rng.random() < 0.06
                else quantities
            ),
            "promo_code": choice(
                [None, choice(["", "code1", " CODE1", *(f"CODE{n}" for n in range(8))])]
            ),
            "requested_at": sample_feed_timestamp(),
        }

    def make_listing():
        valid_fields = {
            "name": "Lamp",
            "sku": f"N{rng.randrange(12)}",
            "price": "5",
            "category": "slug2",
        }
        edge_cases = {
            "price": [
                " 1.005 ",
                "0.004",
                "99999999.995",
                "1e3",
                "-2",
                ".5",
                "5.",
                "+7",
                "٣",
                "5\n",
                None,
            ],
            "stock_qty": ["-1", "+003", "2147483648", "1.0", "", None],
            "weight_kg": ["0.0005", "9999.9995", "heavy", None],
            "is_active": [" FALSE", "yes", "1", None],
            "name": ["n" * 201, " 🙂 ", None],
            "sku": ["SKU1", "s" * 51, "n1", None],
            "category": ["Slug2", None],
            "brand": ["Brand", "brand", "Nobody", None],
            "colour": ["red"],
        }
        fields = valid_fields | {
            key: choice(edge_cases[key])
            for key in rng.sample(sorted(edge_cases), choice([0, 1, 1, 2]))
        }
        text = json.dumps(fields, ensure_ascii=choice([True, False]))
        malformed = [
            text[:-4],
            f"{text} x",
            f"[{text}]",
            f"{text},{text}",
            text.replace('"', "'"),
            "null",
            "",
            "{}",
        ]
        return choice(malformed) if rng.random() < 0.15 else text

    def make_update(update_id):
        if rng.random() < 0.4:
            return {
                "update_id": update_id,
                "listing": make_listing(),
                "changed_at": sample_feed_timestamp(),
            }
        return {
            "update_id": update_id,
            "product_id": sample_key(product_ids, None),
            "new_price": choice([None, None, "-1.00", *PRICES]),
            "new_stock": choice([None, None, None, None, -1, 0, 3, 12]),
            "new_active": choice([None, None, None, True, True, False]),
            "changed_at": sample_feed_timestamp(),
        }

    def make_order(order_id):
        created_at = sample_past_timestamp()
        return {
            "order_id": order_id,
            "customer_id": sample_key(customer_ids[:30]),
            "address_id": sample_key(address_ids, None),
            "promo_id": choice([None, sample_key(promo_ids)]),
            "status": choice(STATUSES),
            "total_amount": choice(["-30.00", "9999999999.99", *PRICES]),
            "created_at": created_at,
            "shipped_at": [
                None,
                *(created_at + timedelta(days) for days in (-2, 0, 1, 30)),
            ][order_id % 5],
            "delivered_at": choice(
                [
                    None,
                    *(
                        created_at + timedelta(seconds=delay)
                        for delay in (-1, 0, 0.999999, 60, 86_400)
                    ),
                ]
            ),
        }

    return {
        "brands": [
            {"name": "Brand"},
            {"name": "brand", "country": "Östrevia"},
            {"name": "b" * 101, "country": ""},
        ],
        "categories": [
            {
                "category_id": child,
                "parent_id": parent,
                "name": "n" * 101 if child == 26 else choice(NAMES[:6]),
            }
            | {"slug": "electronics" if child == 30 else f"slug{child}"}
            for child, parent in CATEGORY_PARENTS.items()
        ],
        "promo_codes": [
            {
                "promo_id": promo_id,
                "code": f"CODE{i}",
                "discount_pct": choice(["0", "7.25", "10", "10", "50", "120"]),
                "valid_from": choice(["2024-06-01", "2024-06-01", "2026-01-10"]),
                "valid_until": choice(
                    ["2024-12-31", "2026-01-11", "2026-12-31", "2026-12-31"]
                ),
                "max_uses": choice([None, 2, 4, 6]),
                "times_used": choice([0, 0, 3]),
            }
            for i, promo_id in enumerate(promo_ids)
        ],
        "customers": [
            {
                "customer_id": customer_id,
                "first_name": choice(NAMES),
                "last_name": choice(NAMES[:6]),
                "email": choice(EMAILS).format(rng.randrange(20)),
                "phone": choice([None, choice(PHONES).format(rng.randrange(9))]),
                "registered_at": sample_past_timestamp(),
                "is_deleted": rng.random() < 0.3,
            }
            for customer_id in customer_ids
        ],
        "addresses": [
            {
                "address_id": address_id,
                "customer_id": sample_key(customer_ids),
                "city": choice(["Åby", " åby ", "ÅBY", "Псков"]),
                "postal_code": "0" * choice([5, 5, 5, 5, 10, 11]),
                "is_default": rng.random() < 0.4,
            }
            for address_id in address_ids
        ],
        "products": [
            {
                "product_id": product_id,
                "name": choice(NAMES),
                "sku": f"SKU{rng.randrange(60)}",
                "price": "10.05" if product_id == product_ids[1] else choice(PRICES),
                "stock_qty": (
                    60
                    if product_id == product_ids[1]
                    else choice([-3, 0, 2, 5, 9, 2**31 - 1])
                ),
                "category_id": sample_key(list(CATEGORY_PARENTS)),
                "brand_id": sample_key([1, 2, 2, 1, 3], None),
                "created_at": sample_past_timestamp(),
                "is_active": product_id == product_ids[1]
                or (product_id != product_ids[-1] and rng.random() < 0.9),
            }
            for product_id in product_ids
        ],
        "shop_orders": [make_order(order_id) for order_id in order_ids],
        "order_items": [
            {
                "item_id": item_id,
                "order_id": sample_key(order_ids),
                "product_id": sample_key(product_ids[:26]),
                "quantity": (
                    choice([-1, 0, 1, 1, 1, 2, 3, 2**31 - 1])
                    if rng.random() < 0.2
                    else 1
                ),
                "unit_price": (
                    choice(["-4.99", *PRICES]) if rng.random() < 0.3 else "0.00"
                ),
            }
            for item_id in make_ids(600)
        ],
        "reviews": shuffle_with_duplicates(
            [
                {
                    "review_id": review_id,
                    "product_id": sample_key(product_ids, None),
                    "customer_id": sample_key(customer_ids, None),
                    "rating": choice([None, 0, 6, 1, 2, 3, 4, 4, 5, 5]),
                    "comment": choice(
                        [None, "", "  ", "?!", "BAD", "bad", "хорошо 👍", "很好"]
                    ),
                    "created_at": sample_past_timestamp(),
                }
                for review_id in make_ids(200)
            ]
        ),
        "wishlists": shuffle_with_duplicates(
            [
                {
                    "customer_id": sample_key(customer_ids),
                    "product_id": sample_key(product_ids),
                    "added_at": choice(
                        [None, sample_past_timestamp(), sample_past_timestamp()]
                    ),
                }
                for _ in range(200)
            ]
        ),
        "order_requests": shuffle_with_duplicates(
            [make_request(request_id) for request_id in make_ids(250)]
        ),
        "product_updates": shuffle_with_duplicates(
            [make_update(update_id) for update_id in make_ids(400)]
        ),
        "order_cancellations": shuffle_with_duplicates(
            [
                {
                    "cancellation_id": cancellation_id,
                    "order_id": sample_key(order_ids, None),
                }
                for cancellation_id in make_ids(120)
            ]
        ),
        "staged_products": [
            {"row_id": row_id}
            | {column: choice(PARSING_EDGE_CASES) for column in PRODUCTS.columns}
            for row_id in make_ids(150)
        ],
    }
