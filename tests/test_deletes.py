import pytest

from tests.support import to_multiset, read_shop, collect_records, rows
from tillworks import Store
from tillworks.operators import audits
from tillworks.operators.deletes import DeleteRestricted
from tillworks.plans import deletes
from tillworks.sources.schema import TABLES

NULLIFIED_COLUMNS = {
    deletes.delete_cancelled_orders: {},
    deletes.delete_inactive_products: {},
    deletes.delete_closed_customers: {"shop_orders": "address_id"},
    deletes.delete_lookup_rows: {
        "shop_orders": "promo_id",
        "products": "brand_id",
        "categories": "parent_id",
    },
}


@pytest.mark.parametrize("job", NULLIFIED_COLUMNS)
def test_table_changes_match_reported_actions(spark, untidy_dir, output_dir, job):
    actions = {
        (row["table_name"], str(row.get("row_key", row.get("row_id")))): row.get(
            "action", "deleted"
        )
        for row in collect_records(job(spark, untidy_dir, output_dir))
    }
    shop = read_shop(untidy_dir)
    before = Store(spark, untidy_dir)
    after = Store(spark, output_dir)
    for name, table in after.shop_tables().items():
        expected = []
        for row in shop[name]:
            action = actions.get(
                (name, ":".join(str(row[column]) for column in TABLES[name].key))
            )
            if action != "deleted":
                expected.append(
                    row | {NULLIFIED_COLUMNS[job][name]: None} if action else row
                )
        assert table.dtypes == before[name].dtypes
        assert to_multiset(collect_records(table)) == to_multiset(expected), name

    assert set(rows(audits.foreign_keys(after.shop_tables()))) <= set(
        rows(audits.foreign_keys(before.shop_tables()))
    )
    assert job(spark, untidy_dir, output_dir).isEmpty()


def test_deletes_cascade_to_job_output_tables(spark, shop):
    input_dir = shop(
        products=[{}, {}],
        product_images=[{}, {"product_id": 2}],
        price_history=[{"product_id": 2}],
        shop_orders=[{}, {}],
        order_items=[{}],
        payments=[{}, {"order_id": 2}],
        wishlists=[{}, {"customer_id": 5}],
    )
    store = Store(spark, input_dir).branch()
    deletes.delete(
        store,
        shop_orders=store["shop_orders"].filter("order_id = 1"),
        products=store["products"].filter("product_id = 2"),
        wishlists=store["wishlists"].filter("customer_id = 5"),
    )
    remaining_ids = {
        name: rows(table, TABLES[name].id)
        for name, table in store.shop_tables().items()
    }
    assert {name: ids for name, ids in remaining_ids.items() if ids} == {
        "products": [(1,)],
        "product_images": [(1,)],
        "shop_orders": [(2,)],
        "payments": [(2,)],
        "wishlists": [(1,)],
    }


@pytest.mark.parametrize("name", ["customers", "products", "categories"])
def test_restrict_violation_aborts_entire_delete(spark, untidy_dir, output_dir, name):
    store = Store(spark, untidy_dir).branch(output_dir)
    with pytest.raises(DeleteRestricted, match=name):
        deletes.delete(store, **{name: store[name]})
    assert Store(spark, output_dir).version == 0
