from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import at
from tillworks import cli
from tillworks.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    mart_args = parse(
        ["build_sales_mart", "in", "--months", "2025-01-01", "2025-02-01"]
    )
    assert mart_args.months == [date(2025, 1, 1), date(2025, 2, 1)]
    assert parse(
        ["load_store", "in", "--load-time", "2025-01-01T10:00"]
    ).load_time == at("2025-01-01 10:00")
    assert (
        parse(["sample_store", "in", "--share", "0.5", "--output-dir", "out"]).share
        == 0.5
    )
    assert (
        parse(
            ["load_increments", "in", "--batch-dir", "today", "--batch-no", "7"]
        ).batch_no
        == 7
    )
    with pytest.raises(SystemExit):
        parse(["stream_daily_revenue", "in"])


def test_result_is_printed_or_saved(spark, shop, output_dir, capsys):
    input_dir = shop(
        products=[{"name": "Lamp"}],
        shop_orders=[
            {"created_at": "2025-03-31 23:59:59"},
            {"created_at": "2025-04-01"},
        ],
        order_items=[{"quantity": 2}, {"order_id": 2}],
    )
    command = [
        "top_products_by_revenue",
        input_dir,
        "--first-day",
        "2025-03-01",
        "--last-day",
        "2025-03-31",
    ]
    cli.main(command)
    assert "Lamp" in capsys.readouterr().out
    cli.main([*command, "--save", output_dir])
    saved = pq.read_table(output_dir).to_pylist()
    assert saved == [
        {"product_id": 1, "product_name": "Lamp", "total_qty": 2, "revenue": 2}
    ]
