import random
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import at, rows
from tillworks.functions.dates import in_date_range, utc_date, utc_month
from tillworks.functions.draws import DeterministicSampler
from tillworks.functions.money import apply_discount, percent, ratio


def amounts(spark, pairs):
    return spark.createDataFrame(
        [(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(38,2), b decimal(38,2)"
    )


@pytest.mark.parametrize("places", [1, 2])
def test_ratio_rounds_exact_quotient_once(spark, places):
    rng = random.Random(places)
    decimal_context = Context(prec=80)
    pairs = [
        ("1", "8"),
        ("-1", "8"),
        ("1", "-4"),
        ("0.05", "1"),
        ("0", "-3"),
        ("99999999999999999999.99", "0.07"),
    ]
    for power in range(1, 20):
        pairs.append(
            (
                Decimal(rng.randint(-(10**18), 10**18)) / 100,
                Decimal(rng.randint(1, 10**power)) / 100,
            )
        )
    quotients = (decimal_context.divide(Decimal(a), Decimal(b)) for a, b in pairs)
    expected = [
        (quotient.quantize(Decimal(10) ** -places, ROUND_HALF_UP),)
        for quotient in quotients
    ]
    assert rows(amounts(spark, pairs), ratio(col("a"), col("b"), places)) == expected


def test_percent_avoids_double_rounding(spark):
    df = amounts(spark, [("1234499.99", "10000000"), ("5", "0")])
    assert rows(df, percent(col("a"), col("b"), 2)) == [(Decimal("12.34"),), (None,)]


def test_discount_rounds_half_away_from_zero(spark):
    totals = amounts(spark, [("10.05", "10"), ("-10.05", "10"), ("10", "120")])
    result = rows(totals, apply_discount(col("a"), col("b").cast("decimal(5,2)")))
    assert result == [(Decimal("9.05"),), (Decimal("-9.05"),), (Decimal("-2.00"),)]


def test_date_functions_use_utc(spark):
    timestamps = ["2025-09-30 23:59:59.999999", "2025-10-01", "1969-12-31 23:59:59.5"]
    df = spark.createDataFrame([(at(text),) for text in timestamps], "t timestamp")
    assert rows(
        df,
        utc_date("t"),
        utc_month("t"),
        in_date_range("t", date(2025, 9, 30), date(2025, 9, 30)),
    ) == [
        (date(2025, 9, 30), date(2025, 9, 1), True),
        (date(2025, 10, 1), date(2025, 10, 1), False),
        (date(1969, 12, 31), date(1969, 12, 1), False),
    ]


def test_samples_are_uniform_independent_and_unaffected_by_partitioning(spark):
    def generate_samples(seed, num_partitions):
        sampler = DeterministicSampler(seed, "id")
        ids = spark.range(6_000, numPartitions=num_partitions)
        return rows(
            ids,
            sampler.integer("die", 1, 3).alias("die"),
            sampler.chance("coin", 0.5).alias("coin"),
        )

    baseline = generate_samples(1, 1)
    assert baseline == generate_samples(1, 7) != generate_samples(2, 1)
    assert set(baseline) == {(die, coin) for die in (1, 2, 3) for coin in (False, True)}
    assert all(880 < count < 1120 for count in Counter(baseline).values())
