import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

from shelfwright.operators.shares import share_out
from tests.support.comparison import collect_as_map

INPUT_SCHEMA = "owner int, line int, weight decimal(20,4), money decimal(20,4)"


def compute_shares(spark, rows: list[tuple]) -> dict:
    allocated_df = share_out(
        spark.createDataFrame(rows, INPUT_SCHEMA), "owner", "line", "weight", ["money"]
    )
    return collect_as_map(allocated_df, "line", "money")


def compute_expected_shares(amount: Decimal, weights: list[Decimal]) -> list[Decimal]:
    cumulative_weights = list(accumulate(map(Fraction, weights), initial=0))
    rounding_offset = Fraction(1 if amount > 0 else -1, 2)
    cumulative_cents = [
        int(Fraction(amount) * 100 * weight / cumulative_weights[-1] + rounding_offset)
        for weight in cumulative_weights
    ]
    return [
        Decimal(current - previous) / 100
        for previous, current in pairwise(cumulative_cents)
    ]


def test_allocation_is_exact_up_to_max_precision_and_across_partitions(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for owner, group_size in enumerate([600, *range(1, 40)]):
        precision = 20 - owner % 18
        amount = Decimal(rng.randrange(1 - 10**precision, 10**precision)).scaleb(-4)
        weights = [
            Decimal(rng.randrange(1, 10**precision)).scaleb(-4)
            for _ in range(group_size)
        ]
        rows += [
            (owner, line, weight, amount)
            for line, weight in enumerate(weights, len(rows))
        ]
        expected += compute_expected_shares(amount, weights)
    assert compute_shares(spark, rows) == dict(enumerate(expected))


def test_running_total_just_under_half_a_cent_is_not_rounded_up(spark):
    cent = Decimal("0.01")
    large_weight = Decimal("9999999999999999.9998")
    rows = [(1, 1, large_weight, cent), (1, 2, large_weight + Decimal("0.0001"), cent)]
    rows += [(2, 3, large_weight, -cent), (2, 4, large_weight, -cent)]
    assert compute_shares(spark, rows) == {1: 0, 2: cent, 3: -cent, 4: 0}
