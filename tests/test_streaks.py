"""Check streaks against brute-force run lengths for all purchased/skipped/empty order patterns."""

import itertools

import pytest

from cartcast.operators.streaks import lifetime_purchase_runs, order_streaks
from cartcast.plans import history
from cartcast.sources.schemas import ORDER_LINES, ORDERS
from cartcast.sources.tables import create_local_df
from tests import brute_force
from tests.compare import rows

WATCHED, OTHER, EMPTY = 1, 2, None

# One user per pattern of seven orders, newest first.
PATTERNS = list(itertools.product([WATCHED, OTHER, EMPTY], repeat=7))


@pytest.fixture(scope="module")
def every_pattern(spark):
    orders, order_lines = [], []
    for user_id, pattern in enumerate(PATTERNS):
        for orders_ago, product_id in enumerate(pattern):
            orders.append(
                (len(orders), user_id, "prior", 20 - 2 * orders_ago, 0, 0, None)
            )
            if product_id is not EMPTY:
                order_lines += [(len(orders) - 1, product_id, 1, 0)] * 2
    return create_local_df(spark, orders, ORDERS), create_local_df(
        spark, order_lines, ORDER_LINES
    )


def purchases(pattern):
    return [product_id == WATCHED for product_id in pattern if product_id is not EMPTY]


@pytest.mark.parametrize("window", [1, 6, 62])
def test_order_streaks_match_brute_force(every_pattern, window):
    streaks_df = order_streaks(*every_pattern, window).filter(f"product_id = {WATCHED}")
    expected = [
        brute_force.signed_streak_length(purchases(pattern[:window]))
        for pattern in PATTERNS
    ]
    assert rows(streaks_df, "user_id", "order_streak") == [
        (user_id, streak) for user_id, streak in enumerate(expected) if streak
    ]


def test_lifetime_purchase_runs_match_brute_force(every_pattern):
    expected = []
    for user_id, purchase_flags in enumerate(map(purchases, PATTERNS)):
        if run_lengths := [
            len(list(run))
            for purchased, run in itertools.groupby(purchase_flags)
            if purchased
        ]:
            streak = brute_force.signed_streak_length(purchase_flags)
            expected.append(
                (
                    user_id,
                    WATCHED,
                    sum(run_lengths),
                    len(run_lengths),
                    max(run_lengths),
                    streak,
                )
            )
    assert (
        rows(lifetime_purchase_runs(*every_pattern).filter(f"product_id = {WATCHED}"))
        == expected
    )


@pytest.mark.parametrize("window", [0, 63])
def test_rejects_window_outside_bitmask_range(every_pattern, window):
    with pytest.raises(ValueError, match="window"):
        order_streaks(*every_pattern, window)


def test_presence_grid_excludes_empty_orders(spark, worked_folder):
    assert rows(history.presence_grid(spark, worked_folder)) == [
        (1, 1, 1, 1, 1, 1, 1, None),
        (1, 2, 1, 1, -1, 1, -1, None),
        (1, 3, -1, -1, -1, -1, 1, None),
        (2, 2, 1, 1, None, None, None, None),
        (2, 3, -1, 1, None, None, None, None),
    ]
