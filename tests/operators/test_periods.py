import random
from datetime import datetime, timedelta

import pytest

from tests.support.compare import make_df, rows
from wardlens.operators.periods import (
    count_overlapping_periods,
    merge_periods,
    resolve_periods_by_rank,
)

START_TIME = datetime(2013, 10, 20)
BOUNDARY_TIMESTAMPS = [
    START_TIME + timedelta(day, microseconds=offset)
    for day in range(40)
    for offset in (-1, 0, 1)
]


@pytest.fixture(scope="module")
def periods():
    rng = random.Random(5)
    starts = [START_TIME + timedelta(days=rng.randrange(30)) for _ in range(40)]
    return [
        (
            rng.randrange(3),
            start,
            start + timedelta(days=rng.randrange(5)),
            rng.randrange(9),
        )
        for start in starts
    ]


@pytest.mark.parametrize(
    "operator, expected",
    [
        (lambda df: merge_periods(df, ["key"]), lambda ranks: ()),
        (
            lambda df: count_overlapping_periods(df, ["key"], "count"),
            lambda ranks: (len(ranks),),
        ),
        (lambda df: resolve_periods_by_rank(df, ["key"], "rank"), max),
    ],
    ids=["merge", "count", "prevailing"],
)
def test_overlapping_periods_resolve_to_one_row_per_key_and_timestamp(
    strained, periods, operator, expected
):
    schema = "key int, valid_from timestamp_ntz, valid_to timestamp_ntz, rank int"
    result = rows(operator(make_df(strained, periods, schema)))

    def get_values_as_of(records, key, timestamp):
        return [
            row[3:]
            for row in records
            if row[0] == key and row[1] <= timestamp <= row[2]
        ]

    for key in range(3):
        for timestamp in BOUNDARY_TIMESTAMPS:
            versions = get_values_as_of(periods, key, timestamp)
            assert get_values_as_of(result, key, timestamp) == (
                [expected(versions)] if versions else []
            )
