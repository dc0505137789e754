"""Days that close on a stream, over several files and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from factloom.streaming import closed_days as closing

from compare import assert_same

NO_DISORDER = dt.timedelta(0)


def received(user, day, hour, received_day, received_hour=12):
    """One made-up hit and when it was received."""
    return None if user is None else Decimal(user), dt.datetime(2023, 1, day, hour), dt.datetime(2023, 1, received_day, received_hour)


FILES = [
    [received(1, 1, 5, 1), received(1, 1, 5, 1), received(2, 1, 9, 1), received(None, 1, 9, 1)],
    [received(1, 1, 8, 2, 23), received(1, 1, 5, 1), received(2, 2, 3, 2)],  # in time until the end of the second day; a copy
    [received(1, 3, 1, 3), received(2, 1, 7, 3, 0)],  # the second one is late
    [received(1, 4, 1, 4), received(2, 1, 7, 3, 0), received(3, 2, 2, 4), received(2, 5, 1, 5)],
]


def counts(df):
    return {(int(r.user_id), r.event_date.day): r.num_site_hits for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same(closing.streaming_closed_user_days(spark, folder), folder, closing.STREAMING_CLOSED_USER_DAYS_SQL)
