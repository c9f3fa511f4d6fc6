"""Tests that compare sketch-based estimates with exact counts."""

import math
from datetime import date

import pytest

from tests.support import save, write_export
from waymark.plans import estimates
from waymark.storage.tables import Table


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(params=["odd_export", "medium_export"])
def source(request):
    return request.getfixturevalue(request.param)


def test_stored_sketches_estimate_distinct_counts_for_date_range(
    spark, tmp_path, output
):
    events = [save(n, n % 7, n * 10, post_id=n % 9001) for n in range(200_000)]
    for name, batch in (("early", events[:70_000]), ("overlapping", events[60_000:])):
        source = write_export(tmp_path / name, save_events=batch)
        estimates.approx_changed_items(spark, source, output)

    start_date = date(2024, 6, 3)
    end_date = date(2024, 6, 14)
    daily_changes_df = Table(spark, f"{output}/daily_changes").read()
    changed_items = {
        (row["site_id"], row["post_id"])
        for row in events
        if start_date <= row["ts"].date() <= end_date
    }
    assert tuple(
        estimates.estimate_changes_between(
            daily_changes_df, start_date, end_date
        ).first()
    ) == (7, approx_count(len(changed_items)))
