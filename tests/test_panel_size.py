"""How the work on the stored panel is dealt out as it grows."""

import datetime as dt

import pytest

from weekcast import spec
from weekcast.sources import panel as panels

WEEKS = 24


@pytest.fixture
def folder(spark, scratch):
    start = dt.date(2024, 1, 1)
    rows = [
        (f"{customer}_{w}", start + dt.timedelta(days=7 * w), customer, 1, 1, 1, "A", "kg", 2.0, "shop", "active", None, 1.0, 1.0, 2.0, 1, 1, 1.0, 1, 2.0)
        for customer in range(10) for w in range(WEEKS)
    ]
    spark.createDataFrame(rows + rows[:30], spec.PANEL_SCHEMA).write.parquet(f"{scratch}/weekly_panel.parquet")
    return scratch


def test_tasks_grow_with_the_panel(spark, folder, monkeypatch):
    assert panels.read_canonical_panel(spark, folder).rdd.getNumPartitions() == 1
    monkeypatch.setattr(panels, "TASK_ROWS", 30)
    rows = panels.read_canonical_panel(spark, folder)
    assert rows.rdd.getNumPartitions() == 9
    assert rows.count() == 10 * WEEKS
