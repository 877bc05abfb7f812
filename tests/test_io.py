"""File formats: CSV panels, prediction files, the run log and the feature cache."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from weekcast import spec
from weekcast.sources.csv_scan import parse_panel_text, read_panel_csv


def test_panel_csv_files_read_like_text_cells(spark, sf0001, scratch):
    text = spark.read.parquet(f"{sf0001}/panel_csv_rows.parquet")
    path = f"{scratch}/panel.csv"
    text.write.option("header", True).csv(path)
    from_files = read_panel_csv(spark, path)
    from_cells = parse_panel_text(text)
    assert from_files.columns == list(spec.PANEL_COLS)
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_cells.collect()), key=str)


def _features(spark):
    rows = [(f"{c}_{w}", dt.date(2024, 1, 1) + dt.timedelta(days=7 * w), c, 10) for c in (1, 2) for w in range(4)]
    base = spark.createDataFrame(rows, "ID string, week_start date, customer_id bigint, product_unit_variant_id bigint")
    for name in spec.train_feature_cols():
        if name not in base.columns:
            base = base.withColumn(name, F.lit(1.0))
    return base.select(*spec.train_feature_cols())


def test_cells_lose_all_white_space_around_them(spark):
    from weekcast.sources.csv_scan import parse_double, parse_integer, parse_text

    row = spark.createDataFrame([("\t42\n", "3.5\t", " \t ")], "a string, b string, c string")
    assert tuple(row.select(parse_integer("a"), parse_double("b"), parse_text("c")).first()) == (42, 3.5, None)
