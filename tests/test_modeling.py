"""Both models beat simple baselines on data they haven't seen."""

from __future__ import annotations

import datetime
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import modeling as M
from ledgerline.sources.tables import scan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_model_beats_land_use_median(spark, data_root, folder):
    sales = scan(spark, f"{data_root}/{folder}", "assessed_sales")
    train, test = M.split_labelled(sales)
    guesses = {r.UniqueID: r.predicted_price for r in M.sale_price_model(sales).collect()}
    rows = test.select("UniqueID", "SalePrice", "LandUse").collect()
    medians = {r.LandUse: r.m for r in train.groupBy("LandUse").agg(F.median("SalePrice").alias("m")).collect()}
    overall = train.agg(F.median("SalePrice")).first()[0]

    def error(guess):
        return statistics.median(abs(guess(r) - r.SalePrice) / r.SalePrice for r in rows)

    assert len(guesses) == len(rows)
    assert error(lambda r: guesses[r.UniqueID]) <= 0.7 * error(lambda r: medians.get(r.LandUse, overall))
