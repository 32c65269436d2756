"""Learning from the tables: a sale-price model and a short-term case forecast."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.revisions import REPORT_KEY, latest_per_key
from ledgerline.sources.tables import scan

# ---------------------------------------------------------------- sale price model

# Sales below this price are transfers between relatives and the like, not market sales.
MIN_MARKET_PRICE = 1000.0
# Every tenth record id is held out for testing; the rest train the model.
HOLDOUT_EVERY = 10
CATEGORIES = ["LandUse", "TaxDistrict", "PropertyCity"]
AMOUNTS = ["Acreage", "LandValue", "BuildingValue"]
COUNTS = ["YearBuilt", "Bedrooms", "FullBath", "HalfBath", "SaleDay"]


def split_labelled(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) among sales with a market price."""
    labelled = sales.filter(F.col("SalePrice") >= MIN_MARKET_PRICE)
    test = F.pmod(F.col("UniqueID"), F.lit(HOLDOUT_EVERY)) == 0
    return labelled.filter(~test), labelled.filter(test)


def price_features(sales: DataFrame) -> DataFrame:
    """Numbers to learn from: amounts as logarithms, and for each number whether it is missing."""
    day = sales.withColumn("SaleDay", F.datediff("SaleDate", F.lit("2013-01-01").cast("date")).cast("double"))
    numbers = {c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in AMOUNTS} | {c: F.col(c) for c in COUNTS}
    missing = {f"no_{c}": F.col(c).isNull().cast("double") for c in numbers}
    texts = {c: F.coalesce(c, F.lit("none")) for c in CATEGORIES}
    return day.select("UniqueID", "SalePrice", *(x.alias(c) for c, x in (missing | numbers | texts).items()))


def fit_price_model(train: DataFrame) -> PipelineModel:
    """Fit the price's logarithm with a loss that far-off prices, such as bulk sales, hardly move."""
    numbers = [*AMOUNTS, *COUNTS]
    codes = [f"{c}_code" for c in CATEGORIES]
    steps = [
        Imputer(inputCols=numbers, outputCols=[f"{c}_known" for c in numbers], strategy="median"),
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_flags" for c in CATEGORIES]),
        VectorAssembler(
            inputCols=[*(f"{c}_known" for c in numbers), *(f"no_{c}" for c in numbers), *(f"{c}_flags" for c in CATEGORIES)], outputCol="features"
        ),
        LinearRegression(labelCol="log_price", loss="huber", regParam=1e-4, maxIter=200, predictionCol="log_guess"),
    ]
    return Pipeline(stages=steps).fit(price_features(train).withColumn("log_price", F.log("SalePrice")))


def sale_price_model(sales: DataFrame) -> DataFrame:
    """Train on the training sales and predict a price for every test sale (never NULL)."""
    train, test = split_labelled(sales)
    guesses = fit_price_model(train).transform(price_features(test))
    return guesses.select("UniqueID", F.exp("log_guess").alias("predicted_price"))


def run_sale_price_model(spark: SparkSession, root: str) -> DataFrame:
    return sale_price_model(scan(spark, root, "assessed_sales"))


# ---------------------------------------------------------------- case forecast

HORIZON_DAYS = 14
# Days after which a report's weight halves: for the level now, the level before and the pattern of the week.
SHORT, LONG, WEEKLY = 5, 10, 21
# What remains of the growth from one day to the next.
DAMPING = 0.9


def case_forecast(deaths: DataFrame, horizon: int = HORIZON_DAYS, cutoff: str | None = None) -> DataFrame:
    """Forecast daily new cases for the ``horizon`` days after each country's last report.

    Uses the latest revision of each day of the whole history, with weights that
    fall with age. Weekdays have levels of their own, so locations that report once a
    week are forecast that way. Growth is the change from a longer to a shorter memory,
    and fades with the horizon. With ``cutoff`` (a date), only reports dated on or
    before it are used, which lets the forecast be checked against the days that followed.
    """
    countries = deaths.filter(F.col("continent").isNotNull())
    if cutoff is not None:
        countries = countries.filter(F.col("date") <= F.lit(cutoff).cast("timestamp_ntz"))
    daily = latest_per_key(countries, REPORT_KEY, "last_updated").select(
        "location", F.to_date("date").alias("day"), "new_cases"
    )
    last = daily.groupBy("location").agg(F.max("day").alias("last_day"))
    age = F.datediff(F.col("last_day"), F.col("day"))
    def weight(half_life: int) -> Column:
        return F.when(F.col("new_cases").isNotNull(), F.pow(F.lit(0.5), age / half_life))

    def weighted(half_life: int) -> list[Column]:
        w = weight(half_life)
        return [F.sum(w * F.col("new_cases")).alias(f"cases{half_life}"), F.sum(w).alias(f"weight{half_life}")]

    weekdays = (
        daily.join(last, "location")
        .groupBy("location", "last_day", F.dayofweek("day").alias("weekday"))
        .agg(*weighted(SHORT), *weighted(LONG), *weighted(WEEKLY))
        .withColumn("usual", F.col(f"cases{WEEKLY}") / F.col(f"weight{WEEKLY}"))
    )
    # How recent days compare with what is usual on their weekdays.
    levels = weekdays.groupBy("location", "last_day").agg(
        *(F.try_divide(F.sum(f"cases{h}"), F.sum(F.col(f"weight{h}") * F.col("usual"))).alias(name) for h, name in ((SHORT, "now"), (LONG, "before"))),
        F.map_from_entries(F.collect_list(F.struct("weekday", "usual"))).alias("usual"),
    )
    steps = levels.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.withColumn("forecast_date", F.date_add("last_day", F.col("horizon")))
    growth = F.when((F.col("now") > 0) & (F.col("before") > 0), F.log(F.col("now") / F.col("before")) * math.log(2) / (LONG - SHORT))
    days = SHORT / math.log(2) + DAMPING * (1 - F.pow(F.lit(DAMPING), F.col("horizon"))) / (1 - DAMPING)
    value = F.col("now") * F.exp(F.coalesce(growth, F.lit(0.0)) * days) * F.element_at("usual", F.dayofweek("forecast_date"))
    return steps.select("location", "forecast_date", "horizon", F.greatest(F.lit(0.0), F.coalesce(value, F.lit(0.0))).alias("predicted_new_cases"))


def run_case_forecast(spark: SparkSession, root: str) -> DataFrame:
    return case_forecast(scan(spark, root, "epi_deaths"))
