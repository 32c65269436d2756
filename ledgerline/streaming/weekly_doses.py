"""Weekly vaccination doses from a stream, with state for open weeks only.

Reports arrive in order of publication. A week closes once the newest report was
published ``delay_days`` after its end; Spark then forgets what it held of the
week, so the state covers some weeks for each location however long the stream
runs. Reports for a closed week change nothing and go to a table of their own,
where they can be looked through.

Late is a matter of the report alone, as its own publication time says how far the
stream had come. So batch sizes and restarts don't change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions.counts import count_value
from ledgerline.session import run_folder
from ledgerline.sources.schemas import EPI_VACCINATIONS
from ledgerline.streaming.jobs import MAX_FILES, table_source

# Days after its end in which a week still takes reports.
DELAY_DAYS = 14
DAY_SECONDS = 86_400
WEEK = ["location", "week_start"]
TOTALS = "location string, week_start date, new_vaccinations long, days_reported long"
# The newest report of each location and weekday (0 is Monday).
REPORT = pa.schema([("location", pa.string()), ("weekday", pa.int32()), ("published", pa.int64()), ("doses", pa.int64())])
NEWEST = "location array<string>, weekday array<int>, published array<long>, doses array<long>"
# Locations share the state of a week in so many groups, as each call for a group costs far more than a report.
GROUPS = 8


def week_start() -> Column:
    return F.to_date(F.date_trunc("week", "date"))


def is_late(delay_days: int = DELAY_DAYS) -> Column:
    """Whether a report was published after its week had closed; weeks end at midnight UTC."""
    end = (F.unix_date(week_start()) + 7).cast("long") * DAY_SECONDS
    return end * 1_000_000 <= F.unix_micros("last_updated") - delay_days * DAY_SECONDS * 1_000_000


def week_totals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new reports of a week from a group of locations and give the totals of these locations, or forget a week that has closed."""
    if state.hasTimedOut:
        state.remove()
        return
    held = [pa.table(dict(zip(REPORT.names, state.get)), REPORT)] if state.exists else []
    # Counts come as text, since a column with gaps would turn whole numbers into floats.
    new = [pa.table({c: pa.array(batch[c], pa.string() if c == "doses" else REPORT.field(c).type, from_pandas=True) for c in REPORT.names}).cast(REPORT) for batch in batches]
    reports = pa.concat_tables([*held, *new]).combine_chunks()
    place = reports["location"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    day, published = place * 7 + reports["weekday"].to_numpy(), reports["published"].to_numpy()
    # Of reports published at the same time the first to arrive stays.
    order = np.lexsort((-published, day))
    newest = reports.take(order[np.unique(day[order], return_index=True)[1]])
    state.update(tuple(newest[c].to_pylist() for c in REPORT.names))
    start = key[0]
    end = (pd.Timestamp(start) + pd.Timedelta(days=7)).value // 1_000_000
    state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs() + 1))
    changed = pa.concat_tables(new)["location"].unique()
    totals = newest.filter(pc.is_in(newest["location"], changed)).group_by("location").aggregate([("doses", "sum"), ("weekday", "count")])
    yield pd.DataFrame(
        {
            "location": totals["location"].to_pandas(),
            "week_start": start,
            "new_vaccinations": pd.array(totals["doses_sum"].to_pylist(), "Int64"),
            "days_reported": totals["weekday_count"].to_pandas(),
        }
    )


def weekly_doses_job(spark: SparkSession, source: str, out_folder: str | None = None, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Stream what has arrived into doses per location and Monday-to-Sunday week, and return all weeks.

    Of several reports of a day the newest counts. Late ones lie unchanged in the
    Parquet table ``late`` of the output folder. A run over the same folder goes on
    where the last one stopped.
    """
    folder = out_folder or run_folder(spark, "epi_weekly_doses")
    reports = spark.readStream.schema(EPI_VACCINATIONS).option("maxFilesPerTrigger", MAX_FILES).parquet(source)
    late = reports.filter(is_late(delay_days)).writeStream.format("parquet").option("path", f"{folder}/late")
    late.option("checkpointLocation", f"{folder}/_late_checkpoint").trigger(availableNow=True).start().awaitTermination()

    in_time = (
        reports.filter(~is_late(delay_days))
        .withWatermark("last_updated", f"{delay_days} days")
        .select(
            week_start().alias("week_start"),
            F.pmod(F.xxhash64("location"), F.lit(GROUPS)).alias("locations"),
            "location",
            F.weekday("date").alias("weekday"),
            "last_updated",
            F.unix_micros("last_updated").alias("published"),
            count_value("new_vaccinations").cast("string").alias("doses"),
        )
    )
    weeks = in_time.groupBy("week_start", "locations").applyInPandasWithState(week_totals, TOTALS, NEWEST, "update", GroupStateTimeout.EventTimeTimeout)

    def add(totals: DataFrame, batch: int) -> None:
        # A batch that is repeated after a stop adds the same rows under the same number.
        totals.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{folder}/weeks")

    query = weeks.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", f"{folder}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    newest = F.max_by(F.struct("new_vaccinations", "days_reported"), "batch").alias("newest")
    found = spark.read.schema(f"{TOTALS}, batch int").parquet(f"{folder}/weeks")
    return found.groupBy(*WEEK).agg(newest).select(*WEEK, "newest.*")


def run_weekly_doses(spark: SparkSession, root: str) -> DataFrame:
    return weekly_doses_job(spark, table_source(root, "epi_vaccinations"))


# Reference SQL (DuckDB)
WEEKLY_DOSES_SQL = """
WITH in_time AS (
  SELECT *, date_trunc('week', date) AS week FROM epi_vaccinations
  WHERE date_trunc('week', date) + INTERVAL 7 DAY > (last_updated AT TIME ZONE 'UTC') - INTERVAL 14 DAY),
latest AS (
  SELECT *, trim(new_vaccinations) AS doses FROM in_time
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY last_updated DESC) = 1)
SELECT location, CAST(week AS DATE) AS week_start,
       CAST(SUM(CASE WHEN doses = '' THEN 0 WHEN regexp_full_match(doses, '[+-]?[0-9]+') THEN TRY_CAST(doses AS BIGINT) END) AS BIGINT) AS new_vaccinations,
       COUNT(*) AS days_reported
FROM latest GROUP BY location, week
"""
