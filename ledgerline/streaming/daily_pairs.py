"""Both daily reports joined as they arrive: a row per location and day once both are in.

A report is in time if it was published within some days of the day it is about. That
depends on the report alone, so batch sizes, restarts and which stream runs ahead don't change the result.
Spark holds, for each location, the first reports of the days whose time isn't up on both
streams yet, and forgets the rest. A plain join of the streams would pair every revision with every other one, where
the first of each side is wanted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.session import run_folder
from ledgerline.sources.schemas import EPI_DEATHS, EPI_VACCINATIONS
from ledgerline.sources.tables import store_table
from ledgerline.streaming.jobs import MAX_FILES, table_source

#: A report counts if it was published before midnight UTC this many days after its day.
IN_TIME_DAYS = 15
DAY_SECONDS = 86_400
SIDES = {"deaths": ["new_cases", "new_deaths"], "doses": ["new_vaccinations"]}
FIGURES = "new_cases double, new_deaths string, new_vaccinations string"
DAYS = f"location string, day int, {FIGURES}, deaths_at long, doses_at long"


def pair_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, in_time_days: int) -> Iterator[pd.DataFrame]:
    """Take new reports of a location; give each day once both sides have one, or when its time is up.

    The state is JSON text: for each open day when each side's first report was published and its figures,
    and whether the day has been given out.
    """
    days = {day: rest for day, *rest in json.loads(state.get[0])} if state.exists else {}
    for batch in () if state.hasTimedOut else batches:
        for day, side, at, *figures in zip(*(batch[c] for c in ("day", "side", "published", "figures"))):
            first = days.setdefault(int(day), [None, None, False])
            place = 0 if side == "deaths" else 1
            if not first[2] and (first[place] is None or at < first[place][0]):
                first[place] = [int(at), *figures[0]]
    out, now = [], state.getCurrentWatermarkMs()
    for day, (deaths, doses, given) in list(days.items()):
        over = (day + in_time_days) * DAY_SECONDS * 1000 <= now
        complete = deaths is not None and doses is not None
        if not given and (complete or over):
            (deaths_at, cases, died), (doses_at, dosed) = deaths or (None,) * 3, doses or (None,) * 2
            out.append((key[0], day, cases and float(cases), died, dosed, deaths_at, doses_at))
            # Only that the day has been given out is still of use.
            days[day] = [None, None, True]
        if over:
            del days[day]
    if days:
        state.update((json.dumps([(day, *rest) for day, rest in days.items()]),))
        state.setTimeoutTimestamp(max((min(days) + in_time_days) * DAY_SECONDS * 1000, now + 1))
    elif state.exists:
        state.remove()
    if out:
        columns = dict(zip(("location", "day", "new_cases", "new_deaths", "new_vaccinations", "deaths_at", "doses_at"), zip(*out)))
        yield pd.DataFrame(columns | {c: pd.array(columns[c], "Int64") for c in ("deaths_at", "doses_at")})


def daily_pairs_job(
    spark: SparkSession, deaths_source: str, vaccinations_source: str, out_folder: str | None = None, in_time_days: int = IN_TIME_DAYS
) -> DataFrame:
    """Stream what has arrived into the table ``pairs`` of the output folder, and return it.

    Days that only one side reported in time go to the table ``single`` once they can't be completed any
    more. Either stream must come in order of publication. A run over the same folder goes on where the last one stopped.
    """
    folder = out_folder or run_folder(spark, "epi_daily_pairs")

    def reports(source: str, schema: T.StructType, side: str) -> DataFrame:
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES).parquet(source)
        day = F.unix_date(F.to_date("date"))
        late_from = (day.cast("long") + in_time_days) * DAY_SECONDS * 1_000_000
        in_time = stream.filter(F.unix_micros("last_updated") < late_from).withWatermark("last_updated", "0 seconds")
        # Text keeps a missing number apart from NaN.
        figures = F.array(*(F.col(c).cast("string") for c in SIDES[side]))
        return in_time.select(
            "location", "last_updated", day.alias("day"), F.lit(side).alias("side"), F.unix_micros("last_updated").alias("published"), figures.alias("figures")
        )

    def pair(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return pair_days(key, batches, state, in_time_days)

    both = reports(deaths_source, EPI_DEATHS, "deaths").unionByName(reports(vaccinations_source, EPI_VACCINATIONS, "doses"))
    days = both.groupBy("location").applyInPandasWithState(pair, DAYS, "days string", "append", GroupStateTimeout.EventTimeTimeout)

    def add(found: DataFrame, batch: int) -> None:
        # A batch that is repeated after a stop takes the place of its first try.
        found.persist()
        date = F.date_from_unix_date("day").cast("timestamp_ntz").alias("date")
        figures = ["location", date, "new_cases", "new_deaths", "new_vaccinations"]
        complete = F.col("deaths_at").isNotNull() & F.col("doses_at").isNotNull()
        when = F.timestamp_micros(F.greatest("deaths_at", "doses_at")).alias("complete_at")
        store_table(found.filter(complete).select(*figures, when), f"{folder}/pairs", f"batch={batch}")
        store_table(found.filter(~complete).select(*figures), f"{folder}/single", f"batch={batch}")
        found.unpersist()

    query = days.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", f"{folder}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{folder}/pairs").drop("batch")


def run_daily_pairs(spark: SparkSession, root: str) -> DataFrame:
    return daily_pairs_job(spark, table_source(root, "epi_deaths"), table_source(root, "epi_vaccinations"))


def _first_sql(table: str) -> str:
    return f"""(SELECT *, last_updated AS published_at FROM {table}
    WHERE last_updated AT TIME ZONE 'UTC' < date_trunc('day', date) + INTERVAL {IN_TIME_DAYS} DAY
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY last_updated) = 1)"""


# Reference SQL (DuckDB)
DAILY_PAIRS_SQL = f"""
SELECT location, date, d.new_cases, d.new_deaths, v.new_vaccinations, greatest(d.published_at, v.published_at) AS complete_at
FROM {_first_sql('epi_deaths')} d JOIN {_first_sql('epi_vaccinations')} v USING (location, date)
"""
