"""Election-night results of polling stations against the official ballot sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnestat.functions.numbers import rate
from urnestat.plans.ballots import lines
from urnestat.session import materialize
from urnestat.sources.tables import Tables
from urnestat.streaming.feed import STATION, station_state, with_station

COUNTS = ["inscrits", "votants", "exprimes"]
# Each task takes the lines of about this many stations, since every one of their panels is in
# memory while they are summed.
STATIONS_AT_ONCE = 50_000


def _side(stations: DataFrame, sign: int, panels: Column) -> DataFrame:
    """The stations of one source, 1 or -1, with their panels' votes."""
    none = F.array().cast("array<struct<what:string,value:bigint>>")
    return stations.select(*STATION, *[F.col(c).cast("bigint").alias(c) for c in COUNTS],
                           F.coalesce(panels, none).alias("panels"), F.lit(sign).alias("side"))


def _values(stations: DataFrame) -> DataFrame:
    """One row per count and panel of a station. Values of one side are negative, so that
    the sum over both sides is their difference."""
    counts = F.array(*[F.struct(F.lit(c).alias("what"), F.col(c).alias("value")) for c in COUNTS])
    rows = stations.select(*STATION, "side", F.inline(F.concat(counts, "panels")))
    # A station without a number can't be matched: it stays apart, one per side and commune.
    return (rows.withColumn("apart", F.when(F.col("code_bvote").isNull(), F.col("side")))
            .withColumn("value", F.coalesce("value", F.lit(0)) * F.col("side")))


def reconcile_stations(messages: DataFrame, sheets: DataFrame, year: int = 2022) -> DataFrame:
    """Every polling station of either source with a status: ``equal``, ``different``,
    ``only_feed`` or ``only_official``, and the feed's values minus the official ones.

    Both sources are stacked, dealt out by station and summed, which takes no join. Lines are dealt
    out before their panels become rows, so that a task's share doesn't grow with the input."""
    sheets = sheets.where(F.col("annee") == year)
    parts = -(-(messages.count() + sheets.count()) // STATIONS_AT_ONCE) or 1
    # Repeated lines agree in all of these columns.
    sheets = sheets.repartition(parts, "code_departement", "code_commune", "code_bvote", *COUNTS)
    entry = lambda panel, votes: F.struct(panel.cast("string").alias("what"), votes.cast("bigint").alias("value"))
    feed = _side(station_state(messages), 1, F.transform("voix", lambda v, i: entry(i + 1, v)))
    official = _side(lines(sheets), -1, F.transform(
        F.filter("candidats", lambda c: c["numero_panneau"].isNotNull()), lambda c: entry(c["numero_panneau"], c["voix"])))
    differences = (_values(feed.unionByName(official).repartition(parts, *STATION)).groupBy(*STATION, "apart", "what")
                   .agg(F.sum("value").alias("d"), F.max("side").alias("last"), F.min("side").alias("first")))
    of = lambda count: F.sum(F.when(F.col("what") == count, F.col("d")))
    stations = differences.groupBy(*STATION, "apart").agg(
        F.max("last").alias("last"), F.min("first").alias("first"), *[of(c).alias(f"d_{c}") for c in COUNTS],
        F.count_if(~F.col("what").isin(COUNTS) & (F.col("d") != 0)).alias("n_panels_differ"))
    found = [f"d_{c}" for c in COUNTS] + ["n_panels_differ"]
    same = F.array_max(F.array(*[F.abs(c) for c in found])) == 0
    status = (F.when(F.col("first") == 1, "only_feed").when(F.col("last") == -1, "only_official")
              .when(same, "equal").otherwise("different"))
    both = F.col("first") != F.col("last")
    return stations.select(*STATION, status.alias("status"), *[F.when(both, F.col(c)).alias(c) for c in found])


def election_night_timeline(messages: DataFrame) -> DataFrame:
    """Every candidate's national votes, share and rank at the end of each quarter hour with
    messages, as they stood then.

    A station changes the standing only when a message replaces its current one; these
    changes are summed per quarter hour and then over time, so nothing is counted again for
    every quarter hour.
    """
    ends = with_station(messages).withColumn("window_end", F.window("reported_at", "15 minutes")["end"])
    fields = ["revision", "reported_at", "report_id", "exprimes", "voix"]
    best = ends.groupBy(*STATION, "window_end").agg(F.max(F.struct(*fields)).alias("now"))
    so_far = Window.partitionBy(*STATION).orderBy("window_end")
    best = (best.withColumn("now", F.max("now").over(so_far)).withColumn("last", F.lag("now").over(so_far))
            .where("last is null or now <> last"))
    # The valid votes go before the candidates' as number 0, which also counts the stations.
    changes = (best.select("window_end", F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("of")),
                                                          F.struct(F.lit(-1).alias("sign"), F.col("last").alias("of")))))
               .where("of is not null")
               .select("window_end", "sign", F.posexplode(F.concat(F.array("of.exprimes"), F.coalesce("of.voix", F.array().cast("array<bigint>"))))
                       .alias("numero_panneau", "n"))
               .groupBy("window_end", "numero_panneau").agg(F.sum(F.col("sign") * F.coalesce("n", F.lit(0))).alias("voix"), F.sum("sign").alias("lists")))
    changes = materialize(changes)
    numbers = F.sequence(F.lit(0), changes.agg(F.coalesce(F.max("numero_panneau"), F.lit(0))).scalar())
    over_time = Window.partitionBy("numero_panneau").orderBy("window_end")
    at_end = Window.partitionBy("window_end")
    standing = (ends.select("window_end").distinct().select("window_end", F.explode(numbers).alias("numero_panneau"))
                .join(changes, ["window_end", "numero_panneau"], "left")
                .select("window_end", "numero_panneau", *[F.coalesce(F.sum(c).over(over_time), F.lit(0)).alias(c) for c in ("voix", "lists")]))
    valid, stations = (F.max(F.when(F.col("numero_panneau") == 0, F.col(c))).over(at_end) for c in ("voix", "lists"))
    standing = standing.withColumns({"valid": valid, "n_stations": stations}).where("numero_panneau > 0 and lists > 0")
    return standing.select("window_end", "numero_panneau", "voix", rate(F.col("voix"), F.col("valid")).alias("pct_voix_exp"),
                           F.row_number().over(at_end.orderBy(F.desc("voix"), "numero_panneau")).alias("rank"), "n_stations")


def election_night_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return election_night_timeline(Tables(spark, root).station_feed())


def election_night_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return reconcile_stations(tables.station_feed(), tables.ballot_sheets())
