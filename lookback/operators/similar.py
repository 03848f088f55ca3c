"""Estimating an airport's missing temperatures from the airport most like it.

Every airport is compared with all others of its time zone. The airports are dealt
to tiles, and two tiles are compared in one task as matrices of airports by hours.
So what moves are the airports' own hours, once per tile, and never a row for each
hour that two airports share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SHARED_HOURS = 168
TILE_AIRPORTS = 256
# A variance below this may be rounding: the values themselves are then compared.
DOUBTFUL_VARIANCE = 1e-6

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SIMILAR = "airport_id long, donor_id long, correlation double, shift double"
OFFER = "airport_id long, hour long, donor_id long, correlation double, shift double"


def _tile(airport: str, tiles: Column) -> Column:
    return F.pmod(F.xxhash64(airport), tiles)


def _hour(ts: str) -> Column:
    """Hours from a fixed moment to the whole hour ``ts``."""
    return F.timestamp_diff("HOUR", F.expr(EPOCH), F.col(ts))


def _span(hours: pd.Series) -> tuple[int, int]:
    """First hour of all rows and the number of hours up to the last."""
    first, last = min(h.min() for h in hours), max(h.max() for h in hours)
    return int(first), int(last - first) + 1


def _compare_tiles(rows: pd.DataFrame, least_hours: int) -> pd.DataFrame:
    """Both directions of each pair with one airport in either tile (or both in the
    only one) that shares enough hours, varies over them and correlates."""
    first, width = _span(rows["hours"])
    temps, known = np.zeros((len(rows), width)), np.zeros((len(rows), width))
    for i, (hours, values) in enumerate(zip(rows["hours"], rows["temps"])):
        temps[i, hours - first], known[i, hours - first] = values, 1.0
    centre = temps.sum(1) / known.sum(1)
    apart = (temps - centre[:, None]) * known
    left = (rows["tile"] == rows["one"]).to_numpy()
    right = (rows["tile"] == rows["other"]).to_numpy()
    a, b, in_a, in_b = apart[left], apart[right], known[left], known[right]
    n = in_a @ in_b.T
    safe = np.maximum(n, 1)
    mean_a, mean_b = a @ in_b.T / safe, in_a @ b.T / safe
    var_a, var_b = (a * a) @ in_b.T / safe - mean_a**2, in_a @ (b * b).T / safe - mean_b**2
    ids_a, ids_b = rows["airport_id"].to_numpy()[left], rows["airport_id"].to_numpy()[right]
    enough = n >= max(least_hours, 1)
    if rows["one"].iat[0] == rows["other"].iat[0]:
        enough &= ids_a[:, None] < ids_b[None, :]
    for i, j in zip(*np.nonzero(enough & (np.minimum(var_a, var_b) < DOUBTFUL_VARIANCE))):
        both = (in_a[i] * in_b[j]).astype(bool)
        enough[i, j] = np.ptp(temps[left][i, both]) > 0 and np.ptp(temps[right][j, both]) > 0
    i, j = np.nonzero(enough)
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = ((a @ b.T / safe - mean_a * mean_b)[i, j]) / np.sqrt(var_a[i, j] * var_b[i, j])
    shift = (mean_a + centre[left][:, None] - mean_b - centre[right][None, :])[i, j]
    pairs = [(ids_a[i], ids_b[j], correlation, shift), (ids_b[j], ids_a[i], correlation, -shift)]
    return pd.DataFrame({name: np.concatenate(both) for name, both in zip(("airport_id", "donor_id", "correlation", "shift"), zip(*pairs))})


def similar_airports(weather: DataFrame, zones: DataFrame, least_hours: int = LEAST_SHARED_HOURS) -> DataFrame:
    """``airport_id, donor_id, correlation, shift`` for pairs of airports in one
    time zone whose temperatures rise and fall together: the correlation over
    their shared hours and how much warmer the airport is than its donor.

    ``zones`` gives each ``airport_id`` its ``time_zone``."""
    tiles = zones.groupBy("time_zone").agg(F.ceil(F.count("*") / TILE_AIRPORTS).alias("tiles"))
    placed = zones.select("airport_id", "time_zone").join(tiles, "time_zone")
    reading = F.collect_list(F.struct(_hour("obs_ts").alias("hour"), "temp_c"))
    series = weather.where("temp_c IS NOT NULL").groupBy("airport_id").agg(reading.alias("readings")).join(placed, "airport_id")
    dealt = series.select(
        "airport_id", "time_zone", F.col("readings.hour").alias("hours"), F.col("readings.temp_c").alias("temps"),
        _tile("airport_id", F.col("tiles")).alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("with"),
    )
    sides = dealt.withColumns({"one": F.least("tile", "with"), "other": F.greatest("tile", "with")}).drop("with")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare_tiles(rows, least_hours)

    pairs = sides.groupBy("time_zone", "one", "other").applyInPandas(compare, SIMILAR)
    return pairs.withColumn("correlation", F.round("correlation", 6)).where("correlation > 0")


def _best_offers(links: pd.DataFrame, hours: pd.DataFrame) -> pd.DataFrame:
    """For each missing hour of one tile's airports the most similar airport of the
    other tile that has a reading then."""
    gaps, donors = hours[hours["missing"]], hours[~hours["missing"]]
    found = []
    if len(links) and len(gaps) and len(donors):
        first, width = _span(donors["hours"])
        has = np.zeros((len(donors), width), bool)
        for i, known in enumerate(donors["hours"]):
            has[i, known - first] = True
        row_of = pd.Series(np.arange(len(donors)), donors["airport_id"].to_numpy())
        wanted = {a: h[(h >= first) & (h < first + width)] for a, h in zip(gaps["airport_id"], gaps["hours"])}
        ranked = links.sort_values(["correlation", "donor_id"], ascending=[False, True])
        for airport, own in ranked.groupby("airport_id"):
            absent = wanted.get(airport, ())
            if len(absent):
                offered = has[np.ix_(row_of[own["donor_id"]].to_numpy(), absent - first)]
                some = offered.any(0)
                best = own.iloc[offered.argmax(0)[some]]
                found.append(best.assign(hour=absent[some]))
    columns = ["airport_id", "hour", "donor_id", "correlation", "shift"]
    return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)


def fill_from_similar(weather: DataFrame, missing: DataFrame, similar: DataFrame) -> DataFrame:
    """``airport_id, obs_ts, donor_id, correlation, temp_c`` for each hour of
    ``missing``: the reading of the most similar airport that has one, corrected by
    how much warmer or colder it usually is; nulls without such an airport."""
    tiles = F.lit(-(-weather.select("airport_id").distinct().count() // TILE_AIRPORTS) or 1).cast("long")
    every = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))

    def listed(rows: DataFrame, gaps: bool) -> DataFrame:
        lists = rows.groupBy("airport_id").agg(F.collect_list(_hour("obs_ts")).alias("hours"))
        own, others = ("one", "other") if gaps else ("other", "one")
        sides = lists.select("airport_id", "hours", F.lit(gaps).alias("missing"), _tile("airport_id", tiles).alias(own), every.alias(others))
        return sides.select("airport_id", "hours", "missing", "one", "other")

    hours = listed(missing, True).union(listed(weather, False))
    links = similar.withColumns({"one": _tile("airport_id", tiles), "other": _tile("donor_id", tiles)})
    offers = links.groupBy("one", "other").cogroup(hours.groupBy("one", "other")).applyInPandas(_best_offers, OFFER)
    choice = F.struct((-F.col("correlation")).alias("rank"), "donor_id", "correlation", "shift")
    chosen = offers.groupBy("airport_id", "hour").agg(F.min(choice).alias("best"))
    best = chosen.select("airport_id", F.timestamp_add("HOUR", F.col("hour"), F.expr(EPOCH)).alias("obs_ts"), "best.*")
    readings = weather.select(F.col("airport_id").alias("donor_id"), "obs_ts", F.col("temp_c").alias("donor_c"))
    filled = missing.select("airport_id", "obs_ts").join(best, ["airport_id", "obs_ts"], "left").join(readings, ["donor_id", "obs_ts"], "left")
    return filled.select("airport_id", "obs_ts", "donor_id", "correlation", (F.col("donor_c") + F.col("shift")).alias("temp_c"))
