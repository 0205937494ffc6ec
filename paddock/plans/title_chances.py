"""Chances of the title after each round, if a season goes on as it has gone so far."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import DEFAULT_MONTH
from paddock.sources.tables import month_results

#: Ways a season can go on that are tried for each round. A chance is then off by 0.004 at most as a rule,
#: and by 0.02 in less than one of a million rows.
TRIALS = 20_000
_AT_ONCE = 2_000


def chances(points: np.ndarray, left: int, draw: np.random.Generator, trials: int = TRIALS) -> np.ndarray:
    """Each driver's chance to end on top; ``points`` has the rounds so far by driver, and ``left`` more follow.

    Each of those repeats one of the rounds so far. Drivers level at the top share the title.
    """
    total = points.sum(0)
    ahead = total.max() + left * points[:, total.argmax()].min()
    if left == 0 or len(points) == 1:
        wins = np.isclose(end := total + left * points[0], end.max())
        return wins / wins.sum()
    # Whoever can't reach what the leader has for certain needn't be followed.
    within = np.flatnonzero(total + left * points.max(0) >= ahead - 1e-6)
    won = np.zeros(points.shape[1])
    if len(within) == 1:
        won[within] = 1
        return won
    for first in range(0, trials, _AT_ONCE):
        n, played = min(_AT_ONCE, trials - first), len(points)
        # How often each round is repeated in each trial.
        repeats = draw.integers(played, size=(n, left)) + played * np.arange(n)[:, None]
        times = np.bincount(repeats.ravel(), minlength=n * played).reshape(n, played)
        ends = total[within][:, None] + points[:, within].T @ times.T.astype(float)
        top = (ends >= ends.max(0) - 1e-6).astype(float)
        won[within] += top @ (1 / top.sum(0))
    return won / trials


def title_chances(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """After each round, each driver's points and chance of the title.

    Drivers count from their first entry of the season on. Every series season is one group of
    bounded size, and its trials depend on nothing but its name, so a rerun gives equal chances.
    """

    def season(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="round", columns="driver_id", values="points", aggfunc="sum")
        seen, points = table.notna().cummax().to_numpy(), table.fillna(0).to_numpy()
        name = (rows["series"].iloc[0], int(rows["season"].iloc[0]))
        draw, found = np.random.default_rng(zlib.crc32(repr(name).encode())), np.zeros(points.shape)
        for k, there in enumerate(seen, 1):
            found[k - 1, there] = chances(points[:k, there], len(table) - k, draw)
        after, who = np.nonzero(seen)
        out = {"round": table.index[after], "driver_id": table.columns[who], "points": points.cumsum(0)[seen], "title_chance": found[seen]}
        return pd.DataFrame(out).assign(series=name[0], season=name[1])[columns]

    columns = ["series", "season", "round", "driver_id", "points", "title_chance"]
    entries = month_results(spark, root, month, ["driver_id", "points"])
    rounds = entries.groupBy("series", "season", "round", "driver_id").agg(F.sum("points").alias("points"))
    # A season is small but takes long, so seasons are dealt out by number: by size, many would share a task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rounds.repartition(tasks, "series", "season").groupBy("series", "season").applyInPandas(season, "series string, season int, round int, driver_id string, points double, title_chance double")
