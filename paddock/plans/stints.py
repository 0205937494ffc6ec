"""Races cut into stints of steady pace."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.timing import race_laps
from paddock.schema import RACE_KEY

#: What another stint costs, in milliseconds: less is put down to chance.
STINT_COST = 10_000
#: Drivers whose laps are cut together: few enough for a processor's cache.
AT_ONCE = 256


def first_stretches(times: np.ndarray, laps: np.ndarray, cost: int) -> np.ndarray:
    """How long the first stretch is when the laps from each one on are cut best, for many drivers at once.

    ``times`` has one driver a row, those with most ``laps`` first; after its last lap a row repeats one of its own.
    The best cut makes the distances from each stretch's median, and ``cost`` for each stretch, add up to least. Of
    equally good cuts it is the one with fewest stretches, then the one with the longer stretch where they first differ.

    A median may be taken to be the time of some lap, so it is enough to follow, from the last lap back, what the
    rest costs if the stretch goes on at the pace of each lap. The work grows with the square of the number of laps.
    """
    most = times.shape[1]
    scale = most + 1  # so that stretches can be counted in the same number, below a millisecond
    scaled = times.astype(np.int64) * scale
    costs, ends = np.full(times.shape, np.iinfo(np.int64).max), np.zeros(times.shape, np.int32)
    rest, lengths = np.zeros(len(times), np.int64), np.zeros(times.shape, np.int32)
    for a in range(most - 1, -1, -1):
        n = np.count_nonzero(laps > a)
        cost_at, end = costs[:n], ends[:n]
        stops = cost_at > rest[:n, None]
        np.copyto(cost_at, rest[:n, None], where=stops)
        np.copyto(end, a + 1, where=stops)
        cost_at += np.abs(scaled[:n] - scaled[:n, a : a + 1])
        least = cost_at.min(1)
        lengths[:n, a] = np.where(cost_at == least[:, None], end, 0).max(1) - a
        rest[:n] = least + cost * scale + 1
    return lengths


def stretch_starts(times: np.ndarray, laps: np.ndarray, cost: int) -> np.ndarray:
    """Where steady stretches begin in ``times``, which has the laps of one driver after the other (``laps`` each)."""
    begins, order = np.cumsum(laps) - laps, np.argsort(-laps, kind="stable")
    starts = np.zeros(len(times), bool)
    for k in range(0, len(order), AT_ONCE):
        some = order[k : k + AT_ONCE]
        begin, n = begins[some], laps[some]
        lengths = first_stretches(times[begin[:, None] + np.minimum(np.arange(n[0]), n[:, None] - 1)], n, cost)
        row, at = np.arange(len(some)), np.zeros(len(some), np.int64)
        while len(row):
            starts[begin[row] + at] = True
            at = at + lengths[row, at]
            row, at = row[at < n[row]], at[at < n[row]]
    return np.flatnonzero(starts)


def steady_stretches(times: np.ndarray, cost: int) -> list[int]:
    """The lengths of the steady stretches of one driver's laps."""
    return np.diff(stretch_starts(times, np.array([len(times)]), cost), append=len(times)).tolist()


def race_stints(spark: SparkSession, root: str, stint_cost: int = STINT_COST) -> DataFrame:
    """Every driver's races in stints: pit stops, fading tyres and slow phases begin new ones.

    A driver's race is a group of bounded size; Spark spreads them, and each is cut by exact search.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["times"]).to_numpy().astype(np.int64)
            laps, times = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("laps", "times"))
            starts = stretch_starts(times, sizes, stint_cost)
            lengths = np.diff(starts, append=len(times))
            ordered = times[np.lexsort((times, np.repeat(np.arange(len(starts)), lengths)))]
            begins = np.cumsum(sizes) - sizes
            driver = np.searchsorted(begins, starts, "right") - 1
            found = {
                "stint": np.arange(1, len(starts) + 1) - np.searchsorted(starts, begins)[driver],
                "first_lap": laps[starts],
                "last_lap": laps[starts + lengths - 1],
                "laps": lengths,
                "median_millis": (ordered[starts + (lengths - 1) // 2] + ordered[starts + lengths // 2]) / 2,
            }
            whose = [batch[c].take(pa.array(driver)) for c in key]
            yield pa.RecordBatch.from_arrays([*whose, *(pa.array(v).cast(t) for v, t in zip(found.values(), types))], [*key, *found])

    key, types = [*RACE_KEY, "driver_id"], [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
    in_order = F.sort_array(F.collect_list(F.struct("lap", "millis")))
    races = race_laps(spark, root).groupBy(*key).agg(in_order.alias("all")).select(*key, F.col("all.lap").alias("laps"), F.col("all.millis").alias("times"))
    return races.mapInArrow(cut, "series string, season int, round int, driver_id string, stint int, first_lap int, last_lap int, laps bigint, median_millis double")
