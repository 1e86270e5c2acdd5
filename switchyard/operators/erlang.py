"""Agents needed so that enough calls are answered in time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F


def smallest_staff(load: np.ndarray, aht_s: np.ndarray, target: float, within_s: float) -> tuple[np.ndarray, np.ndarray]:
    """For each offered load (in agents) and handling time, the smallest number
    of agents above the load that answers ``target`` of the calls within
    ``within_s`` seconds, and the share they answer.

    Loss probabilities follow from one agent fewer and stay between 0 and 1,
    while the powers and factorials of the closed formula overflow.
    """
    agents, level = np.zeros(len(load), np.int64), np.full(len(load), np.nan)
    left, lost, n = np.arange(len(load)), np.ones(len(load)), 0
    while len(left):
        n += 1
        a = load[left]
        lost = a * lost / (n + a * lost)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            waits = n * lost / (n - a * (1 - lost))
            answered = np.where(n > a, 1 - waits * np.exp(-within_s * (n - a) / aht_s[left]), 0)
        done = answered >= target
        agents[left[done]], level[left[done]] = n, answered[done]
        left, lost = left[~done], lost[~done]
    return agents, level


def agents_needed(target: float = 0.8, within_s: float = 20) -> Callable:
    """A function of the columns ``load`` and ``aht_s`` that gives ``agents``
    and ``service_level``: 0 and NULL where there is no handling time."""
    if not 0 <= target < 1:
        raise ValueError("target must be at least 0 and below 1")

    @F.pandas_udf("agents int, service_level double")
    def needed(load: pd.Series, aht_s: pd.Series) -> pd.DataFrame:
        busy = np.flatnonzero(aht_s.notna())
        agents, level = np.zeros(len(load), np.int64), pd.Series([None] * len(load), dtype="object")
        found, answered = smallest_staff(load.to_numpy(float)[busy], aht_s.to_numpy(float)[busy], target, within_s)
        agents[busy] = found
        level.iloc[busy] = answered
        return pd.DataFrame({"agents": agents, "service_level": level})

    return needed
