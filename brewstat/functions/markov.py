"""Absorbing Markov chain over journey states: conversion probability with and without each channel.

Runs inside ``applyInPandas``: a group holds one segment's transition table, whose
size is bounded by the number of channels squared, never by the number of journeys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

START, CONVERSION, NULL = "start", "conversion", "null"


def removal_probabilities(transitions: pd.DataFrame, steps: int = 500) -> pd.DataFrame:
    """(channel, p, p_without) from the probabilities ``p`` of moves ``src`` -> ``dst``.

    ``p`` is the share of journeys that have converted after ``steps`` moves. Without a
    channel, every journey that reaches it is lost. All cases are solved together, as one
    stack of matrices raised to a power.
    """
    inner = transitions[~transitions["src"].isin([CONVERSION, NULL])]
    table = inner.pivot_table(index="src", columns="dst", values="p", aggfunc="sum", fill_value=0.0)
    channels = [c for c in table.index if c != START]
    states = [START, *channels, CONVERSION, NULL]
    chain = table.reindex(index=states, columns=states, fill_value=0.0).to_numpy(copy=True)
    chain[-2:, -2:] = np.eye(2)
    cases = np.repeat(chain[None], len(channels) + 1, axis=0)  # the last case keeps every channel
    lost = np.arange(len(channels))
    cases[lost, lost + 1] = np.eye(len(states))[-1]
    converted = np.linalg.matrix_power(cases, steps)[:, 0, -2]
    return pd.DataFrame({"channel": channels, "p": converted[-1], "p_without": converted[:-1]})
