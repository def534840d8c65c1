"""Python side of the recursive previous-two fill, run inside tasks on Arrow batches.

x_i is the reading when present, else the mean of x_(i-1) and x_(i-2). Before a series' first
reading nothing is known; right after it the state (x_i, x_(i-1)) acts as (v, v), which gives
"the previous value alone" for the next gap. After that every step is affine in the state,
so a chunk of rows acts on the state as an affine map. This module imports only numpy and
pandas and is shipped to the Python workers by value, so workers need no installed package.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def replay_values(values: np.ndarray, p=None, q=None) -> np.ndarray:
    """Run the recurrence over a chunk's values from the incoming state (p, q).

    Only gap runs are visited: a run preceded by a = x_(s-2) and b = x_(s-1) is filled with
    the recurrence itself; with only b known, a = b and the run repeats b.
    """
    x = np.array(values, dtype="float64")
    nan = np.isnan(x)
    if not nan.any():
        return x
    idx = np.flatnonzero(nan)
    breaks = np.flatnonzero(np.diff(idx) > 1)
    starts = np.r_[idx[0], idx[breaks + 1]].tolist()
    ends = np.r_[idx[breaks], idx[-1]].tolist()
    for s_, e_ in zip(starts, ends):
        if s_ >= 2:
            b, a = x[s_ - 1], x[s_ - 2]
        elif s_ == 1:
            b, a = x[0], p
        else:
            b, a = p, q
        if b is None or b != b:
            continue
        if a is None or a != a:
            a = b
        a, b = float(a), float(b)
        for i in range(s_, e_ + 1):
            a, b = b, (a + b) / 2
            x[i] = b
    return x


def end_state(x: np.ndarray, p=None):
    """State (x_last, x_before_last) after a replayed chunk; None while nothing is known."""
    last = x[-1]
    if last != last:
        return None
    prev = x[-2] if len(x) >= 2 else p
    if prev is None or prev != prev:
        prev = last
    return float(last), float(prev)


def chunk_map(values: np.ndarray):
    """Effect of one chunk on the state (p, q) = (x_last, x_before_last).

    Returns (empty_end, coef): ``empty_end`` is the end state when nothing was known on entry
    (None if the chunk has no reading); ``coef`` gives p_out and q_out as
    c0 + c1*p_in + c2*q_in when a state was known on entry. The map is affine, so three
    replays from (0, 0), (1, 0) and (0, 1) determine it.
    """
    empty_end = end_state(replay_values(values), None)
    e0 = end_state(replay_values(values, 0.0, 0.0), 0.0)
    e1 = end_state(replay_values(values, 1.0, 0.0), 1.0)
    e2 = end_state(replay_values(values, 0.0, 1.0), 0.0)
    coef = (e0[0], e1[0] - e0[0], e2[0] - e0[0], e0[1], e1[1] - e0[1], e2[1] - e0[1])
    return empty_end, coef


def chunk_maps_fn(metrics, order):
    """Group function: one row with each metric's chunk map."""
    def chunk_maps(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        rec = {"series_id": [pdf["series_id"].iloc[0]], "_chunk": [pdf["_chunk"].iloc[0]]}
        for m in metrics:
            end, coef = chunk_map(pdf[m].to_numpy(dtype="float64", na_value=np.nan))
            rec[f"{m}_ep"] = [np.nan if end is None else end[0]]
            rec[f"{m}_eq"] = [np.nan if end is None else end[1]]
            for i, c in enumerate(coef):
                rec[f"{m}_k{i}"] = [c]
        return pd.DataFrame(rec)
    return chunk_maps


def fold_fn(metrics):
    """Group function: fold a series' chunk maps into each chunk's incoming state."""
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        out = {"series_id": pdf["series_id"].to_numpy(), "_chunk": pdf["_chunk"].to_numpy()}
        for m in metrics:
            ep, eq = pdf[f"{m}_ep"].to_numpy(), pdf[f"{m}_eq"].to_numpy()
            k = pdf[[f"{m}_k{i}" for i in range(6)]].to_numpy()
            ps, qs = np.full(len(pdf), np.nan), np.full(len(pdf), np.nan)
            p = q = None
            for j in range(len(pdf)):
                if p is not None:
                    ps[j], qs[j] = p, q
                    p, q = (k[j, 0] + k[j, 1] * p + k[j, 2] * q,
                            k[j, 3] + k[j, 4] * p + k[j, 5] * q)
                elif not np.isnan(ep[j]):
                    p, q = ep[j], eq[j]
            out[f"{m}_p"], out[f"{m}_q"] = ps, qs
        return pd.DataFrame(out)
    return fold


def replay_fn(metrics, order):
    """Batch function: replay rows sorted by series, chunk and time, each chunk from its incoming state.

    Batches hold many short series at once, and a chunk may go on in the next batch, so its state is carried over.
    """
    def replay(batches):
        open_chunk, carried = None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            series, chunk = pdf["series_id"].to_numpy(), pdf["_chunk"].to_numpy()
            new = (series[1:] != series[:-1]) | (chunk[1:] != chunk[:-1])
            starts = np.r_[0, np.flatnonzero(new) + 1].tolist()
            goes_on = open_chunk == (series[0], chunk[0])
            res = {"series_id": series, "obs_time": pdf[order].to_numpy()}
            for m in metrics:
                x = np.array(pdf[m].to_numpy(dtype="float64", na_value=np.nan))
                ps, qs = (pdf[f"{m}_{c}"].to_numpy(dtype="float64", na_value=np.nan) for c in "pq")
                for s, e in zip(starts, [*starts[1:], len(x)]):
                    state = carried[m] if s == 0 and goes_on else None if np.isnan(ps[s]) else (ps[s], qs[s])
                    x[s:e] = replay_values(x[s:e], *(state or (None, None)))
                carried[m] = end_state(x[s:], state and state[0])
                res[m] = x
            open_chunk = series[-1], chunk[-1]
            yield pd.DataFrame(res)
    return replay
