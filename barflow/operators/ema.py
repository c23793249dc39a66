"""Exact exponential moving average over each series' whole history.

The recursion, with a = 2/(span+1) and g the number of rows since the last
present value, is

    e = first present value                                  at the first one
    e = ((1-a)^g * e_prev + a*v) / ((1-a)^g + a)             at a present v
    e = e_prev                                               where v is missing

Spark has no recursive window aggregate, and folding over a bounded frame is
only approximate. Between rows the update is affine in ``e_prev``, so each
chunk of a series (see ``sequence.with_context``) can be summarised by the
map it applies to the incoming state. Three passes, all partitioned:

1. per (series, chunk): the first present value and the affine map of the rest of the chunk (one Arrow
   table per chunk);
2. per series, over the small table of chunk summaries: the state entering
   each chunk;
3. per (series, chunk): the exact values, starting from that state.

The same scan also yields each row's last earlier present value, which a
forward-filled percent change needs.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value so that
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_FIELDS = [
    T.StructField("_chunk", T.LongType()),
    T.StructField("_first_rn", T.LongType()),
    T.StructField("_first_v", T.DoubleType()),
    T.StructField("_last_rn", T.LongType()),
    T.StructField("_last_v", T.DoubleType()),
    T.StructField("_A", T.DoubleType()),
    T.StructField("_B", T.DoubleType()),
]
# Per-row state after the row: rows since the last present value, and that value.
STATE_SINCE = "_since_present"
STATE_LAST = "_last_present"
CARRY_FIELDS = [
    T.StructField("_chunk", T.LongType()),
    T.StructField("_e_in", T.DoubleType()),
    T.StructField("_lp_in", T.LongType()),
    T.StructField("_lv_in", T.DoubleType()),
]


def _present(values: np.ndarray) -> np.ndarray:
    return np.isfinite(values)


def _step(e_prev: float, g: int, v: float, a: float) -> float:
    q = (1.0 - a) ** g
    return (q * e_prev + a * v) / (q + a)


def _prefix_maps(gaps: np.ndarray, values: np.ndarray, a: float) -> tuple[np.ndarray, np.ndarray]:
    """For each present value, the map e -> m*e + c from the state before the first one to the state after it.

    Neighbouring maps are composed over doubling distances, so n values take log2(n) array steps.
    """
    q = (1.0 - a) ** gaps.astype(np.float64)
    m, c = q / (q + a), a * values / (q + a)
    reach = 1
    while reach < len(m):
        c[reach:] += m[reach:] * c[:-reach]
        m[reach:] = m[reach:] * m[:-reach]
        reach *= 2
    return m, c


def _in_order(table: pa.Table, value: str) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A chunk's rows by position, with their positions and values; missing values are NaN."""
    rn = table.column("rn").to_numpy()
    if (np.diff(rn) < 0).any():
        order = np.argsort(rn, kind="stable")
        table, rn = table.take(order), rn[order]
    return table, rn, table.column(value).cast(pa.float64()).to_numpy()


def _summarize(keys: Sequence[str], value: str, a: float):
    def run(table: pa.Table) -> pa.Table:
        table, rn, v = _in_order(table, value)
        ok = _present(v)
        row = {c: table.column(c)[0].as_py() for c in [*keys, "_chunk"]}
        kinds = [(k, table.schema.field(k).type) for k in keys]
        kinds += [(f.name, pa.int64() if isinstance(f.dataType, T.LongType) else pa.float64()) for f in SUMMARY_FIELDS]
        if not ok.any():
            row.update(_first_rn=None, _first_v=None, _last_rn=None, _last_v=None, _A=1.0, _B=0.0)
            return pa.Table.from_pylist([row], pa.schema(kinds))
        prn, pv = rn[ok], v[ok]
        # The map of the present rows after the first.
        m, c = _prefix_maps(np.diff(prn), pv[1:], a)
        row.update(
            _first_rn=int(prn[0]),
            _first_v=float(pv[0]),
            _last_rn=int(prn[-1]),
            _last_v=float(pv[-1]),
            _A=float(m[-1]) if len(m) else 1.0,
            _B=float(c[-1]) if len(c) else 0.0,
        )
        return pa.Table.from_pylist([row], pa.schema(kinds))

    return run


def _compose(keys: Sequence[str], a: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        first = pdf.iloc[0]
        e = None if pd.isna(first["_e0"]) else float(first["_e0"])
        lp = None if pd.isna(first["_lp0"]) else int(first["_lp0"])
        lv = None if pd.isna(first["_lv0"]) else float(first["_lv0"])
        rows = []
        cols = zip(
            pdf["_chunk"].tolist(),
            pdf["_first_rn"].tolist(),
            pdf["_first_v"].tolist(),
            pdf["_last_rn"].tolist(),
            pdf["_last_v"].tolist(),
            pdf["_A"].tolist(),
            pdf["_B"].tolist(),
        )
        for chunk, first_rn, first_v, last_rn, last_v, big_a, big_b in cols:
            rows.append((chunk, e, lp, lv))
            if first_rn is None or pd.isna(first_rn):
                continue
            e_f = first_v if e is None else _step(e, int(first_rn) - lp, first_v, a)
            e = big_a * e_f + big_b
            lp, lv = int(last_rn), last_v
        res = pd.DataFrame(rows, columns=["_chunk", "_e_in", "_lp_in", "_lv_in"])
        res["_lp_in"] = res["_lp_in"].astype("Int64")
        res["_e_in"] = res["_e_in"].astype("float64")
        res["_lv_in"] = res["_lv_in"].astype("float64")
        for k in keys:
            res[k] = pdf[k].iloc[0]
        return res[[*keys, "_chunk", "_e_in", "_lp_in", "_lv_in"]]

    return run


def _in_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Spark sends timestamps in the session's time zone and takes them back in UTC; the instants are the same."""
    zoned = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(pa.timestamp("us", "UTC")) if zoned else column


def _scan(value: str, out_ema: str, out_prev: str | None, a: float, drop: list[str], state: bool):
    def run(table: pa.Table) -> pa.Table:
        table, rn, v = _in_order(table, value)
        ok = _present(v)
        carried = (table.column(c)[0].as_py() for c in ("_e_in", "_lp_in", "_lv_in"))
        e_in, lp_in, lv_in = (np.nan if x is None else float(x) for x in carried)
        # States after each present value, with the incoming state in front of them.
        at = np.concatenate([[lp_in], rn[ok]])
        values = np.concatenate([[lv_in], v[ok]])
        states = np.full(len(at), e_in)
        first = 1 if np.isnan(e_in) else 0  # a series' first present value is its own average
        if len(at) > first:
            states[first] = values[first] if first else e_in
            m, c = _prefix_maps(np.diff(at[first:]), values[first + 1 :], a)
            states[first + 1 :] = m * states[first] + c
        held = np.cumsum(ok)
        ema, last, since = states[held], values[held], rn - at[held]
        prev = values[held - ok]
        made = {out_ema: ema} | ({out_prev: prev} if out_prev else {}) | ({STATE_SINCE: since, STATE_LAST: last} if state else {})
        kept = {name: _in_utc(table.column(name)) for name in table.column_names if name not in drop}
        return pa.table(kept | {name: pa.array(column, pa.float64()) for name, column in made.items()})

    return run


def exact_ema(
    chunked: DataFrame,
    keys: Sequence[str],
    value: str,
    span: float,
    out: str = "ema",
    prev_present: str | None = None,
    summary_source: DataFrame | None = None,
    initial: DataFrame | None = None,
    state: bool = False,
) -> DataFrame:
    """Add the exact EMA of ``value`` (and optionally the last earlier present value).

    ``chunked`` holds one row per series position with ``rn`` and ``_chunk``
    (no context copies). NULL, NaN and infinities count as missing. Rows
    before the series' first present value get NULL. ``summary_source`` (the same positions with
    ``keys``, ``_chunk``, ``rn`` and ``value``) may be given when it is cheaper
    to read than ``chunked``, such as a checkpointed copy.

    ``initial`` (keys, ``_e_in``, ``_lp_in``, ``_lv_in``) gives the state
    before position 0 of a series when its earlier history is not in
    ``chunked``: the EMA, the position of the last present value (negative)
    and that value. With ``state`` the rows also get ``_since_present`` and
    ``_last_present``, which with the EMA are exactly what a later run needs
    as ``initial``.
    """
    keys = list(keys)
    a = 2.0 / (span + 1.0)
    key_fields = [chunked.schema[k] for k in keys]
    carry_names = ["_e_in", "_lp_in", "_lv_in"]
    if initial is not None:
        initial = initial.select(*keys, *[F.col(c).cast(t) for c, t in zip(carry_names, ["double", "long", "double"])])
    narrow = (summary_source if summary_source is not None else chunked).select(*keys, "_chunk", "rn", value)
    summaries = narrow.groupBy(*keys, "_chunk").applyInArrow(
        _summarize(keys, value, a), T.StructType(key_fields + SUMMARY_FIELDS)
    )
    if initial is not None:
        start = initial.select(*keys, *[F.col(c).alias(c.replace("_in", "0")) for c in carry_names])
        summaries = summaries.join(start, keys, "left")
    else:
        summaries = summaries.select(
            "*",
            F.lit(None).cast("double").alias("_e0"),
            F.lit(None).cast("long").alias("_lp0"),
            F.lit(None).cast("double").alias("_lv0"),
        )
    carry = summaries.groupBy(*keys).applyInPandas(_compose(keys, a), T.StructType(key_fields + CARRY_FIELDS))
    joined = chunked.join(carry, [*keys, "_chunk"], "left")
    fields = [f for f in joined.schema.fields if f.name not in carry_names]
    fields.append(T.StructField(out, T.DoubleType()))
    if prev_present:
        fields.append(T.StructField(prev_present, T.DoubleType()))
    if state:
        fields += [T.StructField(STATE_SINCE, T.DoubleType()), T.StructField(STATE_LAST, T.DoubleType())]
    result = joined.groupBy(*keys, "_chunk").applyInArrow(
        _scan(value, out, prev_present, a, carry_names, state), T.StructType(fields)
    )
    outs = [out] + ([prev_present] if prev_present else []) + ([STATE_SINCE, STATE_LAST] if state else [])
    cleaned = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in outs]
    if state:
        cleaned[-2] = F.when(~F.isnan(STATE_SINCE), F.col(STATE_SINCE)).cast("long").alias(STATE_SINCE)
    doubles = {f.name for f in chunked.schema.fields if isinstance(f.dataType, T.DoubleType)}
    same = [F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c) for c in chunked.columns]
    return result.select(*same, *cleaned)
