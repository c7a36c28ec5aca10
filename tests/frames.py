"""Comparing result frames regardless of row order, with a float tolerance."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype(str)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
    return out


def frame_diff(
    got: pd.DataFrame,
    want: pd.DataFrame,
    rel: float = 1e-6,
    loose: tuple[str, ...] = (),
    loose_rows: int = 0,
) -> str | None:
    """None when equal as multisets of rows; else a description of the first difference.

    Floats compare within ``rel`` (relative, at least absolute ``rel``).
    Columns in ``loose`` may differ in at most ``loose_rows`` rows: values
    recomputed through a rounding step from floating means, where two
    engines may land on either side of a tie.
    """
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    got, want = _normalise(got), _normalise(want)
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c])]
    keys = [c for c in got.columns if c not in floats]

    def ordered(df):
        df = df.copy()
        for c in floats:
            df["_o_" + c] = pd.to_numeric(df[c]).astype(float).round(5)
        df = df.sort_values(keys + ["_o_" + c for c in floats], na_position="first")
        return df.reset_index(drop=True)[list(got.columns)]

    got, want = ordered(got), ordered(want)
    for c in got.columns:
        if c in floats:
            x = pd.to_numeric(got[c]).astype(float).to_numpy()
            y = pd.to_numeric(want[c]).astype(float).to_numpy()
            same = (np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= rel * np.maximum(1.0, np.abs(y)))
        else:
            same = ((got[c].isna() & want[c].isna()) | (got[c].astype(str) == want[c].astype(str))).to_numpy()
        n_bad = int((~same).sum())
        if n_bad and not (c in loose and n_bad <= loose_rows):
            i = int(np.argmax(~same))
            return f"{c}: {n_bad} rows differ, e.g. {got.iloc[i].to_dict()} vs {want.iloc[i].to_dict()}"
    return None


def loess_fit(x: np.ndarray, y: np.ndarray, span: float = 0.75) -> np.ndarray:
    """Fitted values at every x (NaN where undefined); plain numpy, any order."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    out = np.full(n, np.nan)
    if n == 0:
        return out
    q = max(1, int(np.floor(span * n)))
    for i in range(n):
        d = np.abs(x - x[i])
        h = np.sort(d)[q - 1]
        if h <= 0:
            continue
        u = d / h
        w = np.where(u < 1.0, (1.0 - u**3) ** 3, 0.0)
        pos = w > 0
        if pos.sum() < 3:
            continue
        dx = x[pos] - x[i]
        ww = w[pos]
        design = np.column_stack([np.ones_like(dx), dx, dx * dx])
        gram = design.T @ (design * ww[:, None])
        rhs = design.T @ (ww * y[pos])
        try:
            cond = np.linalg.cond(gram)
            if not np.isfinite(cond) or cond > 1e12:
                continue
            coef = np.linalg.solve(gram, rhs)
        except np.linalg.LinAlgError:
            continue
        out[i] = coef[0]
    return out
