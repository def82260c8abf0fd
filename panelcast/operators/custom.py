"""User-supplied series functions, applied per series with Arrow-batched pandas.

A series function takes a pandas DataFrame of consecutive rows of one series
(in series order) and returns a Series of the same length. It must be causal
with a bounded look-back: its value at a row may depend only on that row and
at most ``lookback`` rows before it. It then runs per block of the block
layout (at most ``block_rows + lookback`` rows), never on a whole series at
once, so a hot key does not land in one task; the halo rows give it the
history it needs and are dropped from its output.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelcast.operators import series as S
from panelcast.operators.indicators import ORDER


def apply_series_function(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.Series],
    out: str,
    lookback: int,
    order: Sequence[str] = ORDER,
    time_col: str = "Date",
    block_rows: int = S.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add column ``out`` (double) = ``fn`` applied to every series of ``keys``."""
    keys = list(keys)
    d = S.number_rows(df, keys, order, time_col)
    d = S.with_blocks(d, block_rows=max(block_rows, lookback), halo_rows=lookback)
    schema = T.StructType([*d.schema.fields, T.StructField(out, T.DoubleType())])
    rn, halo = S.RN, S.HALO

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(rn, kind="stable").reset_index(drop=True)
        pdf[out] = pd.Series(fn(pdf), index=pdf.index).astype("float64")
        return pdf[~pdf[halo]]

    res = d.groupBy(*keys, S.BLOCK).applyInPandas(run, schema)
    return S.drop_halo(res).drop(S.RN, S.N)


def momentum(periods: int = 10) -> Callable[[pd.DataFrame], pd.Series]:
    """Example series function: relative close change over ``periods`` rows."""

    def fn(pdf: pd.DataFrame) -> pd.Series:
        return pdf["Close"] / pdf["Close"].shift(periods) - 1.0

    return fn


# Functions of this module travel to Python workers by value, so workers need
# no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
