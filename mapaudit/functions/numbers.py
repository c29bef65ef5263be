"""Shortest round-trip decimal text of doubles, computed on Arrow batches.

Kept free of package imports so executors receive it by value.
"""

import numpy as np
import pandas as pd


def shortest_decimal_series(values: pd.Series) -> pd.Series:
    """Plain decimal with the fewest digits that reads back as the same double.

    At least one decimal is kept (3.0); NaN gives 'NaN'. Nulls arrive as NaN,
    so callers keep nulls out.
    """
    def text(x):
        if np.isnan(x):
            return "NaN"
        if np.isinf(x):
            return "Infinity" if x > 0 else "-Infinity"
        return np.format_float_positional(x, unique=True, trim="0")
    return pd.Series([text(float(v)) for v in values], dtype=object)
