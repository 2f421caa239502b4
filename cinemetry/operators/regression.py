"""Ridge regression on a small number of features, fitted in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label: Column, l2_penalty: float = 1.0
) -> Column:
    """Fit a linear model of ``label`` on the non-null ``feature_cols`` and return the prediction expression.

    Only the sums of products are collected to the driver. ``l2_penalty`` shrinks the weights toward zero, so
    the system is solvable even with constant features, duplicate features or an empty training set.
    """
    features = [col(name) for name in feature_cols]
    products = [
        array(*[F.sum(left * right) for right in (*features, label)])
        for left in features
    ]
    sums = np.nan_to_num(np.array(df.agg(*products).first(), dtype=float))
    weights = np.linalg.solve(
        sums[:, :-1] + l2_penalty * np.eye(len(features)), sums[:, -1]
    )
    return sum(
        float(weight) * feature
        for weight, feature in zip(weights, features, strict=True)
    )
