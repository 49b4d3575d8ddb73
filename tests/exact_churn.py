"""Exact single-node reference implementation of the churn model."""

import numpy as np
import pandas as pd

from watchmill.models.churn_features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def exact_probabilities(train_df: pd.DataFrame, users_df: pd.DataFrame) -> np.ndarray:
    """Return churn probabilities from a logistic regression solved exactly with Newton's method."""
    numeric_df = train_df[list(NUMERIC_FEATURES)].astype(float)
    mean = numeric_df.mean()
    std = numeric_df.std(ddof=0).where(numeric_df.nunique() > 1, 1)

    def encode_features(df: pd.DataFrame) -> np.ndarray:
        scaled = (df[list(NUMERIC_FEATURES)].astype(float) - mean) / std
        one_hot = [
            df[name] == v
            for name in CATEGORICAL_FEATURES
            for v in train_df[name].unique()
        ]
        return np.column_stack([np.ones(len(df)), scaled, *one_hot])

    x = encode_features(train_df)
    y = train_df.churn.to_numpy()
    sample_weight = len(y) / (2 * np.bincount(y)[y])
    l2_penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (sample_weight * p * (1 - p))[:, None]) + l2_penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (sample_weight * (p - y)) + l2_penalty @ beta
        )
    return 1 / (1 + np.exp(-encode_features(users_df) @ beta))
