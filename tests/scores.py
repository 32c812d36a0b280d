"""Forecast evaluation metrics, computed without Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def compute_log_loss(labels: pd.Series, probabilities: pd.Series) -> float:
    return -np.log(
        np.maximum(np.where(labels == 1, probabilities, 1 - probabilities), 1e-15)
    ).mean()
