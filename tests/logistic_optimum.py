"""NumPy reference implementation of logistic regression, used to validate fitted models."""

from __future__ import annotations

import numpy as np
import pandas as pd


def design_matrix(train_pdf: pd.DataFrame, pdf: pd.DataFrame) -> np.ndarray:
    """Impute and standardise ``pdf`` using statistics from ``train_pdf``, and prepend an intercept column."""
    medians = train_pdf.median().fillna(0)
    imputed_pdf = train_pdf.fillna(medians)
    stddevs = imputed_pdf.std(ddof=0).where(imputed_pdf.nunique() > 1, 1)
    return np.column_stack(
        [np.ones(len(pdf)), (pdf.fillna(medians) - imputed_pdf.mean()) / stddevs]
    )


def probabilities(design: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(design @ beta / 2)) / 2


def gradient(design: np.ndarray, labels: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Return the gradient of the class-weighted, L2-regularised log loss, which is zero only at the optimum."""
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    return (
        design.T @ (weights * (probabilities(design, beta) - labels))
        + np.r_[0, beta[1:]]
    )


def implied_beta(
    design: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Recover the coefficients from the zero-gradient condition, given the optimum's probabilities ``probs``."""
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    coefficients = design[:, 1:].T @ (weights * (labels - probs))
    ref_row = np.abs(probs - 0.5).argmin()
    return np.r_[
        np.log(probs[ref_row] / (1 - probs[ref_row]))
        - design[ref_row, 1:] @ coefficients,
        coefficients,
    ]
