"""L2-regularised logistic regression for a 0/1 label, with balanced class weights.

Churn features are few and strongly collinear (MRR and ARR, totals and their ratios). On such data
MLlib's L-BFGS takes many hundreds of passes and can hit its iteration limit, while Newton's method
takes about ten. Each pass is a Spark aggregation of the loss, its gradient and its Hessian, and
only those sums are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    exp,
    explode,
    expr,
    lit,
    when,
)

from holdfast.functions.arithmetic import as_double
from holdfast.functions.columns import double_literal, quoted
from holdfast.operators.classifiers import PROBABILITY
from holdfast.operators.preprocessing import (
    Preparation,
    Scaling,
    balanced_class_weights,
    class_counts,
)
from holdfast.operators.reshape import create_empty_df, create_local_df
from holdfast.runtime import materialize

MAX_ITERATIONS = 1_000
# Below this row count, task startup overhead exceeds the processing time.
_ROWS_PER_TASK = 50_000
# Convergence threshold for the step size. The remaining error is on the order of its square.
_STEP_TOLERANCE = 1e-3
# Smaller relative increases in loss are ignored, since floating-point sums depend on summation order.
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients for standardised features, together with the fitted preprocessing."""

    preparation: Preparation
    coefficients: Mapping[str, float]
    intercept: float

    def with_probability(self, df: DataFrame) -> DataFrame:
        means = self.preparation.scaling.means
        stddevs = self.preparation.scaling.deviations
        terms = [
            f"({quoted(name)} - {double_literal(means[name])}) * {double_literal(coefficient / stddevs[name])}"
            for name, coefficient in self.coefficients.items()
        ]
        # Written as a plain sum, dozens of terms would make the generated code exceed the JVM method size limit.
        terms_array = expr(
            f"array({', '.join([double_literal(self.intercept), *terms])})"
        )
        log_odds = aggregate(terms_array, lit(0.0), lambda acc, term: acc + term)
        return self.preparation.fill.apply(df).withColumn(
            PROBABILITY, 1 / (1 + exp(-log_odds))
        )


def model_to_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Serialise a model to rows: the intercept at ``position`` 0, then each feature with its preprocessing statistics."""
    schema = "position int, feature string, coefficient double, median double, mean double, deviation double"
    if model is None:
        return create_empty_df(spark, schema)
    medians = model.preparation.fill.medians
    scaling = model.preparation.scaling
    rows = [(0, None, model.intercept, None, None, None)]
    for position, (name, coefficient) in enumerate(model.coefficients.items(), start=1):
        rows.append(
            (
                position,
                name,
                coefficient,
                medians.get(name),
                scaling.means[name],
                scaling.deviations[name],
            )
        )
    return create_local_df(spark, rows, schema)


def model_from_table(table: DataFrame) -> LogisticModel | None:
    """Deserialise a model from the output of :func:`model_to_table`."""
    rows = sorted(table.select("position", "feature", "coefficient").collect())
    if not rows:
        return None
    coefficients = {row.feature: row.coefficient for row in rows[1:]}
    return LogisticModel(
        Preparation.from_table(table.filter("position > 0")),
        coefficients,
        rows[0].coefficient,
    )


def _pack_blocks(
    weighted_df: DataFrame, columns: Sequence[str], target: str, scaling: Scaling
) -> DataFrame:
    """Pack the label, weight, intercept term and standardised features into binary matrices to avoid per-pass conversion."""
    means = np.array([0, 0, 0, *[scaling.means[name] for name in columns]])
    stddevs = np.array([1, 1, 1, *[scaling.deviations[name] for name in columns]])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            yield pa.record_batch(
                {"block": [((matrix - means[:, None]) / stddevs[:, None]).tobytes()]}
            )

    input_df = weighted_df.select(
        target, "class_weight", lit(1.0).alias("_intercept"), *map(as_double, columns)
    )
    return materialize(input_df.mapInArrow(pack_batches, "block binary"))


def _log_loss(
    blocks: DataFrame, beta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted log loss, gradient and Hessian at ``beta``, summed over the packed blocks."""
    num_params = len(beta)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_params + num_params * num_params)
        for block in (block for batch in batches for block in batch["block"]):
            (label, weight), features = np.split(
                np.frombuffer(block.as_py()).reshape(num_params + 2, -1), [2]
            )
            log_odds = beta @ features
            softplus = np.logaddexp(0, log_odds)
            probability = np.exp(log_odds - softplus)
            scaled = features * np.sqrt(weight * probability * (1 - probability))
            loss = weight @ (softplus - label * log_odds)
            gradient = features @ (weight * (probability - label))
            sums += np.concatenate([[loss], gradient, (scaled @ scaled.T).ravel()])
        yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    grouped = blocks.mapInArrow(
        compute_partial_sums, "entry long, value double"
    ).groupBy("entry")
    sums = (
        grouped.agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")["value"]
        .to_numpy()
    )
    if not np.isfinite(sums).all():
        raise ValueError("the prepared features hold missing or infinite values")
    return (
        sums[0],
        sums[1 : num_params + 1],
        sums[num_params + 1 :].reshape(num_params, num_params),
    )


def _minimise(blocks: DataFrame, penalty: np.ndarray) -> np.ndarray:
    """Minimise the penalised loss using Newton's method with step halving.

    A small step alone does not imply convergence: an extreme outlier keeps steps small while its own
    log odds are still changing. The Hessian at 0 measures how much a step changes the log odds of all rows.
    """
    beta = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_objective = math.inf
    initial_hessian = None
    for _ in range(MAX_ITERATIONS):
        trial_beta = beta - step
        loss, gradient, hessian = _log_loss(blocks, trial_beta)
        if initial_hessian is None:
            initial_hessian = hessian
        objective = loss + penalty @ trial_beta**2 / 2
        if objective > best_objective * (1 + _LOSS_TOLERANCE):
            step = step / 2
            continue
        beta, best_objective = trial_beta, objective
        step = np.linalg.solve(hessian + np.diag(penalty), gradient + penalty * beta)
        if max(np.abs(step).max(), step @ initial_hessian @ step) < _STEP_TOLERANCE:
            return beta - step
    raise RuntimeError(f"the logistic fit did not converge in {MAX_ITERATIONS} passes")


def fit_logistic(
    train_df: DataFrame,
    columns: Sequence[str],
    target: str,
    preparation: Preparation | None = None,
) -> LogisticModel | None:
    """Minimise the class-weighted log loss plus half the sum of squared coefficients, excluding the intercept.

    Features are imputed and standardised first, reusing a fitted ``preparation`` if provided.
    Return None unless ``train_df`` contains both classes.
    """
    counts = class_counts(train_df, target)
    if not all(counts):
        return None
    preparation = preparation or Preparation.fit(train_df, columns)
    weighted_df = balanced_class_weights(
        preparation.fill.apply(train_df), target, counts
    )
    num_tasks = math.ceil(sum(counts) / _ROWS_PER_TASK)
    blocks = _pack_blocks(weighted_df, columns, target, preparation.scaling).coalesce(
        num_tasks
    )
    intercept, *coefficients = _minimise(
        blocks, np.array([0.0] + [1.0] * len(columns))
    ).tolist()
    return LogisticModel(
        preparation, dict(zip(columns, coefficients, strict=True)), intercept
    )


def coefficient_ranking(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return each feature's coefficient and odds ratio, ranked by magnitude and signed value with ties broken by name."""
    coefficients = model.coefficients if model else {}
    by_magnitude = sorted(
        coefficients, key=lambda name: (-abs(coefficients[name]), name)
    )
    by_value = sorted(coefficients, key=lambda name: (-coefficients[name], name))
    rows = [
        (
            name,
            coefficients[name],
            math.exp(coefficients[name]),
            rank,
            by_value.index(name) + 1,
        )
        for rank, name in enumerate(by_magnitude, start=1)
    ]
    schema = "feature string, coefficient double, odds_ratio double, size_rank int, signed_rank int"
    return create_local_df(spark, rows, schema)


def top_coefficients(
    spark: SparkSession, model: LogisticModel | None, largest: int = 15, ends: int = 10
) -> DataFrame:
    """Return the ``largest`` coefficients by magnitude and the ``ends`` highest and lowest, labelled in ``listed_as``."""
    ranking = coefficient_ranking(spark, model)
    conditions = {
        "largest": col("size_rank") <= largest,
        "highest": col("signed_rank") <= ends,
        "lowest": col("signed_rank") > (len(model.coefficients) if model else 0) - ends,
    }
    labels = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return ranking.select(explode(labels).alias("listed_as"), "*")
