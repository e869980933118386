"""Linear baseline model: ordinary least squares regression of log future value on the five features.

Each task reduces its partition to the R factor of a QR decomposition: seven rows with the same least-squares solution
as the whole partition. Factors are merged by the same reduction, so one pass covers every cross-validation fold.
Unlike the normal equations, QR stays accurate with extreme outliers, such as a barcode entered as a spend amount.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, lit

from worthcast.models.holdout import require_min_customers
from worthcast.operators.features import FEATURES, LABEL

_MATRIX_WIDTH = 1 + len(FEATURES) + 1
# A column's residual after projection onto earlier columns counts as rounding error up to this fraction of its norm.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, in unscaled feature units."""

    intercept: float
    coefficients: dict[str, float]

    def prediction(self) -> Column:
        """Return a column expression for the predicted log value."""
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``predicted_log`` and ``predicted_clv``."""
        return with_predicted_clv(
            customers.withColumn("predicted_log", self.prediction())
        )


class QRFactors(NamedTuple):
    """Sufficient statistics for a least-squares fit on ``size`` rows of (1, features, label).

    ``fit`` is the R factor of those rows. ``balanced`` is the R factor of the row-normalized matrix, which has the
    same linear dependencies among its columns but no outliers that could cause spurious collinearity.
    """

    size: int
    fit: np.ndarray
    balanced: np.ndarray


def with_predicted_clv(predictions: DataFrame) -> DataFrame:
    """Add ``predicted_clv`` by inverting the label's log transform, without clipping."""
    return predictions.withColumn("predicted_clv", expm1("predicted_log"))


def fit_least_squares(training: DataFrame) -> LinearModel:
    """Fit an ordinary least squares model on all of ``training``."""
    factors = factorize_groups(training, lit(0))
    require_min_customers(len(factors))
    return solve_least_squares(factors[0])


def factorize_groups(customers: DataFrame, group_key: Column) -> dict[int, QRFactors]:
    """Compute QR factors by a low-cardinality integer key. Collects one small row per partition and group."""

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_factors = defaultdict(list)
        for batch in batches:
            keys, *columns = (column.to_numpy() for column in batch.columns)
            for key in np.unique(keys).tolist():
                rows = np.column_stack(columns)[keys == key]
                balanced = rows / np.abs(rows[:, :-1]).max(axis=1, keepdims=True)
                running_factors[key] = [
                    merge_factors(
                        [*running_factors[key], QRFactors(len(rows), rows, balanced)]
                    )
                ]
        for key, [(size, fit, balanced)] in running_factors.items():
            yield pa.record_batch(
                {
                    "key": [key],
                    "size": [size],
                    "fit": [fit.ravel()],
                    "balanced": [balanced.ravel()],
                }
            )

    design_df = customers.select(
        group_key.alias("key"), lit(1.0).alias("one"), *FEATURES, LABEL
    )
    factors_df = design_df.mapInArrow(
        factorize_partition,
        "key bigint, size bigint, fit array<double>, balanced array<double>",
    )
    partial_factors = defaultdict(list)
    for key, size, *matrices in factors_df.collect():
        partial_factors[key].append(
            QRFactors(
                size, *(np.reshape(matrix, (-1, _MATRIX_WIDTH)) for matrix in matrices)
            )
        )
    return {key: merge_factors(factors) for key, factors in partial_factors.items()}


def merge_factors(partial_factors: Iterable[QRFactors]) -> QRFactors:
    """Merge the QR factors of several sets of rows into the factors of their union."""
    sizes, *stacks = zip(*partial_factors, strict=True)
    return QRFactors(
        sum(sizes),
        *(_triangularize(np.vstack(stack), _MATRIX_WIDTH)[0] for stack in stacks)
    )


def solve_least_squares(factors: QRFactors) -> LinearModel:
    """Solve for the least-squares model. Features that are constant or collinear with earlier ones get zero weight."""
    selected_columns = [0]
    if _is_linearly_independent(factors.balanced, selected_columns, _MATRIX_WIDTH - 1):
        for column in range(1, _MATRIX_WIDTH - 1):
            selected_columns += [column] * _is_linearly_independent(
                factors.balanced, selected_columns, column
            )
    r_factor, pivots = _triangularize(
        factors.fit[:, [*selected_columns, -1]], len(selected_columns)
    )
    weights = np.zeros(_MATRIX_WIDTH - 1)
    for row, pivot in zip(r_factor[::-1], pivots[::-1], strict=True):
        weights[selected_columns[pivot]] = (
            row[-1] - row[:-1] @ weights[selected_columns]
        ) / row[pivot]
    return LinearModel(
        float(weights[0]), dict(zip(FEATURES, weights[1:].tolist(), strict=True))
    )


def _is_linearly_independent(
    matrix: np.ndarray, selected_columns: list[int], column: int
) -> bool:
    residual = np.linalg.qr(matrix[:, [*selected_columns, column]], mode="r")[
        len(selected_columns) :, -1
    ]
    return bool(
        np.linalg.norm(residual) > _RANK_TOLERANCE * np.linalg.norm(matrix[:, column])
    )


def _triangularize(
    matrix: np.ndarray, num_columns: int
) -> tuple[np.ndarray, list[int]]:
    """Run Householder QR on the first ``num_columns`` columns; return the R factor and each row's pivot column.

    Every reflection pivots on the largest remaining entry, which keeps small rows accurate alongside very large ones.
    """
    matrix, pivots = np.array(matrix, float), []
    for step in range(min(len(matrix), num_columns)):
        submatrix = matrix[step:]
        row, column = divmod(
            int(np.abs(submatrix[:, :num_columns]).argmax()), num_columns
        )
        if not submatrix[row, column]:
            break
        submatrix[[0, row]] = submatrix[[row, 0]]
        reflector = submatrix[:, column] / submatrix[0, column]
        reflector[0] += np.linalg.norm(reflector)
        submatrix -= np.outer(
            reflector, 2 / (reflector @ reflector) * (reflector @ submatrix)
        )
        submatrix[1:, column] = 0
        pivots.append(column)
    return matrix[: len(pivots)], pivots
