"""L2-regularised logistic regression using Newton's method.

The intercept is penalised like any other coefficient (Fan et al., 2008), which MLlib's estimator
does not support. Newton's method also suits distributed training: it needs about ten passes over
the data where first-order methods need hundreds, and all fits in a batch share those passes.

Only the most frequent indicators use a dense matrix and a full Hessian. The rest are aggregated by
code and use only the Hessian diagonal, with L-BFGS updates approximating the missing terms.
Coefficients of a very high-cardinality feature are solved inside Spark tasks, and the resulting
model is stored as a DataFrame.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from foldwise.functions.arrays import from_matrix
from foldwise.models.base import (
    ACCURACY_SCHEMA,
    Classifier,
    Fit,
    accuracy_columns,
    require,
)
from foldwise.models.blocks import (
    NO_FOLD,
    Block,
    Blocks,
    DistributedBlocks,
    split_evenly,
)
from foldwise.models.elimination import Elimination
from foldwise.models.linear import LinearModel, WideLinearModel
from foldwise.models.training_set import TrainingSet
from foldwise.operators.encoding import CODES, OneHotEncoder

# Maximum number of Hessian entries per aggregation, across all fits in a batch.
HESSIAN_ENTRIES = 2**22

# Maximum number of coefficients covered by the full Hessian.
DENSE_COLUMNS = 128

# Coefficients of features with more indicators than this stay distributed in Spark.
WIDE_FEATURE = 2**13

MAX_ITERATIONS = 500

# Newton's method converges quadratically, so the remaining error is about the last step squared.
# Without the full Hessian, the same accuracy requires a much tighter tolerance.
STEP_TOLERANCE = 1e-5
QUASI_NEWTON_TOLERANCE = 1e-7

_LBFGS_HISTORY_SIZE = 10

_WEIGHT_SCHEMA = pa.schema({"fit_no": pa.int64(), "weights": pa.list_(pa.float64())})
_COEFFICIENT_SCHEMA = pa.schema(
    {"fit_no": pa.int64(), "slot": pa.int64(), "coefficient": pa.float64()}
)


@dataclass(frozen=True)
class _Design:
    """Builds a block's design matrix for the `dense` coefficients, with the intercept last."""

    size: int
    dense: np.ndarray
    is_one_hot: bool

    @classmethod
    def of_indicators(cls, blocks: Blocks, size: int) -> "_Design":
        if size <= DENSE_COLUMNS:
            return cls(size, np.arange(size), True)

        def count_rows_by_code(block: Block) -> np.ndarray:
            return _sum_by_code(block, block.fitted(NO_FOLD).sum(axis=0), size)

        codes_by_frequency = np.argsort(
            -blocks.total(count_rows_by_code, (size,))[:-1], kind="stable"
        )
        return cls(
            size, np.append(codes_by_frequency[: DENSE_COLUMNS - 1], size - 1), True
        )

    @property
    def is_complete(self) -> bool:
        return len(self.dense) == self.size

    def matrix(self, block: Block) -> np.ndarray:
        if not self.is_one_hot:
            return np.c_[block.codes, np.ones(len(block))]
        column_by_code = np.full(self.size, -1)
        matrix = np.zeros((len(block), len(self.dense)))
        column_by_code[self.dense] = np.arange(len(self.dense))
        np.put_along_axis(matrix, column_by_code[block.codes], 1.0, axis=1)
        matrix[:, -1] = 1.0
        return matrix


@dataclass(frozen=True)
class LogisticRegression(Classifier):
    """Minimises half the sum of squared coefficients plus `c` times the weighted log loss.

    With `class_weight='balanced'`, both classes have equal total weight in the training rows; with
    'none', every row has weight 1. Features are not rescaled.
    """

    c: float = 1.0
    class_weight: str = "none"

    def __post_init__(self) -> None:
        require(self.c > 0, "c must be positive")
        require(
            self.class_weight in ("balanced", "none"),
            "class_weight is 'balanced' or 'none'",
        )

    @classmethod
    def fit_many(
        cls, training: TrainingSet, fits: Sequence[Fit]
    ) -> LinearModel | WideLinearModel:
        size = _count_coefficients(training)
        if max(map(len, training.encoder.slots)) > WIDE_FEATURE:
            return _fit_wide(training, fits)

        def fit_batch(blocks: Blocks, batch: dict[int, Fit]) -> dict:
            design = _Design.of_indicators(blocks, size)
            weights = _minimise(blocks, design, list(batch.values()))
            return {"fit_no": list(batch), "weights": from_matrix(weights)}

        rows = training.table.run(
            fit_batch, _batch_fits(training, fits, size), _WEIGHT_SCHEMA
        ).collect()
        return LinearModel(training.encoder, [row.weights for row in sorted(rows)])

    @classmethod
    def held_out_accuracy(cls, training: TrainingSet, fits: Sequence[Fit]) -> DataFrame:
        size = _count_coefficients(training)

        def evaluate_batch(blocks: Blocks, batch: dict[int, Fit]) -> dict:
            design = _Design.of_indicators(blocks, size)
            weights = _minimise(blocks, design, list(batch.values()))
            folds = {fit_no: fit.held_out for fit_no, fit in batch.items()}
            return accuracy_columns(
                blocks, folds, lambda block: _margins(weights, block) > 0
            )

        return training.table.run(
            evaluate_batch, _batch_fits(training, fits, size), ACCURACY_SCHEMA
        )

    def fit_vectors(
        self, df: DataFrame, vector_col: str, label_col: str, n_features: int
    ) -> list[float]:
        """Fit dense vectors of length `n_features` and return the coefficients, intercept last.

        These rows do not repeat, so they are not shuffled and each iteration scans them once.
        """
        label = col(label_col).cast("long")
        train_df = df.select(
            col(vector_col).alias(CODES),
            array(1 - label).alias("negatives"),
            array(label).alias("positives"),
        )
        design = _Design(n_features + 1, np.arange(n_features + 1), is_one_hot=False)
        return _minimise(DistributedBlocks(train_df), design, [Fit(self)])[0].tolist()


def _fit_wide(training: TrainingSet, fits: Sequence[Fit]) -> WideLinearModel:
    """Optimise the shared coefficients, solving for the optimal local ones at each iteration."""
    encoder = training.encoder
    elimination, table = training.shared(
        "elimination", partial(Elimination.lay_out, training)
    )
    shared_slots = elimination.shared_slots()
    low_cardinality_slots = [
        slots
        for feature, slots in zip(encoder.features, encoder.slots)
        if feature.is_listed
    ]
    dense_indices = shared_slots.searchsorted(
        np.concatenate([*low_cardinality_slots, elimination.crowded])[
            : DENSE_COLUMNS - 1
        ]
    )
    design = _Design(
        len(shared_slots),
        np.append(dense_indices, len(shared_slots) - 1),
        is_one_hot=True,
    )

    def fit_one(blocks: DistributedBlocks, fit_no: int) -> DataFrame:
        fit = fits[fit_no]
        derivatives_fn = partial(_compute_shared_derivatives, elimination)
        weights = _minimise(blocks, design, [fit], derivatives_fn)
        costs = _compute_class_costs(blocks, [fit])

        def to_record_batch(slots: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                [np.full(len(slots), fit_no), slots, values], _COEFFICIENT_SCHEMA
            )

        def solve_local_coefficients(keyed_blocks):
            for shared, local in (
                elimination.split(block) for _, block in keyed_blocks
            ):
                counts = shared.fitted(fit.held_out) * costs.T
                yield to_record_batch(
                    local.slots, local.solve(_margins(weights, shared)[0], counts)
                )

        shared_df = blocks.spark.createDataFrame(
            pa.table(to_record_batch(shared_slots, weights[0]))
        )
        return blocks.map(solve_local_coefficients, shared_df.schema.toDDL()).union(
            shared_df
        )

    coefficients_df = table.run(fit_one, range(len(fits)), _COEFFICIENT_SCHEMA)
    return WideLinearModel(encoder, coefficients_df, len(fits))


def _batch_fits(
    training: TrainingSet, fits: Sequence[Fit], size: int
) -> list[dict[int, Fit]]:
    indexed_fits = list(enumerate(fits))
    max_batch_size = HESSIAN_ENTRIES // (size * min(size, DENSE_COLUMNS))
    batches = split_evenly(
        indexed_fits, training.table.parallel_batches, max_batch_size
    )
    return list(map(dict, batches))


def _count_coefficients(training: TrainingSet) -> int:
    """Count the coefficients. The intercept uses the slot of the code that sets no indicator."""
    require(
        isinstance(training.encoder, OneHotEncoder),
        "A linear model needs one-hot codes",
    )
    return training.encoder.n_codes


def _margins(weights: np.ndarray, block: Block) -> np.ndarray:
    """Return the margins, indexed by fit and one-hot pattern."""
    weights_by_code = np.pad(weights[:, :-1], [(0, 0), (0, 1)])
    return sum((weights_by_code[:, codes] for codes in block.codes.T), weights[:, -1:])


def _sum_by_code(block: Block, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(block.codes.ravel(), values.repeat(block.codes.shape[1]), size)


def _minimise(
    blocks: Blocks,
    design: _Design,
    fits: Sequence[Fit],
    derivatives_fn: Callable | None = None,
) -> np.ndarray:
    """Solve for each fit's coefficients, halving and retrying steps that increase the objective."""
    folds = np.array([fit.held_out for fit in fits])
    size = design.size
    costs = _compute_class_costs(blocks, fits)
    weights, prev_gradient, step = np.zeros((3, len(fits), size))
    best_objective = np.full(len(fits), np.inf)
    history = deque(maxlen=0 if design.is_complete else _LBFGS_HISTORY_SIZE)
    tolerance = STEP_TOLERANCE if design.is_complete else QUASI_NEWTON_TOLERANCE
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        evaluate_block = partial(
            derivatives_fn or _compute_derivatives, design, folds, costs, trial_weights
        )
        sums = blocks.total(
            evaluate_block, (len(fits), 1 + 2 * size + len(design.dense) ** 2)
        )
        loss, gradient, diagonal, hessian = np.split(
            sums, [1, 1 + size, 1 + 2 * size], axis=1
        )
        objective = loss[:, 0] + (trial_weights**2).sum(axis=1) / 2
        gradient = gradient + trial_weights
        history.append((step, gradient - prev_gradient))
        next_step = _newton_step(design, gradient, diagonal, hessian, history)

        improved = (objective <= best_objective * (1 + 1e-12))[:, None]
        weights = np.where(improved, trial_weights, weights)
        prev_gradient = np.where(improved, gradient, prev_gradient)
        best_objective = np.where(improved[:, 0], objective, best_objective)
        step = np.where(improved, next_step, step / 2)
        # Floating-point error in sums over many rows limits how small the step can get.
        if (abs(step).max(axis=1) < tolerance + 1e-15 * best_objective).all():
            return weights + step
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_ITERATIONS} steps"
    )


def _newton_step(
    design: _Design,
    gradient: np.ndarray,
    diagonal: np.ndarray,
    hessian: np.ndarray,
    history: deque,
) -> np.ndarray:
    """Compute the Newton step from the available Hessian entries, with L-BFGS corrections."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * right).sum(axis=1, keepdims=True)

    step = -gradient
    corrections = []
    n_dense = len(design.dense)
    for weight_delta, grad_delta in reversed(history):
        scaled_delta = weight_delta / np.where(
            dot(weight_delta, grad_delta) > 1e-20, dot(weight_delta, grad_delta), np.inf
        )
        alpha = dot(scaled_delta, step)
        step = step - alpha * grad_delta
        corrections.append((alpha * weight_delta, scaled_delta, grad_delta))
    regularised_hessian = hessian.reshape(-1, n_dense, n_dense) + np.eye(n_dense)
    dense_step = np.linalg.solve(regularised_hessian, step[:, design.dense, None])[
        :, :, 0
    ]
    step = step / (diagonal + 1)
    step[:, design.dense] = dense_step
    for correction, scaled_delta, grad_delta in reversed(corrections):
        step = step + correction - dot(grad_delta, step) * scaled_delta
    return step


def _compute_class_costs(blocks: Blocks, fits: Sequence[Fit]) -> np.ndarray:
    """Return the per-row loss multiplier for each fit and class."""
    weights = np.ones((len(fits), 2))
    balanced_fits = [
        fit_no
        for fit_no, fit in enumerate(fits)
        if fit.classifier.class_weight != "none"
    ]
    if balanced_fits:
        folds = np.array([fits[fit_no].held_out for fit_no in balanced_fits])
        class_counts = blocks.total(
            lambda block: block.fitted(folds).sum(axis=2), (2, len(folds))
        )
        n_classes = np.count_nonzero(class_counts, axis=0)
        weights[balanced_fits] = (
            class_counts.sum(axis=0) / np.maximum(n_classes * class_counts, 1)
        ).T
    return weights * [[fit.classifier.c] for fit in fits]


def _compute_derivatives(
    design: _Design,
    folds: np.ndarray,
    costs: np.ndarray,
    weights: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Return a block's loss, gradient, Hessian diagonal and dense Hessian, concatenated per fit."""
    matrix, sums = design.matrix(block), []
    margins = weights @ matrix.T if design.is_complete else _margins(weights, block)
    for fold, cost, margin in zip(folds, costs, margins):
        negatives, positives = block.fitted(fold) * cost[:, None]
        loss_if_0 = np.logaddexp(0, margin)
        loss_if_1 = np.logaddexp(0, -margin)
        prob_0 = np.exp(-loss_if_0)
        prob_1 = np.exp(-loss_if_1)
        margin_gradient = negatives * prob_1 - positives * prob_0
        curvature = (negatives + positives) * prob_0 * prob_1
        code_sums = np.zeros((2, design.size))
        if not design.is_complete:
            code_sums[:] = [
                _sum_by_code(block, derivative, design.size)
                for derivative in (margin_gradient, curvature)
            ]
        code_sums[0, design.dense] = margin_gradient @ matrix
        loss = negatives @ loss_if_0 + positives @ loss_if_1
        sums.append(
            np.concatenate([loss, code_sums, matrix.T * curvature @ matrix], axis=None)
        )
    return np.array(sums)


def _compute_shared_derivatives(
    elimination: Elimination,
    design: _Design,
    folds: np.ndarray,
    costs: np.ndarray,
    weights: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Like `_compute_derivatives`, but for one fit and with respect to its shared coefficients.

    The local coefficients are set to their optimum, where their gradient is zero. They still affect
    the curvature, so the reduced Hessian is the Schur complement.
    """
    block, local = elimination.split(block)
    margin = _margins(weights, block)[0]
    counts = block.fitted(folds[0]) * costs.T
    local_weights = local.solve(margin, counts)
    margin[local.rows] += local_weights[local.category]

    losses = np.logaddexp(0, [margin, -margin])
    (negatives, positives), (prob_0, prob_1) = counts, np.exp(-losses)
    margin_gradient = negatives * prob_1 - positives * prob_0
    curvature = (negatives + positives) * prob_0 * prob_1
    matrix = design.matrix(block)
    local_curvature = 1 + local.sums(curvature[local.rows])
    weighted_matrix = matrix.T * curvature
    coupling = np.array([local.sums(column[local.rows]) for column in weighted_matrix])
    hessian = weighted_matrix @ matrix - coupling / local_curvature @ coupling.T
    curvature[local.rows] *= 1 - curvature[local.rows] / local_curvature[local.category]
    code_sums = [
        _sum_by_code(block, derivative, design.size)
        for derivative in (margin_gradient, curvature)
    ]
    code_sums[0][-1] = margin_gradient.sum()
    return np.concatenate(
        [
            (counts * losses).sum() + local_weights @ local_weights / 2,
            *code_sums,
            hessian,
        ],
        axis=None,
    )
