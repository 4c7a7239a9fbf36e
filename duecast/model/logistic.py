"""L2-regularised logistic regression on one-hot encoded features.

Each model minimises ``c`` times the summed log loss plus half the sum of squared weights, excluding
the intercept. Features are not rescaled and classes are not reweighted.

Rare categories make this problem ill-conditioned: MLlib's L-BFGS needs a hundred or more passes
over the data per model, its line search can fail when many categories occur only once, and
cross-validation needs fifty models. This module aggregates the derivatives of all models in a
single Spark pass, and Newton's method converges in about ten passes.

The Hessian is stored as a dense matrix only for the ``MAX_DENSE_SLOTS`` most frequent indicators.
If there are more, additional passes refine each step using the conjugate gradient method.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from duecast.model.design import DesignMatrix

MAX_DENSE_SLOTS = 192
MAX_NUMBERS_PER_TASK = 4_000_000
MAX_NEWTON_STEPS = 100
MAX_REFINEMENTS = 200

# Newton's method takes a final step once the objective's predicted relative decrease is below this.
TOLERANCE = 1e-7

# A linear map applied to one vector per model.
LinearMap = Callable[[np.ndarray], np.ndarray]


class NotConvergedError(RuntimeError):
    """Raised when a model does not converge within ``MAX_NEWTON_STEPS``."""


class FitSpec(NamedTuple):
    """The inverse regularisation strength and training groups for one model."""

    c: float
    groups: Sequence[int]


class Evaluation(NamedTuple):
    """A model's confusion matrix counts and summed log loss on an evaluation set."""

    tp: float
    fp: float
    fn: float
    tn: float
    loss: float

    @property
    def n_rows(self) -> float:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def accuracy(self) -> float:
        return (self.tp + self.tn) / self.n_rows

    @property
    def log_loss(self) -> float:
        return self.loss / self.n_rows

    @property
    def f1(self) -> float:
        return 2 * self.tp / (2 * self.tp + self.fp + self.fn) if self.tp else 0.0


def fit_weights(
    design: DesignMatrix, spec: FitSpec, start: np.ndarray | None = None
) -> np.ndarray:
    """Fit one weight per slot, intercept last. The training groups must contain both classes."""
    start = _base_rate_weights(design, spec) if start is None else start
    return _minimize_newton(design, [spec], np.array([start]), _dense_slots(design))[0]


def fit_and_evaluate(
    design: DesignMatrix, specs: Sequence[FitSpec], test_groups: Sequence[int]
) -> Iterator[tuple[np.ndarray, Evaluation]]:
    """Yield each spec's fitted weights and evaluation on the corresponding ``test_groups`` entry.

    Models are trained in batches sized by ``MAX_NUMBERS_PER_TASK``. Later batches warm-start from
    the last model fitted on the same groups, so order ``specs`` by regularisation strength.
    """

    def compute_metrics(slots, logits, rows, positives):
        negatives = rows - positives
        pred_positive = logits > 0
        counts = (
            positives * pred_positive,
            negatives * pred_positive,
            positives * ~pred_positive,
        )
        loss = rows * np.logaddexp(0, logits) - positives * logits
        return np.stack([*counts, negatives * ~pred_positive, loss]).sum(axis=1).T

    dense_slots = _dense_slots(design)
    batch_size = max(
        MAX_NUMBERS_PER_TASK // (len(dense_slots) ** 2 + 2 * design.n_slots), 1
    )
    warm_starts = {}
    for batch, batch_test_groups in zip(
        batched(specs, batch_size), batched(test_groups, batch_size)
    ):
        initial_weights = [
            warm_starts.get(tuple(spec.groups), _base_rate_weights(design, spec))
            for spec in batch
        ]
        models = _minimize_newton(design, batch, np.array(initial_weights), dense_slots)
        warm_starts |= {
            tuple(spec.groups): model.copy() for spec, model in zip(batch, models)
        }
        totals = design.total(
            compute_metrics, models, [[group] for group in batch_test_groups]
        )
        yield from zip(
            models, map(Evaluation._make, totals.reshape(len(batch), -1).tolist())
        )


def _dense_slots(design: DesignMatrix) -> np.ndarray:
    return np.array([*design.most_frequent_slots(MAX_DENSE_SLOTS), design.n_slots])


def _base_rate_weights(design: DesignMatrix, spec: FitSpec) -> np.ndarray:
    """Return the weights of an intercept-only model that predicts the base rate."""
    negatives, positives = design.label_counts(spec.groups)
    return np.append(np.zeros(design.n_slots), math.log(positives / negatives))


def _minimize_newton(
    design: DesignMatrix,
    specs: Sequence[FitSpec],
    weights: np.ndarray,
    dense_slots: np.ndarray,
) -> np.ndarray:
    """Run Newton's method with step halving, updating all unconverged models in each pass.

    A model converges when the decrease predicted by a fully solved step, or a gradient-based bound
    on it, is within tolerance. A truncated conjugate gradient step is applied but never used to
    test convergence.
    """
    c_values = np.array([spec.c for spec in specs])
    penalties = np.outer(1 / c_values, [1] * design.n_slots + [0])
    steps = np.zeros_like(weights)
    best_objective = np.full(len(specs), np.inf)
    active = np.arange(len(specs))

    for _ in range(MAX_NEWTON_STEPS):
        trial = weights[active] - steps[active]
        penalty = penalties[active]
        groups = [specs[i].groups for i in active]
        loss, loss_gradient, diagonal, block = _loss_derivatives(
            design, trial, groups, dense_slots
        )
        objective = loss + (penalty * trial**2).sum(axis=1) / 2
        gradient = loss_gradient + penalty * trial

        # Each feature's indicators are collinear with the intercept. On billions of rows a weak
        # penalty leaves the system numerically singular, so add a small jitter to the diagonal.
        ridge = penalty + 1e-10 * (diagonal + 1)
        preconditioner = _block_inverse(diagonal, block, ridge, dense_slots)
        if len(dense_slots) > design.n_slots:
            step, is_solved = preconditioner(gradient), True
        else:
            hessian = _make_hessian_operator(design, trial, groups, ridge)
            step, is_solved = _conjugate_gradients(hessian, preconditioner, gradient)

        improved = objective <= best_objective[active]
        weights[active[improved]], best_objective[active[improved]] = (
            trial[improved],
            objective[improved],
        )
        steps[active] = np.where(improved[:, None], step, steps[active] / 2)
        predicted_decrease = (gradient * step).sum(axis=1) / 2
        optimality_gap = np.where(
            is_solved,
            predicted_decrease,
            _max_objective_decrease(gradient, diagonal, c_values[active]),
        )
        converged = improved & (optimality_gap <= TOLERANCE * objective)
        weights[active[converged]] -= step[converged]
        active = active[~converged]
        if not active.size:
            return weights
    raise NotConvergedError(
        f"{len(active)} of {len(specs)} models had not converged after {MAX_NEWTON_STEPS} steps"
    )


def _max_objective_decrease(
    gradient: np.ndarray, diagonal: np.ndarray, c_values: np.ndarray
) -> np.ndarray:
    """Bound the objective decrease, using only the L2 curvature for non-intercept weights."""
    intercept_step = gradient[:, -1:] / diagonal[:, -1:]
    residual = gradient[:, :-1] - diagonal[:, :-1] * intercept_step
    return (
        c_values * (residual**2).sum(axis=1) + gradient[:, -1] * intercept_step[:, 0]
    ) / 2


def _loss_derivatives(
    design: DesignMatrix,
    weights: np.ndarray,
    groups: Sequence[Sequence[int]],
    dense_slots: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each model's log loss, gradient, Hessian diagonal and dense Hessian block."""
    n_models, n_weights = weights.shape
    sum_by_slot = _make_slot_aggregator(n_weights)
    block_index = np.full(n_weights, len(dense_slots))
    block_index[dense_slots] = range(len(dense_slots))

    def compute_derivatives(slots, logits, rows, positives):
        softplus = np.logaddexp(0, logits)
        probability = np.exp(logits - softplus)
        variance = rows * probability * (1 - probability)
        loss = (rows * softplus - positives * logits).sum(axis=0)
        gradient = sum_by_slot(slots, rows * probability - positives)

        # Slots outside the dense block map to an extra trailing column, which is then dropped.
        indicators = np.zeros((len(slots), len(dense_slots) + 1))
        np.put_along_axis(indicators, block_index[slots], 1, axis=1)
        indicators = indicators[:, :-1]
        indicators[:, -1] = 1
        block = [variance[mask].T @ indicators[mask] for mask in indicators.T > 0]
        return np.column_stack([loss, gradient, sum_by_slot(slots, variance), *block])

    total = design.total(compute_derivatives, weights, groups).reshape(n_models, -1)
    loss, gradient, diagonal, block = np.split(
        total, [1, 1 + n_weights, 1 + 2 * n_weights], axis=1
    )
    return (
        loss.ravel(),
        gradient,
        diagonal,
        block.reshape(n_models, len(dense_slots), len(dense_slots)),
    )


def _make_hessian_operator(
    design: DesignMatrix,
    weights: np.ndarray,
    groups: Sequence[Sequence[int]],
    ridge: np.ndarray,
) -> LinearMap:
    """Return a matrix-free operator computing each model's Hessian-vector product in one pass."""
    sum_by_slot = _make_slot_aggregator(weights.shape[1])

    def compute_partial_product(slots, logits_and_deltas, rows, positives):
        logits, deltas = np.hsplit(logits_and_deltas, 2)
        variance = np.hsplit(rows, 2)[0] * (1 - np.tanh(logits / 2) ** 2) / 4
        return sum_by_slot(slots, variance * deltas)

    def matvec(vectors: np.ndarray) -> np.ndarray:
        total = design.total(
            compute_partial_product, np.vstack([weights, vectors]), [*groups, *groups]
        )
        return total.reshape(vectors.shape) + ridge * vectors

    return matvec


def _make_slot_aggregator(
    n_weights: int,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a task closure that adds each pattern's value to its slots and to the intercept."""

    def sum_by_slot(slots, values):
        indices = slots.astype(np.intp).ravel()
        n_features = slots.shape[1]
        sums = np.array(
            [np.bincount(indices, x.repeat(n_features), n_weights) for x in values.T]
        )
        sums[:, -1] = values.sum(axis=0)
        return sums

    return sum_by_slot


def _block_inverse(
    diagonal: np.ndarray, block: np.ndarray, ridge: np.ndarray, dense_slots: np.ndarray
) -> LinearMap:
    """Return an inverse Hessian operator with a diagonal approximation outside the dense block."""
    matrices = block + ridge[:, dense_slots, None] * np.eye(len(dense_slots))

    def matvec(vectors: np.ndarray) -> np.ndarray:
        result = vectors / (diagonal + ridge)
        # Solving for one vector is single-threaded. Inverting the matrices would use OpenBLAS's
        # thread pool, which can deadlock in a process that has forked to start the JVM.
        result[:, dense_slots] = np.linalg.solve(
            matrices, vectors[:, dense_slots, None]
        )[..., 0]
        return result

    return matvec


def _conjugate_gradients(
    matvec: LinearMap, preconditioner: LinearMap, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``matvec(x) = rhs`` using the preconditioned conjugate gradient method.

    Returns the solutions and a mask of the models whose preconditioned residual norm fell to a
    tenth of its initial value within ``MAX_REFINEMENTS`` passes.
    """

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(axis=1, keepdims=True) + np.finfo(float).tiny

    solution = np.zeros_like(rhs)
    residual = rhs
    direction = preconditioner(rhs)
    error = initial_error = dot(residual, direction)
    for _ in range(MAX_REFINEMENTS):
        product = matvec(direction)
        step_size = error / dot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = preconditioner(residual)
        error, previous_error = dot(residual, preconditioned_residual), error
        if (error <= initial_error / 100).all():
            break
        direction = preconditioned_residual + error / previous_error * direction
    return solution, (error <= initial_error / 100).ravel()
