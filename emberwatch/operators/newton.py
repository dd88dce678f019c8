"""Newton's method for one L2-regularised regression, given its aggregated loss and derivatives."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Newton's method converges quadratically: a step this small leaves an error of about 1e-10.
STEP_TOLERANCE = 1e-5

# Feature numbers of the intercept and numeric terms. Indicator features are numbered after them.
INTERCEPT, NUMERIC, FIRST_INDICATOR = range(3)

_SOLVER_TOLERANCE = 1e-12
_MAX_SOLVER_STEPS = 2000


class LossDerivatives(NamedTuple):
    """The loss, its gradient (``slopes``) and its sparse Hessian entries (``curves``).

    Each pair of co-occurring terms appears once, in either order, indexed by ``left`` and
    ``right``.
    """

    loss: float
    slopes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    curves: np.ndarray


@dataclass(frozen=True)
class Search:
    """Solver state: the best ``weights`` so far, their ``objective`` and the next ``step``."""

    weights: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    is_done: bool = False

    def advanced(
        self, derivatives: LossDerivatives, feature_ids: np.ndarray
    ) -> "Search":
        """Return the next solver state, given the loss and derivatives at ``weights + step``.

        ``feature_ids`` holds the feature number of each term.
        """
        weights = self.weights + self.step
        objective = derivatives.loss + weights @ weights / 2
        if not objective <= self.objective * (1 + 1e-12):
            return Search(self.weights, self.step / 2, self.objective)
        diagonal = (
            np.bincount(
                derivatives.left,
                derivatives.curves * (derivatives.left == derivatives.right),
                len(weights),
            )
            + 1
        )
        gradient = (
            _correct_gradient_rounding(derivatives.slopes, feature_ids, diagonal)
            + weights
        )
        step = _newton_step(derivatives, gradient, diagonal)
        if np.abs(step).max() < STEP_TOLERANCE:
            return Search(
                weights + step, 0 * step, objective + gradient @ step / 2, is_done=True
            )
        return Search(weights, step, objective)


def _correct_gradient_rounding(
    gradient: np.ndarray, feature_ids: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Correct rounding error so each feature's indicator gradients sum to the intercept's.

    On very large inputs the error would outweigh the L2 penalty, which is all that makes these
    collinear terms identifiable.
    """
    rounding_error = (
        np.bincount(feature_ids, gradient) - gradient[feature_ids == INTERCEPT].sum()
    )
    fractions = diagonal / np.bincount(feature_ids, diagonal)[feature_ids]
    return gradient - np.where(
        feature_ids >= FIRST_INDICATOR, rounding_error[feature_ids] * fractions, 0
    )


def _newton_step(
    derivatives: LossDerivatives, gradient: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using conjugate gradients with a diagonal preconditioner."""
    off_diagonal = derivatives.curves * (derivatives.left != derivatives.right)
    step = np.zeros(len(gradient))
    residual = -gradient
    direction = residual / diagonal
    norm_sq = residual @ direction
    threshold = norm_sq * _SOLVER_TOLERANCE**2
    for _ in range(_MAX_SOLVER_STEPS):
        if norm_sq <= threshold:
            break
        hessian_product = diagonal * direction
        hessian_product += np.bincount(
            derivatives.left, off_diagonal * direction[derivatives.right], len(step)
        )
        hessian_product += np.bincount(
            derivatives.right, off_diagonal * direction[derivatives.left], len(step)
        )
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return step
