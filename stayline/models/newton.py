"""Newton's method for L2-penalised log-loss, using terms that Spark can sum over any number of row blocks."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# The search converges after a step whose predicted decrease is below this fraction of the objective.
_CONVERGENCE_TOLERANCE = 1e-10
# Relative increase in the objective that is tolerated as floating-point summation error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NewtonSearch:
    """Solver state: the ``best`` coefficients so far, their ``objective``, and the ``trial`` point to evaluate next.

    Coefficients start with the intercept, and apply to the features after subtracting ``centre``.
    """

    centre: np.ndarray
    best: np.ndarray
    objective: float
    trial: np.ndarray
    is_done: bool

    @classmethod
    def from_coefficients(cls, coefficients: np.ndarray) -> NewtonSearch:
        return cls(
            np.zeros(len(coefficients) - 1), coefficients, np.inf, coefficients, False
        )

    @classmethod
    def from_means(cls, means: np.ndarray) -> NewtonSearch:
        """Initialise at the optimal intercept-only model, given the label mean followed by the feature means."""
        trial = np.zeros(len(means))
        trial[0] = np.log(means[0] / (1 - means[0]))
        return cls(means[1:], trial, np.inf, trial, False)

    def terms(self, values: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian at the trial point as one vector, for rows of (label, features)."""
        matrix = values.reshape(-1, len(self.trial))
        labels = matrix[:, 0]
        design = np.column_stack([np.ones(len(matrix)), matrix[:, 1:] - self.centre])
        log_odds = design @ self.trial
        softplus = np.logaddexp(0, log_odds)
        gradient = (np.exp(log_odds - softplus) - labels) @ design
        hessian = (design.T * np.exp(log_odds - 2 * softplus)) @ design
        return np.concatenate(
            [[np.sum(softplus - labels * log_odds)], gradient, hessian.ravel()]
        )

    def advanced(self, terms: np.ndarray, c: float) -> NewtonSearch:
        """Take a Newton step using ``terms`` summed over all rows, or backtrack halfway if the trial point is worse."""
        size = len(self.trial)
        penalty = np.r_[0, np.full(size - 1, 1 / c)]
        objective = terms[0] + penalty @ self.trial**2 / 2
        if not objective <= self.objective * (1 + _ROUNDING_TOLERANCE):
            return replace(self, trial=(self.best + self.trial) / 2)

        gradient = terms[1 : size + 1] + penalty * self.trial
        hessian = terms[size + 1 :].reshape(size, size) + np.diag(penalty)
        # Equilibrate the Hessian so that widely differing feature scales do not make it ill-conditioned.
        scale = 1 / np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
        step = (
            scale
            * np.linalg.lstsq(
                hessian * np.outer(scale, scale), scale * gradient, rcond=1e-15
            )[0]
        )
        next_trial = self.trial - step
        predicted_decrease = gradient @ step / 2
        if abs(predicted_decrease) <= _CONVERGENCE_TOLERANCE * objective:
            return NewtonSearch(
                self.centre,
                next_trial,
                objective - predicted_decrease,
                next_trial,
                True,
            )
        return NewtonSearch(self.centre, self.trial, objective, next_trial, False)
