"""Newton's method for a penalised logistic model, in terms of sums that merge across tasks.

The objective is the weighted log loss plus half the squared coefficients. A *solution* holds the coefficients and,
last, the free intercept. *Examples* are a record array of ``slots``, their ``values``, ``delayed`` and ``weight``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from taskloom.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# The last step is one that promises to lower the loss, summed over all rows, by less than half of this.
CONVERGENCE_TOLERANCE = 1e-4
# A loss counts as having risen only beyond this share, which forgives the order of summing.
_ROUNDING_TOLERANCE = 1e-12

SUMS_SCHEMA = pa.schema({"row": pa.int64(), "column": pa.int64(), "sum": pa.float64()})


class SolverState(NamedTuple):
    """The solution to try next, which is the result once ``done``, and the best one tried with its loss."""

    trial: np.ndarray
    best: np.ndarray
    loss: float
    done: bool


def start(size: int) -> SolverState:
    """The progress of a fit with ``size`` unknowns before its first step."""
    return SolverState(np.zeros(size), np.zeros(size), np.inf, False)


def compute_loss_sums(examples: np.ndarray, solution: np.ndarray) -> pa.Table:
    """The loss's curvature as a sparse matrix, with the gradient as a further column and the loss in the corner."""
    slots, values, delayed, weight = (
        examples[name] for name in ("slots", "values", "delayed", "weight")
    )
    margins = (solution[slots] * values).sum(axis=1)
    width = len(solution) + 1
    fitted = (1 + np.tanh(margins / 2)) / 2
    row_starts = slots.astype(np.int64) * width
    curvature = (values * (weight * fitted * (1 - fitted))[:, None])[
        :, :, None
    ] * values[:, None, :]
    gradient = values * (weight * (fitted - delayed))[:, None]
    loss = weight @ (np.logaddexp(0, margins) - delayed * margins)

    cells = (
        row_starts[:, :, None] + slots[:, None, :],
        row_starts + width - 1,
        width**2 - 1,
    )
    places, cells = pd.factorize(np.concatenate(cells, axis=None))
    sums = np.bincount(places, np.concatenate((curvature, gradient, loss), axis=None))
    return pa.table([*np.divmod(cells, width), sums], schema=SUMS_SCHEMA)


def _solve_conjugate_gradient(
    times: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray
):
    """Solve ``times(x) = target`` for a positive definite matrix with this diagonal."""
    found = np.zeros_like(target)
    residual = target
    direction = target / diagonal
    error = first_error = residual @ direction
    for _ in range(10 * len(target)):
        if not error > 1e-14 * first_error:
            break
        image = times(direction)
        length = error / (direction @ image)
        found = found + length * direction
        residual = residual - length * image
        error, previous = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous * direction
    return found


def take_step(progress: SolverState, sums: pa.Table) -> SolverState:
    """Take a step, given the ``loss_sums`` of all examples at the trial. A step that raised the loss is halved."""
    trial, size = progress.trial, len(progress.trial)
    rows, columns, values = (sums[name].to_numpy() for name in SUMS_SCHEMA.names)
    penalty = np.append(np.ones(size - 1), 0)
    inner = columns < size
    border = np.bincount(rows[~inner], values[~inner], size + 1)
    gradient = border[:-1] + penalty * trial
    loss = float(border[-1] + penalty @ trial**2 / 2)
    if not loss <= progress.loss * (1 + _ROUNDING_TOLERANCE):
        moves = np.abs(trial - progress.best).max() > 1e-9
        return progress._replace(
            trial=(trial + progress.best) / 2 if moves else progress.best,
            done=not moves,
        )

    rows, columns, values = rows[inner], columns[inner], values[inner]
    diagonal = np.bincount(rows, values * (rows == columns), size) + penalty

    def curvature_times(vector: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * vector[columns], size) + penalty * vector

    step = _solve_conjugate_gradient(curvature_times, diagonal, gradient)
    return SolverState(
        trial - step, trial, loss, bool(gradient @ step < CONVERGENCE_TOLERANCE)
    )


def solve(packs: Sequence[np.ndarray], size: int) -> np.ndarray:
    """The solution for packs of examples that are all at hand."""
    progress = start(size)
    while not progress.done:
        progress = take_step(
            progress,
            pa.concat_tables(compute_loss_sums(pack, progress.trial) for pack in packs),
        )
    return progress.trial
