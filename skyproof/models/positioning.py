"""Least-squares position fixes, vectorized over Arrow batches of epochs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

FIX_FIELDS = (
    "x",
    "y",
    "z",
    "clock_bias_m",
    "dilution",
    "range_residual_m",
    "rate_residual_ms",
)
# Three position coordinates and the receiver clock bias.
NUM_UNKNOWNS = 4
# Starting from the Earth's centre, five iterations converge to within a millimetre.
ITERATIONS = 8


def solve_position_fix(satellites: Column) -> Column:
    """Solve an epoch's fix from an array of satellite observations, as a ``FIX_FIELDS`` struct.

    Each observation holds the satellite's position, velocity, pseudorange and range rate.
    The residuals are standard errors: of the pseudoranges relative to the fix, and of the range
    rates relative to a stationary receiver at the fix, allowing for clock drift. ``dilution`` is the
    position dilution of precision (PDOP): metres of position error per metre of range error.
    """

    @arrow_udf(", ".join(f"{name} DOUBLE" for name in FIX_FIELDS))
    def solve(epochs: pa.Array) -> pa.Array:
        sat_counts = epochs.value_lengths().to_numpy()
        fixes = np.empty((len(epochs), len(FIX_FIELDS)))
        for n_sats in np.unique(sat_counts):
            observations = (
                epochs.filter(sat_counts == n_sats).flatten().flatten().to_numpy()
            )
            fixes[sat_counts == n_sats] = _gauss_newton(
                observations.reshape(-1, n_sats, 8)
            )
        return pa.StructArray.from_arrays(list(fixes.T), FIX_FIELDS)

    return solve(satellites)


def _gauss_newton(observations: np.ndarray) -> np.ndarray:
    """Solve the position fixes for a batch of epochs with the same number of satellites."""
    positions, velocities, pseudoranges, range_rates = np.split(
        observations, [3, 6, 7], axis=2
    )
    n_epochs, n_sats, _ = observations.shape
    state = np.zeros((n_epochs, 1, NUM_UNKNOWNS))
    for _ in range(ITERATIONS):
        line_of_sight = positions - state[..., :3]
        distances = np.maximum(
            np.linalg.norm(line_of_sight, axis=2, keepdims=True), 1.0
        )
        residuals = pseudoranges - distances - state[..., 3:]
        jacobian = np.concatenate(
            [-line_of_sight / distances, np.ones_like(distances)], axis=2
        )
        # A small damping term avoids a singular matrix when all satellites lie on one cone.
        covariance = np.linalg.inv(jacobian.mT @ jacobian + 1e-9 * np.eye(NUM_UNKNOWNS))
        state += (covariance @ jacobian.mT @ residuals).mT
    predicted_rates = (velocities * line_of_sight / distances).sum(
        axis=2, keepdims=True
    )
    return np.column_stack(
        [
            state[:, 0],
            np.sqrt(np.trace(covariance[:, :3, :3], axis1=1, axis2=2)),
            np.sqrt((residuals**2).sum(axis=1) / (n_sats - NUM_UNKNOWNS)),
            (range_rates - predicted_rates).std(axis=1, ddof=1),
        ]
    )
