"""Maximum likelihood for the candidate order with a moving-average term, many series at once.

With the first ``LARGEST_LAG`` values given, what the autoregressive side leaves of a series,

    u_t = φ(B)·Φ(B^24)·(1 - B^24)·y_t = ε_t + θ·ε_(t-1),

is Gaussian, and a Kalman filter turns it into independent innovations. The filter is linear and depends
on θ alone. It runs once over the nine lagged columns that u is made of, and their sums of products
then give the error of any φ and Φ. So the search over four of the five coefficients reads no series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterpulse.functions import constants as C
from meterpulse.operators.models import series_arrays
from meterpulse.session import ship_package, spread_for_python

#: Two ordinary and two seasonal lags, and one seasonal difference.
LARGEST_LAG = 2 + 2 * C.SEASON + C.SEASON
COEFFICIENTS = 5
#: Series filtered together, moving-average terms tried first, and steps that narrow the best one down.
TOGETHER, GRID, NARROWING = 64, np.linspace(-1, 1, 21), 40

FIT_SCHEMA = ("meter_id long, n_used int, ar array<double>, ma array<double>, seasonal_ar array<double>, "
              "sigma2 double, loglik double, aic double")


def lagged_columns(y: np.ndarray) -> np.ndarray:
    """The seasonal differences of ``y``, back 0 to 2 hours and 0 to 2 days: a row of nine per point used."""
    change = y[C.SEASON:] - y[:-C.SEASON]
    n, most = len(y) - LARGEST_LAG, 2 + 2 * C.SEASON
    return np.stack([change[most - i - C.SEASON * j:][:n] for i in range(3) for j in range(3)], axis=1)


def filtered_products(columns: np.ndarray, lengths: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of the filtered ``columns``, and the sum of the innovations' log variances.

    ``columns`` is (series, time, 9) with zeros after each series' end, ``theta`` (series, terms).
    """
    variance, gain = 1 + theta ** 2, np.zeros_like(theta)
    state = np.zeros((*theta.shape, columns.shape[2]))
    products, logs = np.zeros((*state.shape, columns.shape[2])), np.zeros_like(theta)
    for t in range(columns.shape[1]):
        state = columns[:, t, None, :] - gain[..., None] * state
        weight = (t < lengths)[:, None] / variance
        products += (state * weight[..., None])[..., :, None] * state[..., None, :]
        logs += np.where((t < lengths)[:, None], np.log(variance), 0.0)
        gain = theta / variance
        variance = 1 + theta ** 2 - theta ** 2 / variance
    return products, logs


def least_error(products: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least error over φ and Φ: for one of them given, the other solves a linear system."""
    shape = products.shape[:-2]
    g = products.reshape(*shape, 3, 3, 3, 3)
    ridge = 1e-13 * (np.trace(products, axis1=-2, axis2=-1)[..., None, None] + 1e-300) * np.eye(2)

    def solved(matrix):
        free = -np.linalg.solve(matrix[..., 1:, 1:] + ridge, matrix[..., 1:, :1])[..., 0]
        return np.concatenate([np.ones((*shape, 1)), free], axis=-1)

    best = None
    for start in ((1.0, 0.0, 0.0), (1.0, 0.7, 0.3)):
        seasonal = np.broadcast_to(start, (*shape, 3))
        before = np.full(shape, np.inf)
        for _ in range(rounds):
            ordinary = solved(np.einsum("...ijkl,...j,...l->...ik", g, seasonal, seasonal))
            matrix = np.einsum("...ijkl,...i,...k->...jl", g, ordinary, ordinary)
            seasonal = solved(matrix)
            error = np.einsum("...jl,...j,...l->...", matrix, seasonal, seasonal)
            if np.all(before - error <= 1e-13 * error):
                break
            before = error
        if best is None:
            best = error, ordinary, seasonal
        else:
            better = error < best[0]
            best = (np.where(better, error, best[0]), np.where(better[..., None], ordinary, best[1]),
                    np.where(better[..., None], seasonal, best[2]))
    return best[0], -best[1][..., 1:], -best[2][..., 1:]


def fit_together(series: list[np.ndarray]) -> list[dict]:
    """Maximum likelihood fits of several series, each with points to use and a daily change.

    The likelihood is first taken at ``GRID`` terms between -1 and 1, which cover all models, as θ and
    1/θ fit alike. Golden sections narrow down the best one's neighbourhood.
    """
    lengths = np.array([len(y) - LARGEST_LAG for y in series])
    columns = np.zeros((len(series), lengths.max(), 9))
    for row, y in zip(columns, series):
        row[:len(y) - LARGEST_LAG] = lagged_columns(y)
    n = lengths[:, None].astype(float)

    def at(theta):
        products, logs = filtered_products(columns, lengths, theta)
        error, ordinary, seasonal = least_error(products)
        with np.errstate(divide="ignore", invalid="ignore"):
            loglik = -0.5 * (n * (np.log(2 * np.pi * error / n) + 1) + logs)
        return loglik, error / n, ordinary, seasonal

    best = GRID[np.argmax(np.nan_to_num(at(np.tile(GRID, (len(series), 1)))[0], nan=-np.inf), axis=1)]
    step = GRID[1] - GRID[0]
    low, high = np.maximum(best - step, -1), np.minimum(best + step, 1)
    ratio = (np.sqrt(5) - 1) / 2
    for _ in range(NARROWING):
        inner = np.stack([high - ratio * (high - low), low + ratio * (high - low)], axis=1)
        left = np.greater(*at(inner)[0].T)
        low, high = np.where(left, low, inner[:, 0]), np.where(left, inner[:, 1], high)
    theta = np.stack([(low + high) / 2, best], axis=1)
    loglik, sigma2, ordinary, seasonal = at(theta)
    out = []
    for i, k in enumerate(np.argmax(np.nan_to_num(loglik, nan=-np.inf), axis=1)):
        out.append({"ar": ordinary[i, k].tolist(), "ma": [float(theta[i, k])], "seasonal_ar": seasonal[i, k].tolist(),
                    "sigma2": float(sigma2[i, k]), "loglik": float(loglik[i, k]),
                    "aic": 2.0 * (COEFFICIENTS + 1) - 2.0 * float(loglik[i, k])})
    return out


def moving_average_fit(series: DataFrame) -> DataFrame:
    """Fit SARIMA(2, 0, 1)x(2, 1, 0, 24) to each meter's series by maximum likelihood.

    A series with too few points for the coefficients, or that repeats its first day throughout, has
    no maximum; its row has NULL for the fit.
    """
    ship_package(series.sparkSession)

    def run(batches):
        for frame in batches:
            values = [np.asarray(y, dtype=float) for y in frame["y"]]
            used = [max(len(y) - LARGEST_LAG, 0) for y in values]
            fits: dict[int, dict] = {}
            fit_for = [i for i, y in enumerate(values)
                       if used[i] > COEFFICIENTS + 1 and np.any(y[C.SEASON:] != y[:-C.SEASON])]
            for at in range(0, len(fit_for), TOGETHER):
                some = fit_for[at:at + TOGETHER]
                fits.update(zip(some, fit_together([values[i] for i in some])))
            none = dict.fromkeys(("ar", "ma", "seasonal_ar", "sigma2", "loglik", "aic"))
            rows = [{"meter_id": meter, "n_used": n, **(fits[i] if i in fits and np.isfinite(fits[i]["loglik"]) else none)}
                    for i, (meter, n) in enumerate(zip(frame["meter_id"], used))]
            yield pd.DataFrame(rows, columns=["meter_id", "n_used", *none])

    arrays = series_arrays(series).select("meter_id", F.col("y"))
    return spread_for_python(arrays, "meter_id").mapInPandas(run, FIT_SCHEMA)
