"""Fit a saturating growth curve per video: views(day) = final_views * (1 - exp(-day / tau_days))."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, pandas_udf, size, struct

from viewtrail.analytics.snapshots import FORECAST_DAYS, cumulative_views_by_day

MIN_DAYS = 10
TAU_RANGE = (0.1, 365.0)
COARSE_STEPS = 128
FINE_STEPS_PER_COARSE = 32


def fit_view_curves(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fit a least-squares curve per video with positive views on at least 10 of its first 30 days."""
    series = (
        cumulative_views_by_day(videos, snapshots)
        .where(col("views") > 0)
        .groupBy("video_id")
        .agg(collect_list(struct("day", "views")).alias("points"))
        .where(size("points") >= MIN_DAYS)
    )
    fit = _build_curve_fit_udf()(col("points.day"), col("points.views"))
    return series.select(
        "video_id", size("points").alias("days_used"), fit.alias("fit")
    ).select("video_id", "days_used", "fit.*")


def _build_curve_fit_udf() -> Callable[[Column, Column], Column]:
    """Build a vectorized UDF that fits batches of videos. The fit needs only NumPy on executors.

    For a given tau the optimal final_views has a closed form, so only tau is searched: first on a
    coarse logarithmic grid, then on a fine grid around each video's best coarse value.
    """

    @pandas_udf("final_views double, tau_days double, rmse double")
    def fit(days: pd.Series, view_counts: pd.Series) -> pd.DataFrame:
        taus = np.geomspace(*TAU_RANGE, COARSE_STEPS * FINE_STEPS_PER_COARSE + 1)
        basis_curves = -np.expm1(-np.arange(1, FORECAST_DAYS + 1) / taus[:, None])

        views = np.zeros((len(days), FORECAST_DAYS))
        row_indices = np.repeat(np.arange(len(days)), days.map(len))
        views[row_indices, np.concatenate(days.to_list()) - 1] = np.concatenate(
            view_counts.to_list()
        )
        is_observed = views > 0

        def fit_at_tau(tau_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            basis = basis_curves[tau_indices] * is_observed
            final_views = (views * basis).sum(axis=1) / (basis**2).sum(axis=1)
            return final_views, ((views - final_views[:, None] * basis) ** 2).sum(
                axis=1
            )

        coarse_basis = basis_curves[::FINE_STEPS_PER_COARSE].T
        explained_ss = (views @ coarse_basis) ** 2 / (is_observed @ coarse_basis**2)
        offsets = np.arange(-FINE_STEPS_PER_COARSE, FINE_STEPS_PER_COARSE + 1)[:, None]
        candidates = (
            explained_ss.argmax(axis=1) * FINE_STEPS_PER_COARSE + offsets
        ).clip(0, len(taus) - 1)
        errors = np.array([fit_at_tau(tau_indices)[1] for tau_indices in candidates])
        best_indices = candidates[errors.argmin(axis=0), np.arange(len(days))]

        final_views, squared_error = fit_at_tau(best_indices)
        rmse = np.sqrt(squared_error / is_observed.sum(axis=1))
        return pd.DataFrame(
            {"final_views": final_views, "tau_days": taus[best_indices], "rmse": rmse}
        )

    return fit
