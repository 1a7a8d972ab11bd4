"""Tests for estimates and fitted models against exact results, brute force or held-out videos."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from tests.rows import columns, values
from viewtrail.jobs import forecasting
from viewtrail.models import category
from viewtrail.plans import audits, channels, forecasts
from viewtrail.plans.common import SPLIT_AT, create_scratch_warehouse
from viewtrail.plans.definitions import load_sql_definition
from viewtrail.tables import PLANNED_UPLOADS


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def load_trajectories(data_dir: str) -> pd.DataFrame:
    return table(
        data_dir,
        f"FROM ({load_sql_definition('daily_view_trajectory')}) JOIN videos USING (video_id)",
    )


def mean_absolute_log_error(actual: pd.Series, predicted: pd.Series) -> float:
    return (
        (np.log1p(actual.clip(lower=0)) - np.log1p(predicted.clip(lower=0)))
        .abs()
        .mean()
    )


def test_tier_percentiles_are_within_two_points(spark, data_dir):
    percentiles = channels.approx_channel_percentiles(spark, data_dir).toPandas()
    assert len(percentiles) == len(table(data_dir, "FROM channel_stats"))
    for _, tier in percentiles.sort_values("avg_views_per_video").groupby("size_tier"):
        exact = tier.avg_views_per_video.rank(method="max", pct=True) * 100
        assert (tier.tier_percentile - exact).abs().max() <= 2
        assert tier.tier_percentile.is_monotonic_increasing


def test_curve_band_quantiles_are_within_rank_tolerance(spark, data_dir):
    bands = forecasts.approx_view_curve_bands(spark, data_dir).collect()
    groups = (
        load_trajectories(data_dir)
        .fillna({"category_id": ""})
        .groupby(["category_id", "day"])
    )
    assert len(bands) == groups.ngroups
    for band in bands:
        views = groups.get_group((band.category_id, band.day)).views
        assert band.videos == len(views)
        for quantile, value in ((0.1, band.p10), (0.5, band.p50), (0.9, band.p90)):
            ranks = np.flatnonzero(np.sort(views) == value) + 1
            assert np.abs(ranks - quantile * len(views)).min() <= 0.01 * len(views) + 1


def test_coverage_is_within_five_percent(spark, data_dir):
    polls = table(data_dir, "FROM view_timeseries LEFT JOIN videos USING (video_id)")
    dates = polls.scraped_at.dt.date
    rows = audits.approx_daily_coverage(spark, data_dir).collect()
    assert {row.scrape_date for row in rows} == set(dates)
    for row in rows:
        day_polls = polls[dates == row.scrape_date]
        week_polls = polls[
            dates.between(row.scrape_date - pd.Timedelta(days=6), row.scrape_date)
        ]
        exact = [
            day_polls.video_id.nunique(),
            week_polls.video_id.nunique(),
            day_polls.channel_id.nunique(),
        ]
        assert row.snapshots == len(day_polls)
        assert [row.videos, row.videos_7d, row.channels] == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_fitted_curves_match_grid_search_rmse(spark, data_dir):
    fits = forecasts.fit_view_curves(spark, data_dir).collect()
    trajectories = load_trajectories(data_dir).query("views > 0").groupby("video_id")
    assert {fit.video_id for fit in fits} == {
        video_id for video_id, days in trajectories if len(days) >= 10
    }
    taus = np.geomspace(0.1, 365, 3000)[:, None]
    for fit in fits:
        days, views = (
            trajectories.get_group(fit.video_id)[["day", "views"]].to_numpy(float).T
        )
        shapes = 1 - np.exp(-days / taus)
        curves = shapes * (shapes @ views / (shapes**2).sum(axis=1))[:, None]
        best_rmse = np.sqrt(((curves - views) ** 2).mean(axis=1)).min()
        fitted_views = fit.final_views * (1 - np.exp(-days / fit.tau_days))
        assert (
            fit.days_used == len(days)
            and fit.final_views > 0
            and 0.1 <= fit.tau_days <= 365
        )
        assert fit.rmse == pytest.approx(
            np.sqrt(((fitted_views - views) ** 2).mean()), abs=1e-6
        )
        assert fit.rmse <= 1.01 * best_rmse + 0.001 * views.max()


def test_hour_effects_match_dense_ridge_solution(spark, data_dir):
    day7_rows = load_trajectories(data_dir).query("day == 7 and views >= 0")
    factors = pd.DataFrame(
        {
            "channel": day7_rows.channel_id,
            "hour": day7_rows.published_at.dt.hour.map(str),
        }
    )
    design = pd.get_dummies(factors, prefix_sep="=", dtype=float)
    target = np.log1p(day7_rows.views)
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (target - target.mean()))

    rows = {
        f"{r.factor}={r.level}": r
        for r in forecasts.upload_hour_effects(spark, data_dir).collect()
    }
    assert {name: row.videos for name, row in rows.items()} == design.sum().to_dict()
    assert [rows[name].multiplier for name in design] == pytest.approx(np.exp(effects))


def test_four_clusters_explain_most_variance(spark, sample_dir):
    trajectories = (
        load_trajectories(sample_dir)
        .pivot(index="video_id", columns="day", values="views")
        .dropna()
    )
    trajectories = trajectories[trajectories[30] > 0]
    shapes = trajectories.div(trajectories[30], axis=0).clip(0, 1)
    warehouse = create_scratch_warehouse(spark, sample_dir)
    assignments = (
        forecasting.cluster_shapes(warehouse)
        .rows.toPandas()
        .set_index("video_id")
        .sort_index()
    )

    assert list(assignments.index) == list(shapes.index)
    residuals = shapes - shapes.groupby(assignments.cluster).transform("mean")
    assert assignments.distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1)
    )
    assert (assignments.distance**2).sum() <= 0.5 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    cluster_sizes = values(
        warehouse.read(forecasting.TRAJECTORY_SHAPES), "cluster", "videos"
    )
    assert dict(cluster_sizes) == assignments.cluster.value_counts().to_dict()


def test_title_forecast_beats_median_curve_baseline(spark, sample_dir):
    warehouse = create_scratch_warehouse(spark, sample_dir)
    requests_df = warehouse.read(PLANNED_UPLOADS)
    result = forecasting.forecast_from_titles(warehouse, requests_df, SPLIT_AT)
    predictions = result.rows.toPandas()
    curves = predictions.pivot(index=["kind", "item_id"], columns="day", values="views")
    assert curves.loc["planned"].shape == (requests_df.count(), 30)
    assert (np.diff(curves, prepend=0) >= 0).all()

    actuals = load_trajectories(sample_dir).dropna(subset="title")
    medians = actuals[actuals.published_at < SPLIT_AT].groupby("day").views.median()
    held_out = actuals.merge(
        predictions, left_on=["video_id", "day"], right_on=["item_id", "day"]
    )
    assert (held_out.published_at >= SPLIT_AT).all()
    error = mean_absolute_log_error(held_out.views_x, held_out.views_y)
    assert error <= 0.95 * mean_absolute_log_error(
        held_out.views_x, held_out.day.map(medians)
    )
    assert result.report["mean_log_error"] == pytest.approx(error, rel=1e-3)
    assert result.report["converged"] and result.report["iterations"] > 15

    rescored_df = forecasting.forecast_with_saved_model(warehouse, requests_df).rows
    planned_df = result.rows.where("kind = 'planned'")
    assert values(rescored_df, "request_id", "day", "views") == values(
        planned_df, "item_id", "day", "views"
    )


def test_day_30_prediction_beats_no_growth_baseline(spark, sample_dir):
    predictions = (
        forecasts.predict_day30_views(spark, sample_dir)
        .toPandas()
        .set_index("video_id")
    )
    held_out = load_trajectories(sample_dir).query("published_at >= @SPLIT_AT")
    actuals = held_out.pivot(index="video_id", columns="day", values="views")[
        [2, 30]
    ].dropna(subset=2)
    np.testing.assert_array_equal(
        predictions[["views_2d", "views_30d"]].sort_index(), actuals
    )
    assert (predictions.predicted_views >= predictions.views_2d.clip(lower=0)).all()
    error = mean_absolute_log_error(predictions.views_30d, predictions.predicted_views)
    assert error <= 0.9 * mean_absolute_log_error(
        predictions.views_30d, predictions.views_2d
    )


def test_category_model_beats_majority_baseline_and_can_be_reloaded(spark, sample_dir):
    warehouse = create_scratch_warehouse(spark, sample_dir)
    result = forecasting.suggest_categories(warehouse, SPLIT_AT)
    predictions, videos = result.rows.toPandas(), table(
        sample_dir, "FROM videos WHERE title IS NOT NULL"
    )
    train_labels = videos[videos.published_at < SPLIT_AT].category_id.dropna()
    assert (
        len(predictions) == len(videos) - len(train_labels)
        and predictions.predicted_category.isin(train_labels).all()
    )
    held_out = predictions[predictions.kind == "test"]
    accuracy = (held_out.predicted_category == held_out.category_id).mean()
    baseline_accuracy = (held_out.category_id == train_labels.mode()[0]).mean()
    assert accuracy >= baseline_accuracy + 0.15
    assert list(result.report.values()) == pytest.approx([accuracy, baseline_accuracy])

    blank_df = columns(spark, title=[""], description=[""], tags=[[""]])
    model = forecasting.load_model(warehouse, forecasting.CATEGORY_MODEL)
    assert category.predict(blank_df, model).first().predicted_category in set(
        train_labels
    )


@pytest.mark.parametrize(
    "query, prediction, is_known",
    [
        (forecasts.forecast_views_learned, "views", True),
        (forecasts.predict_day30_views, "predicted_views", True),
        (forecasts.predict_missing_category, "predicted_category", False),
    ],
)
def test_models_handle_edge_cases_and_empty_training_set(
    spark, awkward_dir, query, prediction, is_known
):
    assert None not in values(query(spark, awkward_dir), prediction)
    untrained_predictions = values(
        query(spark, awkward_dir, SPLIT_AT.replace(year=2000)), prediction
    )
    assert {value is not None for value in untrained_predictions} == {is_known}


def test_forecast_validates_and_uses_custom_curve(spark, warehouse_of):
    warehouse = warehouse_of({})
    requests_df = columns(spark, request_id=["a"])
    curve_df = columns(spark, day=range(30, 0, -1), views=range(300, 0, -10))
    for invalid_curve_df in (
        curve_df.where("day != 7"),
        curve_df.union(curve_df),
        curve_df.selectExpr("day", "-day AS views"),
    ):
        with pytest.raises(ValueError, match="curve"):
            forecasting.forecast_views(warehouse, requests_df, invalid_curve_df)
    forecast_df = forecasting.forecast_views(warehouse, requests_df, curve_df).rows
    assert values(forecast_df, "day", "views") == [
        (day, 10 * day) for day in range(1, 31)
    ]
