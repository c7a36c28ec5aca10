"""The full refresh, its stored reports and the published yearly series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from frames import loess_fit
from swelter.plans import heat_jobs, pair_jobs, refresh
from swelter.plans.warehouse import warehouse_for


def test_published_series_equal_their_reports_and_carry_trend_lines(spark, small_dir):
    got = refresh.published_heat_series(spark, small_dir).toPandas()
    assert not got.duplicated(["series", "history", "subject", "year"]).any()
    assert set(got["series"]) <= {
        "days_90", "days_100", "days_105", "hours_90", "hours_103", "never_below_80", "july_mean_hi", "august_mean_hi"
    }

    def values(series, history):
        part = got[(got["series"] == series) & (got["history"] == history)]
        return {(s, y): v for s, y, v in zip(part["subject"], part["year"], part["value"])}

    days = heat_jobs.exceedance_days(spark, small_dir).where("threshold = 90").collect()
    assert values("days_90", "observed") == {(r["station"], r["year"]): r["days"] for r in days}
    cool = pair_jobs.overlay_all_day_above(spark, small_dir).collect()
    assert values("never_below_80", "combined") == {(str(r["pair_id"]), r["year"]): r["days"] for r in cool}
    means = pair_jobs.overlay_month_mean_trend(spark, small_dir).collect()
    assert values("august_mean_hi", "combined") == pytest.approx(
        {(str(r["pair_id"]), r["year"]): r["august_mean_hi"] for r in means}
    )
    _, longest = max(got.groupby(["series", "history", "subject"]), key=lambda g: len(g[1]))
    want = loess_fit(longest["year"].to_numpy(), longest["value"].to_numpy())
    np.testing.assert_allclose(longest["fitted"].astype(float), want, rtol=1e-6)


def test_refresh_stores_every_report(spark, small_dir):
    steps = refresh.full_history_refresh(spark, small_dir).collect()
    assert [r["step"] for r in steps] == list(range(1, len(refresh.TABLES) + len(refresh.PUBLISHED) + len(refresh.REPORTS) + 1))
    folder = warehouse_for(spark, small_dir).reports_dir
    rows = {r["job"]: r["n_rows"] for r in steps}
    for job in refresh.REPORTS:
        assert spark.read.parquet(f"{folder}/{job.__name__}").count() == rows[job.__name__]
