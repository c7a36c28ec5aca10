"""SQL statements (DuckDB dialect) of what the pair and overlay jobs return.

The overlay here is a set ``UNION`` (exact copies merged, NULL equal to
NULL); the jobs compute it as a distinct over the stacked rows.
"""

from __future__ import annotations

from swelter.plans.ingest_sql import exact_avg, heat_index, relative_humidity, with_raw

PAIR_CTES = f"""
paired AS (
  SELECT p.pair_id, t.date, t.hour, t.month,
         t.temp AS t_temp, t.dew AS t_dew, t.rh AS t_rh, t.hi AS t_hi,
         s.temp AS s_temp, s.dew AS s_dew, s.rh AS s_rh, s.hi AS s_hi
  FROM station_pairs p
  JOIN hourly t ON t.station = p.target_station
  JOIN hourly s ON s.station = p.source_station AND s.date = t.date AND s.hour = t.hour
  WHERE (p.train_from IS NULL OR t.date >= p.train_from) AND (p.train_to IS NULL OR t.date <= p.train_to)),
bias AS (
  SELECT pair_id, month, hour, {exact_avg('t_temp - s_temp')} AS temp_diff,
         {exact_avg('t_dew - s_dew')} AS dew_diff,
         {exact_avg('t_rh - s_rh')} AS rh_diff, {exact_avg('t_hi - s_hi')} AS hi_diff, count(*) AS n_hours
  FROM paired GROUP BY pair_id, month, hour),
est_base AS (
  SELECT p.pair_id, p.target_station, s.date, s.year, s.month, s.day, s.hour,
         s.temp + b.temp_diff AS temp, s.dew + b.dew_diff AS dew
  FROM station_pairs p
  JOIN hourly s ON s.station = p.source_station
  JOIN bias b ON b.pair_id = p.pair_id AND b.month = s.month AND b.hour = s.hour),
est_rh AS (SELECT *, {relative_humidity('temp', 'dew')} AS rh FROM est_base),
estimate AS (SELECT *, {heat_index('temp', 'rh')} AS hi FROM est_rh),
target_obs AS (
  SELECT p.pair_id, t.date, t.year, t.month, t.day, t.hour, t.temp, t.dew, t.rh, t.hi
  FROM station_pairs p JOIN hourly t ON t.station = p.target_station),
overlay AS (
  SELECT pair_id, date, year, month, day, hour, temp, dew, rh, hi FROM estimate
  UNION
  SELECT * FROM target_obs),
overlay_daily AS (
  SELECT pair_id, date, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN count(hi) = count(*) THEN min(hi) END AS min_hi,
         CASE WHEN count(hi) = count(*) THEN max(hi) END AS max_hi
  FROM overlay GROUP BY pair_id, date),
daily AS (
  SELECT station, date, CAST(year(date) AS INTEGER) AS year, min(hi) AS min_hi FROM hourly
  GROUP BY station, date),
source_never_cool AS (
  SELECT p.pair_id, d.year, count(*) AS days
  FROM daily d JOIN station_pairs p ON p.source_station = d.station
  WHERE d.min_hi >= 80 GROUP BY p.pair_id, d.year),
target_never_cool AS (
  SELECT pair_id, year, count(*) AS days FROM overlay_daily WHERE min_hi >= 80 GROUP BY pair_id, year),
compare AS (
  SELECT coalesce(t.pair_id, s.pair_id) AS pair_id, coalesce(t.year, s.year) AS year,
         coalesce(t.days, 0) AS target_days, coalesce(s.days, 0) AS source_days
  FROM target_never_cool t FULL JOIN source_never_cool s ON t.pair_id = s.pair_id AND t.year = s.year)"""


def with_pairs(select: str) -> str:
    return with_raw(select, PAIR_CTES.strip())


def summary(grain: str) -> str:
    stats = []
    for m in ("temp", "dew", "rh", "hi"):
        stats.append(f"CASE WHEN count({m}) = count(*) THEN avg({m}) END AS mean_{m}")
        stats.append(f"CASE WHEN count({m}) = count(*) THEN max({m}) END AS max_{m}")
    return with_pairs(
        f"SELECT pair_id, {grain}, {', '.join(stats)}, count(*) AS n_rows FROM overlay GROUP BY pair_id, {grain}"
    )


PAIRED_DIFF_SQL = with_pairs(
    """
SELECT pair_id, date, hour, month, t_temp - s_temp AS temp_diff, t_dew - s_dew AS dew_diff,
       t_rh - s_rh AS rh_diff, t_hi - s_hi AS hi_diff FROM paired"""
)

DIURNAL_BIAS_SQL = with_pairs("SELECT * FROM bias")

OFFSET_STABILITY_SQL = with_pairs(
    """
SELECT pair_id, month, hour, count(*) AS n_years,
       avg(temp) AS temp_mean, stddev_samp(temp) AS temp_sd, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(dew) AS dew_mean, stddev_samp(dew) AS dew_sd, min(dew) AS dew_min, max(dew) AS dew_max,
       sum(n_hours) AS n_hours
FROM (SELECT pair_id, year(date) AS year, month, hour, avg(t_temp - s_temp) AS temp, avg(t_dew - s_dew) AS dew,
             count(*) AS n_hours
      FROM paired GROUP BY pair_id, year(date), month, hour)
GROUP BY pair_id, month, hour"""
)

ESTIMATED_HISTORY_SQL = with_pairs(
    "SELECT pair_id, target_station, date, year, month, day, hour, temp, dew, rh, hi FROM estimate"
)

ESTIMATE_ERRORS_SQL = with_pairs(
    """
SELECT o.pair_id, o.year, o.month, avg(e.temp - o.temp) AS temp_error, avg(e.dew - o.dew) AS dew_error,
       avg(e.rh - o.rh) AS rh_error, avg(e.hi - o.hi) AS hi_error, count(*) AS n_hours
FROM target_obs o JOIN estimate e ON e.pair_id = o.pair_id AND e.date = o.date AND e.hour = o.hour
WHERE e.hi IS NOT NULL GROUP BY o.pair_id, o.year, o.month"""
)

OVERLAY_SQL = with_pairs("SELECT * FROM overlay")

GAP_FILLED_SQL = with_pairs(
    """
SELECT coalesce(o.pair_id, e.pair_id) AS pair_id, coalesce(o.date, e.date) AS date,
       CASE WHEN o.pair_id IS NOT NULL THEN o.year ELSE e.year END AS year,
       CASE WHEN o.pair_id IS NOT NULL THEN o.month ELSE e.month END AS month,
       CASE WHEN o.pair_id IS NOT NULL THEN o.day ELSE e.day END AS day,
       coalesce(o.hour, e.hour) AS hour,
       CASE WHEN o.pair_id IS NOT NULL THEN o.temp ELSE e.temp END AS temp,
       CASE WHEN o.pair_id IS NOT NULL THEN o.dew ELSE e.dew END AS dew,
       CASE WHEN o.pair_id IS NOT NULL THEN o.rh ELSE e.rh END AS rh,
       CASE WHEN o.pair_id IS NOT NULL THEN o.hi ELSE e.hi END AS hi,
       CASE WHEN o.pair_id IS NOT NULL THEN 'observed' ELSE 'estimated' END AS origin
FROM target_obs o FULL JOIN estimate e ON o.pair_id = e.pair_id AND o.date = e.date AND o.hour = e.hour"""
)

HOURLY_GAP_PROFILE_SQL = with_pairs(
    """
SELECT p.pair_id, t.hour,
       CASE WHEN count(s.hi) = count(*) THEN avg(t.hi - s.hi) END AS mean_hi_gap, count(*) AS n_hours
FROM station_pairs p
JOIN hourly t ON t.station = p.target_station AND t.year = 2018 AND t.month = 7
LEFT JOIN hourly s ON s.station = p.source_station AND s.date = t.date AND s.hour = t.hour
GROUP BY p.pair_id, t.hour"""
)

DAY_PROFILE_SQL = with_pairs(
    """
SELECT p.pair_id, t.hour, t.hi AS target_hi, coalesce(s.hi, 0) AS source_hi,
       t.temp AS target_temp, coalesce(s.temp, 0) AS source_temp
FROM station_pairs p
JOIN hourly t ON t.station = p.target_station AND t.date = DATE '2019-07-02'
LEFT JOIN hourly s ON s.station = p.source_station AND s.date = t.date AND s.hour = t.hour"""
)

RESIDUALS_SQL = with_pairs(
    """
SELECT p.pair_id, p.month, p.hour, avg(e.temp - p.t_temp) AS temp_residual,
       avg(e.dew - p.t_dew) AS dew_residual, count(*) AS n_hours
FROM paired p JOIN estimate e ON e.pair_id = p.pair_id AND e.date = p.date AND e.hour = p.hour
GROUP BY p.pair_id, p.month, p.hour"""
)

PAIR_CHECKS_SQL = with_pairs(
    """
SELECT p.pair_id,
       EXISTS (SELECT 1 FROM stations s WHERE s.station = p.target_station) AS target_known,
       EXISTS (SELECT 1 FROM stations s WHERE s.station = p.source_station) AS source_known,
       p.target_station = p.source_station AS same_station,
       (SELECT count(*) FROM hourly h WHERE h.station = p.target_station) AS target_hours,
       (SELECT count(*) FROM hourly h WHERE h.station = p.source_station) AS source_hours,
       (SELECT count(*) FROM paired x WHERE x.pair_id = p.pair_id) AS paired_hours,
       (SELECT min(q.pair_id) FROM station_pairs q
         WHERE q.target_station = p.target_station AND q.source_station = p.source_station
           AND q.pair_id <> p.pair_id) AS duplicate_of,
       (EXISTS (SELECT 1 FROM stations s WHERE s.station = p.target_station)
        AND EXISTS (SELECT 1 FROM stations s WHERE s.station = p.source_station)
        AND p.target_station <> p.source_station
        AND (SELECT count(*) FROM paired x WHERE x.pair_id = p.pair_id) > 0) AS usable
FROM station_pairs p"""
)

OVERLAY_NEVER_COOL_SQL = with_pairs("SELECT * FROM target_never_cool")

COMPARE_NEVER_COOL_SQL = with_pairs(
    "SELECT pair_id, year, target_days, source_days FROM compare WHERE target_days > 0 OR source_days > 0"
)

NEVER_COOL_LONG_SQL = with_pairs(
    """
SELECT pair_id, year, 'target' AS series, target_days AS days FROM compare WHERE target_days > 0 OR source_days > 0
UNION ALL
SELECT pair_id, year, 'source', source_days FROM compare WHERE target_days > 0 OR source_days > 0"""
)

OVERLAY_EXCEEDANCE_DAYS_SQL = with_pairs(
    """
SELECT pair_id, CAST(year(date) AS INTEGER) AS year, CAST(threshold AS INTEGER) AS threshold,
       count(DISTINCT date) AS days
FROM overlay CROSS JOIN (VALUES (90), (100), (105)) AS t(threshold)
WHERE hi >= threshold GROUP BY pair_id, year(date), threshold"""
)

OVERLAY_THRESHOLD_SWEEP_SQL = with_pairs(
    """
SELECT pair_id, year, CAST(threshold AS INTEGER) AS threshold,
       count(*) FILTER (WHERE max_hi >= threshold) AS days, count(*) AS n_days
FROM (SELECT pair_id, date, CAST(year(date) AS INTEGER) AS year, max(hi) AS max_hi FROM overlay
      GROUP BY pair_id, date) d
CROSS JOIN (SELECT range AS threshold FROM range(80, 111)) AS t
GROUP BY pair_id, year, threshold"""
)

OVERLAY_MEAN_EXCEEDANCE_DAYS_SQL = with_pairs(
    """
SELECT pair_id, threshold, avg(days) AS mean_days, count(*) AS n_years FROM (
  SELECT pair_id, year(date) AS year, threshold, count(DISTINCT date) AS days
  FROM overlay CROSS JOIN (VALUES (90), (100), (105)) AS t(threshold)
  WHERE hi >= threshold GROUP BY pair_id, year(date), threshold)
GROUP BY pair_id, threshold"""
)

OVERLAY_EXCEEDANCE_HOURS_SQL = with_pairs(
    """
SELECT pair_id, year, CAST(threshold AS INTEGER) AS threshold, count(*) AS hours
FROM overlay CROSS JOIN (VALUES (90), (103)) AS t(threshold)
WHERE hi >= threshold GROUP BY pair_id, year, threshold"""
)

OVERLAY_EXCEEDANCE_HOURS_MONTH_SQL = with_pairs(
    "SELECT pair_id, year, month, count(*) AS hours FROM overlay WHERE hi >= 103 GROUP BY pair_id, year, month"
)

OVERLAY_MONTH_MEAN_TREND_SQL = with_pairs(
    """
SELECT j.pair_id, j.year, j.m AS july_mean_hi, a.m AS august_mean_hi
FROM (SELECT pair_id, year, avg(hi) AS m FROM overlay WHERE month = 7 AND hi IS NOT NULL GROUP BY pair_id, year) j
JOIN (SELECT pair_id, year, avg(hi) AS m FROM overlay WHERE month = 8 AND hi IS NOT NULL GROUP BY pair_id, year) a
  USING (pair_id, year)"""
)

DAILY_SUMMARY_SQL = summary("date")
MONTHLY_CLIMATOLOGY_SQL = summary("month")
YEAR_MONTH_SUMMARY_SQL = summary("year, month")

OVERLAY_DAYS_OVER_DAILY_MAX_SQL = with_pairs(
    "SELECT pair_id, year, count(*) AS days FROM overlay_daily WHERE max_hi >= 90 GROUP BY pair_id, year"
)

NULL_HUMIDITY_DAYS_SQL = with_pairs(
    """
SELECT pair_id, date, count(*) AS n_rows, count(*) FILTER (WHERE rh IS NULL) AS n_null_rh
FROM overlay GROUP BY pair_id, date HAVING count(*) FILTER (WHERE rh IS NULL) > 0"""
)

HOLDOUT_CHECK_SQL = with_raw(
    """
SELECT pair_id, year, sum(n) AS n_hours, sum(temp_error) / sum(n) AS temp_error,
       sum(temp_abs_error) / sum(n) AS temp_abs_error, sum(dew_error) / sum(n) AS dew_error,
       sum(dew_abs_error) / sum(n) AS dew_abs_error, count(*) FILTER (WHERE observed >= 90) AS observed_hot_days,
       count(*) FILTER (WHERE estimated >= 90) AS estimated_hot_days
FROM (SELECT pair_id, year, date, count(*) AS n, sum(temp - t_temp) AS temp_error, sum(abs(temp - t_temp)) AS temp_abs_error,
             sum(dew - t_dew) AS dew_error, sum(abs(dew - t_dew)) AS dew_abs_error,
             max(t_hi) AS observed, max(hi) AS estimated
      FROM held_hi GROUP BY pair_id, year, date)
GROUP BY pair_id, year""",
    f"""{PAIR_CTES.strip()},
years AS (SELECT DISTINCT pair_id, CAST(year(date) AS INTEGER) AS year FROM paired),
other_years AS (
  SELECT y.pair_id, y.year, p.month, p.hour, {exact_avg('t_temp - s_temp')} AS temp_diff,
         {exact_avg('t_dew - s_dew')} AS dew_diff
  FROM years y JOIN paired p ON p.pair_id = y.pair_id AND year(p.date) <> y.year
  GROUP BY y.pair_id, y.year, p.month, p.hour),
held AS (
  SELECT p.*, o.year, s_temp + temp_diff AS temp, s_dew + dew_diff AS dew
  FROM paired p JOIN other_years o
    ON o.pair_id = p.pair_id AND o.year = year(p.date) AND o.month = p.month AND o.hour = p.hour),
held_rh AS (SELECT *, {relative_humidity('temp', 'dew')} AS rh FROM held),
held_hi AS (SELECT *, {heat_index('temp', 'rh')} AS hi FROM held_rh)""",
)

OFFSET_BREAKS_SQL = with_raw(
    """
SELECT pair_id, n AS n_months, t AS statistic, break_month, after - before AS shift
FROM (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY k) AS nth
      FROM (SELECT *, max(t) OVER (PARTITION BY pair_id) AS top FROM splits) WHERE t >= top * (1 - 1e-9))
WHERE nth = 1""",
    f"""{PAIR_CTES.strip()},
gaps AS (
  SELECT pair_id, CAST(date_trunc('month', date) AS DATE) AS m, avg(t_temp - s_temp) AS gap FROM paired GROUP BY ALL),
course AS (SELECT pair_id, m, gap - avg(gap) OVER (PARTITION BY pair_id, month(m)) AS d FROM gaps),
whole AS (
  SELECT pair_id, count(*) AS n, avg(d) AS mean, stddev_samp(d) AS sd FROM course
  GROUP BY pair_id HAVING count(*) >= 3 AND max(d) - min(d) > 1e-9),
splits AS (
  SELECT w.pair_id, w.n, c.m AS break_month, count(*) FILTER (WHERE o.m < c.m) AS k,
         avg(o.d) FILTER (WHERE o.m < c.m) AS before, avg(o.d) FILTER (WHERE o.m >= c.m) AS after,
         k * ((before - any_value(w.mean)) / any_value(w.sd)) ** 2
           + (w.n - k) * ((after - any_value(w.mean)) / any_value(w.sd)) ** 2 AS t
  FROM whole w JOIN course c ON c.pair_id = w.pair_id JOIN course o ON o.pair_id = w.pair_id
  GROUP BY w.pair_id, w.n, c.m HAVING count(*) FILTER (WHERE o.m < c.m) > 0)""",
)
