"""SQL statements (DuckDB dialect) of what the heat-report jobs return.

Each runs over the raw tables and rebuilds the clean hourly table through
the shared chain of ``ingest_sql``; threshold lists are joined as constant
value lists.
"""

from __future__ import annotations

from swelter.plans.ingest_sql import with_raw


def thresholds(values) -> str:
    rows = ", ".join(f"({int(v)})" for v in values)
    return f"(VALUES {rows}) AS t(threshold)"


DAILY_MAX = "daily AS (SELECT station, date, CAST(year(date) AS INTEGER) AS year, max(hi) AS max_hi, min(hi) AS min_hi FROM hourly GROUP BY station, date)"

EXCEEDANCE_DAYS_SQL = with_raw(
    f"""
SELECT station, year, CAST(threshold AS INTEGER) AS threshold, count(*) AS days
FROM daily CROSS JOIN {thresholds((80, 90, 100, 103, 105))}
WHERE max_hi >= threshold GROUP BY station, year, threshold""",
    DAILY_MAX,
)

EXCEEDANCE_DAYS_YEAR_RANGE_SQL = with_raw(
    """
SELECT station, year, count(*) AS days FROM daily
WHERE max_hi >= 100 AND year > 1980 AND year < 2013 GROUP BY station, year""",
    DAILY_MAX,
)

EXCEEDANCE_HOURS_SQL = with_raw(
    f"""
SELECT station, year, CAST(threshold AS INTEGER) AS threshold, count(*) AS hours
FROM hourly CROSS JOIN {thresholds((80, 90, 100, 103, 105))}
WHERE hi >= threshold GROUP BY station, year, threshold"""
)

EXCEEDANCE_HOURS_MONTH_SQL = with_raw(
    f"""
SELECT station, year, month, CAST(threshold AS INTEGER) AS threshold, count(*) AS hours
FROM hourly CROSS JOIN {thresholds((90, 103, 105))}
WHERE hi >= threshold GROUP BY station, year, month, threshold"""
)

MEAN_EXCEEDANCE_DAYS_SQL = with_raw(
    """
SELECT station, threshold, avg(days) AS mean_days, count(*) AS n_years FROM (
  SELECT station, year, threshold, count(*) AS days
  FROM daily CROSS JOIN (VALUES (80), (90), (100), (103), (105)) AS t(threshold)
  WHERE max_hi >= threshold GROUP BY station, year, threshold)
GROUP BY station, threshold""",
    DAILY_MAX,
)

ALL_DAY_ABOVE_SQL = with_raw(
    "SELECT station, year, count(*) AS days FROM daily WHERE min_hi >= 80 GROUP BY station, year", DAILY_MAX
)

MONTH_MEAN_TREND_SQL = with_raw(
    """
SELECT j.station, j.year, j.m AS july_mean_hi, a.m AS august_mean_hi
FROM (SELECT station, year, avg(hi) AS m FROM hourly WHERE month = 7 GROUP BY station, year) j
JOIN (SELECT station, year, avg(hi) AS m FROM hourly WHERE month = 8 GROUP BY station, year) a
  USING (station, year)"""
)

HOT_DAYS_SQL = with_raw(
    """
SELECT station, date, max(hi) AS max_hi, count(*) FILTER (WHERE hi >= 90) AS hours_at_or_above
FROM hourly GROUP BY station, date HAVING max(hi) >= 90"""
)

HOT_DAY_STREAKS_SQL = with_raw(
    """
SELECT station, min(date) AS start_date, max(date) AS end_date,
       CAST(datediff('day', min(date), max(date)) + 1 AS INTEGER) AS length_days
FROM (SELECT station, date,
             date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS island
      FROM daily WHERE max_hi >= 90)
GROUP BY station, island""",
    DAILY_MAX,
)

DAILY_HEAT_EXTREMES_SQL = with_raw(
    """
SELECT station, date, CAST(year(date) AS INTEGER) AS year, min(hi) AS min_hi, max(hi) AS max_hi,
       count(*) AS n_hours
FROM hourly GROUP BY station, date"""
)

STATION_HEAT_RANKING_SQL = with_raw(
    """
SELECT CAST(row_number() OVER (ORDER BY mean_days DESC, station ASC) AS INTEGER) AS rank,
       station, mean_days, n_years
FROM (SELECT station, avg(days) AS mean_days, count(*) AS n_years FROM (
        SELECT station, year, count(*) AS days FROM daily WHERE max_hi >= 90 GROUP BY station, year)
      GROUP BY station)
ORDER BY mean_days DESC, station ASC LIMIT 20""",
    DAILY_MAX,
)

NETWORK_HOT_DAYS_SQL = with_raw(
    """
SELECT s.network, d.year, count(DISTINCT d.station) AS stations_reporting,
       count(*) FILTER (WHERE d.max_hi >= 90) AS hot_station_days
FROM daily d JOIN stations s ON s.station = d.station
GROUP BY s.network, d.year""",
    DAILY_MAX,
)

STATION_RECORD_SPAN_SQL = with_raw(
    """
SELECT station, min(date) AS first_date, max(date) AS last_date, count(*) AS n_hours,
       count(DISTINCT date) AS n_days, count(DISTINCT year) AS n_years
FROM hourly GROUP BY station"""
)

COVERAGE_BY_MONTH_SQL = with_raw(
    """
SELECT station, year, month, count(*) AS n_hours FROM hourly
GROUP BY station, year, month ORDER BY station, year, month"""
)

MONTHLY_MEANS_SQL = with_raw(
    """
SELECT station, year, month, avg(temp) AS mean_temp, avg(hi) AS mean_hi
FROM hourly GROUP BY station, year, month"""
)

EVENT_WINDOW_SQL = with_raw(
    """
SELECT station, date, hour, hi FROM (
  SELECT station, date, hour, hi,
         row_number() OVER (PARTITION BY station ORDER BY date, hour) AS rn
  FROM hourly WHERE date >= DATE '2019-06-27')
WHERE rn > 12"""
)

DATE_RANGE_SQL = with_raw(
    """
SELECT station, date, hour, temp, dew, rh, hi FROM hourly
WHERE date > DATE '2019-07-15' AND date < DATE '2019-07-23'"""
)

HOT_DAY_ALERTS_SQL = with_raw(
    """
SELECT station, date, min(hour) FILTER (WHERE hi >= 90) AS first_alert_hour
FROM hourly GROUP BY station, date HAVING max(hi) >= 90"""
)

THRESHOLD_SWEEP_SQL = with_raw(
    """
SELECT station, year, CAST(threshold AS INTEGER) AS threshold,
       count(*) FILTER (WHERE max_hi >= threshold) AS days, count(*) AS n_days
FROM daily CROSS JOIN (SELECT range AS threshold FROM range(80, 111)) AS t
GROUP BY station, year, threshold""",
    DAILY_MAX,
)

LOCAL_DAY_EXTREMES_SQL = with_raw(
    """
SELECT station, local_date, CAST(year(local_date) AS INTEGER) AS year, max(offset_minutes) AS offset_minutes,
       min(hi) AS min_hi, max(hi) AS max_hi, count(*) AS n_hours
FROM (
  SELECT h.station, h.hi, o.offset_minutes,
         CAST(h.date + to_days(CAST(floor((h.hour * 60 + coalesce(o.offset_minutes, 0)) / 1440) AS INTEGER))
              AS DATE) AS local_date
  FROM hourly h LEFT JOIN (
    SELECT station,
           CASE WHEN regexp_matches(trim(utc_offset), '^UTC(?:([+-])(\\d{1,2})(?::?(\\d{2}))?)?$') THEN
             (CASE WHEN regexp_extract(trim(utc_offset), '^UTC([+-])', 1) = '-' THEN -1 ELSE 1 END)
             * (coalesce(TRY_CAST(regexp_extract(trim(utc_offset), '^UTC[+-](\\d{1,2})', 1) AS INTEGER), 0) * 60
                + coalesce(TRY_CAST(regexp_extract(trim(utc_offset), '^UTC[+-]\\d{1,2}:?(\\d{2})$', 1) AS INTEGER), 0))
           END AS offset_minutes
    FROM stations) o ON o.station = h.station)
GROUP BY station, local_date"""
)

HEAT_RECORD_DAYS_SQL = with_raw(
    """
SELECT d.station, d.date, d.max_hi, max(e.max_hi) AS previous_record,
       arg_max(e.year, e.max_hi * 10000 + e.year) AS previous_year, count(*) AS earlier_years
FROM daily d JOIN daily e ON e.station = d.station AND e.year < d.year
 AND month(e.date) = month(d.date) AND day(e.date) = day(d.date)
GROUP BY d.station, d.date, d.max_hi HAVING d.max_hi > max(e.max_hi)""",
    DAILY_MAX,
)
