"""SQL statements (DuckDB dialect) of what the re-download jobs return."""

from __future__ import annotations

from swelter.plans.ingest_sql import hourly_cte, parse, with_raw

UPDATE_CTES = f"""
upd AS (
  SELECT station, valid, {parse('tmpf')} AS temp_f, {parse('dwpf')} AS dew_f, received_at
  FROM observation_updates),
upd_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, valid ORDER BY received_at DESC, temp_f, dew_f) AS k
  FROM upd WHERE temp_f IS NOT NULL AND dew_f IS NOT NULL),
upd_latest AS (SELECT station, valid, temp_f, dew_f FROM upd_ranked WHERE k = 1),
merged AS (
  SELECT station, valid, temp_f, dew_f, 'update' AS origin FROM upd_latest
  UNION ALL
  SELECT d.station, d.valid, d.temp_f, d.dew_f, d.source FROM deduped d
  WHERE NOT EXISTS (SELECT 1 FROM upd_latest u WHERE u.station = d.station AND u.valid = d.valid)),
{hourly_cte('refreshed', 'merged')},
upd_first AS (
  SELECT *, row_number() OVER (PARTITION BY station, valid ORDER BY received_at, temp_f, dew_f) AS k
  FROM upd WHERE temp_f IS NOT NULL AND dew_f IS NOT NULL),
upd_kept AS (SELECT station, valid, temp_f, dew_f FROM upd_first WHERE k = 1),
{hourly_cte('updates_hourly', 'upd_kept')}"""


def with_updates(select: str) -> str:
    return with_raw(select, UPDATE_CTES.strip())


MERGED_READINGS_SQL = with_updates("SELECT * FROM merged")

REFRESHED_HOURLY_SQL = with_updates("SELECT * FROM refreshed")

UPDATES_HOURLY_SQL = with_updates("SELECT * FROM updates_hourly")

HOURLY_CHANGES_SQL = with_updates(
    """
SELECT coalesce(b.station, a.station) AS station, coalesce(b.date, a.date) AS date,
       coalesce(b.hour, a.hour) AS hour,
       CASE WHEN b.station IS NULL THEN 'added' WHEN a.station IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.temp AS old_temp, a.temp AS new_temp, b.hi AS old_hi, a.hi AS new_hi,
       b.n_obs AS old_n_obs, a.n_obs AS new_n_obs
FROM hourly b FULL JOIN refreshed a ON a.station = b.station AND a.date = b.date AND a.hour = b.hour
WHERE b.station IS NULL OR a.station IS NULL OR b.n_obs <> a.n_obs
   OR abs(b.temp - a.temp) > 1e-9 * greatest(abs(b.temp), abs(a.temp))
   OR abs(b.dew - a.dew) > 1e-9 * greatest(abs(b.dew), abs(a.dew))
   OR abs(b.rh - a.rh) > 1e-9 * greatest(abs(b.rh), abs(a.rh))
   OR abs(b.hi - a.hi) > 1e-9 * greatest(abs(b.hi), abs(a.hi))"""
)
