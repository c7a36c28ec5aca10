"""SQL statements (DuckDB dialect) of what the ingest and cleaning jobs return.

They are written independently of the DataFrame code (window ``row_number``
instead of struct minimums, inline formulas) and serve as its test: run over
the same raw tables registered as views under their names, each statement
must give the same rows as the job of the same name.

``RAW_CTES`` is the shared chain: parsed feed and old-layout readings, their
union, the deduplicated readings, per-reading humidity and heat index, and
the clean hourly table.
"""

from __future__ import annotations

# A text value is a number when, trimmed of spaces, it matches this pattern.
NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"


def parse(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), {NUMBER}) THEN CAST(trim({col}) AS DOUBLE) END"


def bad_text(col: str) -> str:
    return (
        f"NOT ({col} IS NULL OR trim({col}) = '' OR trim({col}) = 'M') "
        f"AND NOT regexp_full_match(trim({col}), {NUMBER})"
    )


def celsius(col: str) -> str:
    return f"round(({col} - 32e0) * 5e0 / 9e0, 2)"


def relative_humidity(t: str, d: str) -> str:
    b = f"((112e0 - 0.1e0 * {celsius(t)} + {celsius(d)}) / (112e0 + 0.9e0 * {celsius(t)}))"
    b2 = f"({b} * {b})"
    b4 = f"({b2} * {b2})"
    return f"CASE WHEN {d} <= {t} THEN 100e0 * ({b4} * {b4}) END"


def heat_index(t: str, h: str) -> str:
    simple = f"(0.5e0 * ({t} + 61e0 + ({t} - 68e0) * 1.2e0 + {h} * 0.094e0))"
    reg = (
        f"(-42.379e0 + 2.04901523e0 * {t} + 10.14333127e0 * {h} + -0.22475541e0 * {t} * {h}"
        f" + -0.00683783e0 * {t} * {t} + -0.05481717e0 * {h} * {h} + 0.00122874e0 * {t} * {t} * {h}"
        f" + 0.00085282e0 * {t} * {h} * {h} + -0.00000199e0 * {t} * {t} * {h} * {h})"
    )
    adjusted = (
        f"CASE WHEN {h} <= 13 AND {t} >= 80 AND {t} <= 112"
        f" THEN {reg} - (13e0 - {h}) / 4e0 * sqrt((17e0 - abs({t} - 95e0)) / 17e0)"
        f" WHEN {h} > 85 AND {t} >= 80 AND {t} <= 87"
        f" THEN {reg} + ({h} - 85e0) / 10e0 * (87e0 - {t}) / 5e0 ELSE {reg} END"
    )
    return (
        f"round_even(CASE WHEN {h} IS NULL OR {t} IS NULL THEN NULL WHEN {t} <= 40 THEN {t}"
        f" WHEN {simple} <= 79 THEN {simple} ELSE {adjusted} END, 0)"
    )


def exact_avg(expr: str) -> str:
    """Mean from an exact sum in 1e-9 units, as the library's exact mean."""
    return (f"CASE WHEN min({expr}) = max({expr}) THEN min({expr}) "
            f"WHEN count(*) FILTER (WHERE NOT (abs({expr}) < 1e9)) > 0 THEN avg({expr}) "
            f"WHEN count({expr}) > 0 THEN CAST(sum(CASE WHEN abs({expr}) < 1e9 THEN "
            f"CAST(floor(({expr}) * 1e9 + 0.5) AS HUGEINT) END) AS DOUBLE) / count({expr}) / 1e9 END")


def calendar(date: str) -> str:
    return (
        f"CAST(year({date}) AS INTEGER) AS year, CAST(month({date}) AS INTEGER) AS month, "
        f"CAST(day({date}) AS INTEGER) AS day"
    )


def hourly_cte(name: str, source: str) -> str:
    """Clean hourly rows of readings ``source`` (station, valid, temp_f, dew_f)."""
    return f"""
{name}_rh AS (
  SELECT station, valid, CAST(valid AS DATE) AS date, CAST(hour(valid) AS INTEGER) AS hour,
         temp_f, dew_f, {relative_humidity('temp_f', 'dew_f')} AS rh
  FROM {source}),
{name}_hi AS (SELECT *, {heat_index('temp_f', 'rh')} AS hi FROM {name}_rh),
{name} AS (
  SELECT station, date, {calendar('date')}, hour,
         avg(temp_f) AS temp, avg(dew_f) AS dew, avg(rh) AS rh, avg(hi) AS hi, count(*) AS n_obs
  FROM {name}_hi GROUP BY station, date, hour HAVING count(rh) = count(*))"""


RAW_CTES = f"""
feed AS (
  SELECT station, valid, {parse('tmpf')} AS temp_f, {parse('dwpf')} AS dew_f,
         {parse('relh')} AS rh_reported, {parse('feel')} AS feel_f, received_at, 'feed' AS source
  FROM observations),
legacy AS (
  SELECT upper(trim(location)) AS station, date_time AS valid, {parse('temperature')} AS temp_f,
         {parse('dew_point')} AS dew_f, {parse('relative_humidity')} AS rh_reported,
         CAST(NULL AS DOUBLE) AS feel_f, CAST(NULL AS TIMESTAMP) AS received_at, 'legacy' AS source
  FROM legacy_observations),
readings AS (SELECT * FROM feed UNION ALL SELECT * FROM legacy),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY station, valid
           ORDER BY CASE WHEN source = 'legacy' THEN 0 ELSE 1 END, received_at, temp_f, dew_f) AS rn
  FROM readings WHERE temp_f IS NOT NULL AND dew_f IS NOT NULL),
deduped AS (SELECT station, valid, temp_f, dew_f, source FROM ranked WHERE rn = 1),
{hourly_cte('hourly', 'deduped')}"""


def with_raw(select: str, extra_ctes: str = "") -> str:
    """``select`` over the shared chain (plus ``extra_ctes``)."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {RAW_CTES}{more}\n{select}"


INGESTED_OBSERVATIONS_SQL = with_raw(
    "SELECT station, valid, temp_f, dew_f, rh_reported, feel_f, received_at FROM feed"
)

HARMONISED_READINGS_SQL = with_raw("SELECT * FROM readings")

QUARANTINED_TEXT_SQL = f"""
SELECT 'observations' AS source_table, station, valid, 'tmpf' AS column_name, tmpf AS raw_value
FROM observations WHERE {bad_text('tmpf')}
UNION ALL
SELECT 'observations', station, valid, 'dwpf', dwpf FROM observations WHERE {bad_text('dwpf')}
UNION ALL
SELECT 'observation_updates', station, valid, 'tmpf', tmpf FROM observation_updates WHERE {bad_text('tmpf')}
UNION ALL
SELECT 'observation_updates', station, valid, 'dwpf', dwpf FROM observation_updates WHERE {bad_text('dwpf')}
UNION ALL
SELECT 'legacy_observations', upper(trim(location)), date_time, 'temperature', temperature
FROM legacy_observations WHERE {bad_text('temperature')}
UNION ALL
SELECT 'legacy_observations', upper(trim(location)), date_time, 'dew_point', dew_point
FROM legacy_observations WHERE {bad_text('dew_point')}"""

DEDUPED_READINGS_SQL = with_raw("SELECT * FROM deduped")

READING_HEAT_INDEX_SQL = with_raw(
    f"SELECT station, valid, date, {calendar('date')}, hour, temp_f, dew_f, rh, hi FROM hourly_hi"
)

CLEAN_HOURLY_SQL = with_raw("SELECT * FROM hourly")

LEGACY_CONFLICTS_SQL = with_raw(
    """
SELECT l.station, l.valid, l.temp_f AS legacy_temp, l.dew_f AS legacy_dew,
       f.temp_f AS feed_temp, f.dew_f AS feed_dew
FROM kept_legacy l JOIN kept_feed f USING (station, valid)
WHERE l.temp_f IS DISTINCT FROM f.temp_f OR l.dew_f IS DISTINCT FROM f.dew_f""",
    """
usable_by_layout AS (
  SELECT *, row_number() OVER (PARTITION BY station, valid, source ORDER BY received_at, temp_f, dew_f) AS k
  FROM readings WHERE temp_f IS NOT NULL AND dew_f IS NOT NULL),
kept_legacy AS (SELECT * FROM usable_by_layout WHERE k = 1 AND source = 'legacy'),
kept_feed AS (SELECT * FROM usable_by_layout WHERE k = 1 AND source = 'feed')""",
)

FEED_QUARANTINE_SQL = f"""
SELECT 'observations' AS source_table, station, valid, 'tmpf' AS column_name, tmpf AS raw_value
FROM observations WHERE {bad_text('tmpf')}
UNION ALL
SELECT 'observations', station, valid, 'dwpf', dwpf FROM observations WHERE {bad_text('dwpf')}"""

SUSPECT_READINGS_SQL = with_raw(
    """
SELECT station, valid, column_name, 'range' AS rule, value FROM checked
WHERE value < low OR value > high
UNION ALL
SELECT station, valid, column_name, 'spike' AS rule, value FROM checked
WHERE valid - earlier <= INTERVAL 2 HOURS AND later - valid <= INTERVAL 2 HOURS
  AND ((value - before > 35 AND value - after > 35) OR (before - value > 35 AND after - value > 35))""",
    """
cells AS (
  SELECT station, valid, 'temp_f' AS column_name, temp_f AS value, -60 AS low, 130 AS high FROM deduped
  UNION ALL
  SELECT station, valid, 'dew_f', dew_f, -90, 90 FROM deduped),
checked AS (
  SELECT *, lag(valid) OVER w AS earlier, lead(valid) OVER w AS later,
         lag(value) OVER w AS before, lead(value) OVER w AS after
  FROM cells WINDOW w AS (PARTITION BY station, column_name ORDER BY valid))""",
)
