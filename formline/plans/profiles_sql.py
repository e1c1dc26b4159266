"""DuckDB reference queries used by the tests to verify the ``profiles`` plans."""

from itertools import combinations

from formline.plans.entries_sql import ENTRIES, FIRST_QUALIFYING_ROWS, lap_seconds
from formline.plans.features_sql import BUILD_FEATURES

FEATURE_PROFILE = f"""
WITH cells AS (
    SELECT season,
           unnest(['position_quali', 'recent_form', 'quali_delta', 'team_season_dnf', 'season_points']) AS feature,
           unnest([position_quali, recent_form, quali_delta, team_season_dnf, season_points]) AS value
    FROM ({BUILD_FEATURES})
), training AS (
    SELECT feature, avg(value) AS centre, nullif(stddev_pop(value), 0) AS spread
    FROM cells WHERE season < 2021 GROUP BY feature
)
SELECT season, feature, count(value) AS filled, count(*) - count(value) AS missing, min(value) AS lowest,
       max(value) AS highest, avg(value) AS mean, stddev_pop(value) AS deviation,
       (avg(value) - centre) / spread AS drift
FROM cells LEFT JOIN training USING (feature) GROUP BY season, feature, centre, spread"""

_CORRELATION_COLUMNS = "position_quali position_race quali_delta recent_form season_points team_season_dnf win".split()
_PAIRWISE_CORRELATIONS = "\nUNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count({a} + {b}) AS pairs,
       nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation FROM training"""
    for a, b in combinations(_CORRELATION_COLUMNS, 2)
)
FEATURE_CORRELATIONS = f"""
WITH training AS MATERIALIZED (SELECT * FROM ({BUILD_FEATURES}) WHERE season < 2021)
{_PAIRWISE_CORRELATIONS}"""

QUALIFYING_GAPS = f"""
SELECT *, min(best_time) OVER (PARTITION BY season, race) AS event_best_time, best_time - event_best_time AS gap
FROM (SELECT row_id, season, race, driver,
             least({lap_seconds("q1")}, {lap_seconds("q2")}, {lap_seconds("q3")}) AS best_time
      FROM ({FIRST_QUALIFYING_ROWS}))"""

GRID_TO_FINISH = f"""
SELECT position_quali, position_race, count(*) AS entries, sum(race_dnf)::BIGINT AS dnfs,
       count(*) / sum(count(*)) OVER (PARTITION BY position_quali) AS share,
       sum(count(*)) OVER (PARTITION BY position_quali ORDER BY position_race)
           / sum(count(*)) OVER (PARTITION BY position_quali) AS share_or_better
FROM ({ENTRIES}) GROUP BY position_quali, position_race"""

GRID_EFFECT_BY_RACE = f"""
SELECT race, count(*) AS entries, count(DISTINCT season) AS seasons,
       CASE WHEN count(DISTINCT position_quali) > 1 THEN regr_slope(position_race, position_quali) END AS slope,
       avg(position_race) - slope * avg(position_quali) AS intercept,
       nullif(corr(position_race, position_quali), 'NaN'::DOUBLE) ** 2 AS r_squared
FROM ({ENTRIES}) GROUP BY race"""
