"""DuckDB reference queries used by the tests to verify ``baselines``."""

from formline.plans.entries_sql import ENTRIES
from formline.plans.features_sql import BUILD_FEATURES

HIT_RATE = """count(*) AS events, max(race_number) - min(race_number) + 1 AS event_span,
count(*) FILTER (position_race = 1) AS hits, hits / event_span AS hit_rate"""

BEST_QUALIFIERS = f"""
SELECT * FROM ({ENTRIES}) QUALIFY row_number() OVER (PARTITION BY race_number ORDER BY position_quali, row_id) = 1"""

POLE_HIT_RATE = f"SELECT season, {HIT_RATE}, hits / events AS hit_share FROM ({BEST_QUALIFIERS}) GROUP BY season"

BASELINE_HIT_RATES = f"""
WITH scored AS (
    SELECT row_id, race_number, position_race,
           unnest(['position_quali', 'quali_delta', 'recent_form', 'team_season_dnf', 'season_points']) AS rule,
           unnest([position_quali, quali_delta, recent_form, team_season_dnf, -season_points]) AS score
    FROM ({BUILD_FEATURES}) WHERE season >= 2021
), picks AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY rule, race_number ORDER BY score NULLS LAST, row_id) = 1
)
SELECT rule, {HIT_RATE} FROM picks GROUP BY rule"""

FORM_WINDOW_SWEEP = f"""
WITH formed AS (
    SELECT *, avg(position_race) OVER (PARTITION BY form_length, driver ORDER BY season, race_number
                  ROWS BETWEEN form_length PRECEDING AND 1 PRECEDING) AS form
    FROM (SELECT *, unnest(range(1, 11))::INT AS form_length FROM ({ENTRIES}))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY form_length, race_number ORDER BY coalesce(form, 0), row_id) AS place
    FROM formed WHERE season < 2021
)
SELECT form_length, count(form) AS scored, avg(abs(form - position_race)) AS mean_abs_error,
       count(*) FILTER (place = 1 AND win = 1) AS hits, max(race_number) - min(race_number) + 1 AS event_span,
       hits / event_span AS hit_rate
FROM ranked GROUP BY form_length"""
