"""DuckDB reference queries used to test the final output of the ``results`` streams."""

from formline.plans.entries_sql import (
    CURRENT_RACE_ROWS,
    ENTRIES,
    NAMES_NOT_NULL,
    RETIRED,
    position,
)

STREAM_ENTRIES = f"""
SELECT row_id, race_row_id, season, race, driver, team, position_quali, position_race, win, race_dnf, points
FROM ({ENTRIES})"""

STREAM_DRIVER_FORM = f"""
WITH placed AS (
    SELECT *, {position("pos")} AS place FROM race_results WHERE {NAMES_NOT_NULL} AND place IS NOT NULL
), counting AS (
    SELECT *, min(row_id) OVER same_start AS first_row, max(season) OVER (PARTITION BY driver) AS last_season
    FROM placed WINDOW same_start AS (PARTITION BY season, race, driver)
    QUALIFY row_id = max(row_id) OVER same_start
)
SELECT driver, count(*) AS starts, last_season, last(race ORDER BY season, first_row) AS last_race,
       coalesce(sum(points) FILTER (season = last_season), 0) AS season_points,
       list_avg(list(place ORDER BY season DESC, first_row DESC)[:6]) AS next_form
FROM counting GROUP BY driver, last_season"""

STREAM_TEAM_DNFS = f"""
SELECT season, team, count(*) AS starts, sum({RETIRED})::BIGINT AS dnfs, dnfs / starts AS dnf_rate
FROM ({CURRENT_RACE_ROWS}) GROUP BY season, team"""
