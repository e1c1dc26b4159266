"""DuckDB reference queries used by the tests to verify ``features``."""

from formline.plans.entries_sql import (
    ENTRIES,
    FIRST_QUALIFYING_ROWS,
    SESSIONS_PARSEABLE,
    lap_seconds,
    position,
)


def session_seconds(column: str) -> str:
    return f"coalesce({lap_seconds(column)}, 6000039.999::DOUBLE)"


LAST_TIME = session_seconds("coalesce(q3, q2, q1)")
BEST_TIME = f"least({session_seconds('q1')}, {session_seconds('coalesce(q2, q1)')}, {LAST_TIME})"


def features(entries_query: str) -> str:
    return f"""
WITH timed AS (
    SELECT * REPLACE ({LAST_TIME} AS q3), {BEST_TIME} AS best_time FROM ({entries_query})
), related AS (
    SELECT *,
           coalesce(sum(race_dnf) OVER (PARTITION BY season, team ORDER BY race_number
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS team_season_dnf,
           sum(points) OVER (PARTITION BY season, driver ORDER BY race_number) - points AS season_points,
           coalesce(avg(position_race) OVER (PARTITION BY driver ORDER BY season, race_number
               ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS recent_form,
           min(best_time) OVER (PARTITION BY race_number) AS event_best_time,
           best_time - event_best_time AS quali_delta
    FROM timed
)
SELECT row_id, season, race, driver, coalesce(standard_name, team) AS team, race_number, position_quali,
       position_race, win, race_dnf, points, team_season_dnf, season_points, recent_form, q3, best_time,
       event_best_time, quali_delta,
       coalesce((quali_delta - avg(quali_delta) OVER ()) / nullif(stddev_pop(quali_delta) OVER (), 0), 0)
           AS quali_delta_z
FROM related LEFT JOIN team_aliases ON team = raw_name"""


BUILD_FEATURES = features(ENTRIES)

UPCOMING_RACE_FEATURES = f"""
WITH past AS ({ENTRIES}), waiting AS (
    SELECT *, {position("pos")} AS position_quali, {BEST_TIME} AS best_time
    FROM ({FIRST_QUALIFYING_ROWS}) ANTI JOIN race_results USING (season, race)
    WHERE position_quali IS NOT NULL AND {SESSIONS_PARSEABLE}
)
SELECT row_id, season, race, driver, coalesce(standard_name, team) AS team, position_quali, best_time,
       best_time - min(best_time) OVER (PARTITION BY season, race) AS quali_delta,
       (SELECT coalesce(sum(p.race_dnf), 0) FROM past p
        WHERE p.team = w.team AND p.season = w.season AND p.row_id < w.row_id)::BIGINT AS team_season_dnf,
       (SELECT coalesce(sum(p.points), 0) FROM past p
        WHERE p.driver = w.driver AND p.season = w.season AND p.row_id < w.row_id) AS season_points,
       (SELECT coalesce(list_avg(list(p.position_race ORDER BY p.season DESC, p.row_id DESC)[:6]), 0) FROM past p
        WHERE p.driver = w.driver AND (p.season < w.season OR p.season = w.season AND p.row_id < w.row_id))
           AS recent_form
FROM waiting w LEFT JOIN team_aliases ON team = raw_name"""
