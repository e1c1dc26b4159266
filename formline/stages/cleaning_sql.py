"""DuckDB reference queries used to test the ``cleaning`` stages."""

from formline.plans.entries_sql import (
    ALL_RESULTS,
    SESSIONS_PARSEABLE,
    RETIRED,
    lap_seconds,
    position,
)
from formline.plans.features_sql import BEST_TIME, LAST_TIME, session_seconds

RANK_CODES_TO_INT = (
    f"SELECT kind, row_id, pos, {position('pos')} AS position FROM ({ALL_RESULTS})"
)

WIN_FLAG = f"SELECT row_id, pos, CASE WHEN {position('pos')} = 1 THEN 1 ELSE 0 END AS win FROM race_results"

DNF_FLAG = f"SELECT row_id, race_time, {RETIRED} AS race_dnf FROM race_results"

CASCADE_FILL = "SELECT row_id, q1, coalesce(q2, q1) AS q2, coalesce(q3, q2, q1) AS q3 FROM quali_results"

PARSE_DURATION = f"""
SELECT *, {lap_seconds("text")} AS seconds
FROM (SELECT row_id, unnest(['q1', 'q2', 'q3']) AS session, unnest([q1, q2, q3]) AS text FROM quali_results)
WHERE text IS NOT NULL"""

MISSING_TIME_SENTINEL = f"""
SELECT row_id, {session_seconds("q1")} AS q1, {session_seconds("q2")} AS q2, {session_seconds("q3")} AS q3
FROM (SELECT * FROM quali_results WHERE {SESSIONS_PARSEABLE})"""

ROW_MINIMUM = f"""
SELECT row_id, {BEST_TIME} AS best_time, {LAST_TIME} AS q3
FROM (SELECT * FROM quali_results WHERE {SESSIONS_PARSEABLE})"""

CANONICAL_NAMES = """
SELECT row_id, r.team AS raw_name, coalesce(standard_name, r.team) AS team
FROM race_results r LEFT JOIN team_aliases a ON r.team = a.raw_name"""
