"""DuckDB reference queries used by the tests to verify ``entries``."""

NAMES_NOT_NULL = "race IS NOT NULL AND driver IS NOT NULL AND team IS NOT NULL"
LAP_TIME = r"'(?:([0-9]{1,9}):)?([0-9]{1,9})\.([0-9]{1,9})'"


def place(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN try_cast({column} AS INT) END"


def position(column: str) -> str:
    return f"CASE WHEN {column} IN ('NC', 'DQ', 'RT', 'EX') THEN 26 ELSE {place(column)} END"


def lap_seconds(column: str) -> str:
    minutes, seconds, millis = (
        f"try_cast(regexp_extract({column}, {LAP_TIME}, {n}) AS DOUBLE)"
        for n in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match({column}, {LAP_TIME})
        THEN coalesce({minutes}, 0) * 60 + {seconds} + {millis} / 1000 END"""


RETIRED = "CASE WHEN race_time IN ('DNF', 'DNS') THEN 1 ELSE 0 END"
SESSIONS_PARSEABLE = " AND ".join(
    f"({name} IS NULL OR {name} IN ('DNF', 'DNS', 'DEL') OR regexp_full_match({name}, {LAP_TIME}))"
    for name in ("q1", "q2", "q3")
)


def build_dedup_query(table: str, sort_direction: str) -> str:
    return f"""SELECT * FROM {table} WHERE {NAMES_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY season, race, driver ORDER BY row_id {sort_direction}) = 1"""


FIRST_QUALIFYING_ROWS = build_dedup_query("quali_results", "ASC")
CURRENT_RACE_ROWS = build_dedup_query("race_results", "DESC")
ALL_RESULTS = """SELECT 'quali' AS kind, * FROM quali_results
UNION ALL BY NAME SELECT 'race' AS kind, * FROM race_results"""


def entries(race_query: str) -> str:
    return f"""
WITH pairs AS (
    SELECT q.row_id, r.row_id AS race_row_id, season, race, driver, team, q1, q2, q3, points,
           {position("q.pos")} AS position_quali, {position("r.pos")} AS position_race, {RETIRED} AS race_dnf
    FROM ({FIRST_QUALIFYING_ROWS}) q JOIN ({race_query}) r USING (season, race, driver, team)
    WHERE q.car_number IS NOT DISTINCT FROM r.car_number
), valid AS (
    SELECT *, min(row_id) OVER (PARTITION BY season, race) AS first_row FROM pairs
    WHERE position_quali IS NOT NULL AND position_race IS NOT NULL AND {SESSIONS_PARSEABLE}
)
SELECT *, dense_rank() OVER (ORDER BY first_row) AS race_number, (position_race = 1)::INT AS win FROM valid"""


ENTRIES = entries(CURRENT_RACE_ROWS)

CLEAN_ENTRIES = f"""
SELECT row_id, season, race, driver, team, race_number, position_quali, position_race, win, race_dnf, points
FROM ({ENTRIES})"""

VALIDATE_RESULTS = f"""
WITH used AS (
    SELECT unnest(['quali', 'race']) AS kind, unnest([row_id, race_row_id]) AS row_id FROM ({ENTRIES})
), counting AS (
    SELECT 'quali' AS kind, row_id, true AS counts FROM ({FIRST_QUALIFYING_ROWS})
    UNION ALL SELECT 'race', row_id, true FROM ({CURRENT_RACE_ROWS})
)
SELECT kind, row_id, season, race, driver,
       CASE WHEN NOT ({NAMES_NOT_NULL}) THEN 'null_key'
            WHEN counts IS NULL THEN 'repeat'
            WHEN {position("pos")} IS NULL THEN 'bad_position'
            WHEN NOT ({SESSIONS_PARSEABLE}) THEN 'bad_time'
            ELSE 'no_partner' END AS reason
FROM ({ALL_RESULTS}) ANTI JOIN used USING (kind, row_id) LEFT JOIN counting USING (kind, row_id)"""

JOIN_RESULTS = """
SELECT q.row_id AS quali_row_id, r.row_id AS race_row_id, q.race, q.season, q.driver, q.team, q.pos AS pos_quali,
       q1, q2, q3, q.laps AS laps_quali, r.pos AS pos_race, r.laps AS laps_race, race_time, points
FROM quali_results q JOIN race_results r
  ON q.season = r.season AND q.race IS NOT DISTINCT FROM r.race AND q.driver IS NOT DISTINCT FROM r.driver
 AND q.team IS NOT DISTINCT FROM r.team AND q.car_number IS NOT DISTINCT FROM r.car_number"""

UNMATCHED_RESULTS = f"""
SELECT kind, row_id, season, race, driver, team,
       CASE WHEN count(DISTINCT kind) OVER (PARTITION BY season, race) = 1 THEN 'no_event'
            WHEN count(DISTINCT kind) OVER (PARTITION BY season, race, driver) = 1 THEN 'no_driver'
            WHEN count(DISTINCT kind) OVER (PARTITION BY season, race, driver, team) = 1 THEN 'team_differs'
            ELSE 'car_differs' END AS reason,
       kind = 'race' AND pos IS NOT DISTINCT FROM '1' AS lost_winner
FROM ({ALL_RESULTS})
QUALIFY count(DISTINCT kind) OVER (PARTITION BY season, race, driver, team, car_number) = 1"""

PREVIEW_RESULTS = f"""
WITH heads AS (
    (SELECT 'quali' AS kind, row_id AS quali_row_id, pos AS pos_quali, * FROM quali_results ORDER BY row_id LIMIT 5)
    UNION ALL BY NAME
    (SELECT 'race' AS kind, row_id AS race_row_id, pos AS pos_race, * FROM race_results ORDER BY row_id LIMIT 25)
    UNION ALL BY NAME
    (SELECT 'joined' AS kind, * FROM ({JOIN_RESULTS}) ORDER BY quali_row_id, race_row_id LIMIT 50)
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY quali_row_id, race_row_id))::INT AS place,
       quali_row_id, race_row_id, season, race, driver, team, pos_quali, pos_race
FROM heads"""

EVENT_SUMMARY = f"""
SELECT race_number, season, race, count(*) AS entries, sum(race_dnf)::BIGINT AS dnfs,
       first(driver ORDER BY position_quali, row_id) AS pole_driver, sum(win)::BIGINT AS winners,
       first(driver ORDER BY row_id) FILTER (win = 1) AS winner,
       first(position_quali ORDER BY row_id) FILTER (win = 1) AS winner_position_quali
FROM ({ENTRIES}) GROUP BY race_number, season, race"""
