"""DuckDB reference queries used by the tests to verify the ``race_table`` plans."""

from formline.plans.entries_sql import NAMES_NOT_NULL

UPSERT_RACE_RESULTS = f"""
SELECT season, race, driver, row_id, min(row_id) OVER same_start AS first_row_id,
       pos, car_number, team, laps, race_time, points
FROM race_results WHERE {NAMES_NOT_NULL}
WINDOW same_start AS (PARTITION BY season, race, driver)
QUALIFY row_id = max(row_id) OVER same_start"""

SORTED_DRIVER_HISTORY = """
SELECT row_id, driver, season, race, pos,
       row_number() OVER (ORDER BY driver NULLS LAST, season, row_id) AS sort_no,
       CASE WHEN driver IS NOT NULL
            THEN row_number() OVER (PARTITION BY driver ORDER BY season, row_id) END AS career_no
FROM race_results"""
