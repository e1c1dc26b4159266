"""DuckDB reference query used by the tests to verify the CSV round trip in ``files``."""

from formline.plans.entries_sql import ALL_RESULTS

WRITE_RESULT_CSV = f"""
SELECT kind, row_id, nullif(race, '') AS race, season, nullif(pos, '') AS pos, car_number,
       nullif(driver, '') AS driver, nullif(team, '') AS team, nullif(q1, '') AS q1, nullif(q2, '') AS q2,
       nullif(q3, '') AS q3, laps, nullif(race_time, '') AS race_time, points
FROM ({ALL_RESULTS})"""
