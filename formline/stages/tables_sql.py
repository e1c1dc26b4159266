"""DuckDB reference queries used to test the ``tables`` stages."""

from formline.plans.entries_sql import ALL_RESULTS, JOIN_RESULTS
from formline.plans.features_sql import BUILD_FEATURES
from formline.plans.files_sql import WRITE_RESULT_CSV

CSV_CREATE = f"SELECT * EXCLUDE (kind, race_time, points) FROM ({WRITE_RESULT_CSV}) WHERE kind = 'quali'"

CSV_APPEND = (
    f"SELECT * EXCLUDE (kind, q1, q2, q3) FROM ({WRITE_RESULT_CSV}) WHERE kind = 'race'"
)

UNION_BATCHES = ALL_RESULTS

PROJECT_COLUMNS = (
    f"SELECT season, race, driver, pos_quali, pos_race FROM ({JOIN_RESULTS})"
)

MULTI_KEY_SORT = """
SELECT driver, season, row_id, row_number() OVER (ORDER BY driver NULLS LAST, season, row_id) AS sort_no
FROM quali_results"""

PREVIEW = (
    f"SELECT * EXCLUDE (quali_delta_z) FROM ({BUILD_FEATURES}) ORDER BY row_id LIMIT 50"
)
