"""DuckDB reference queries used by the tests to verify the ``model_inputs`` plans."""

from formline.plans.features_sql import BUILD_FEATURES


def levels(relation: str) -> str:
    return f"""
WITH counted AS (
    SELECT field_no, field, level, count(*) FILTER (season < 2021) AS train_rows,
           count(*) FILTER (season >= 2021) AS test_rows, count(*) FILTER (season < 2021 AND win = 1) AS train_wins,
           level > min(level) OVER (PARTITION BY field) AS has_slot
    FROM (SELECT season, win, unnest([1, 2, 3]) AS field_no, unnest(['driver', 'team', 'race']) AS field,
                 unnest([driver, team, race]) AS level FROM {relation})
    GROUP BY field_no, field, level
)
SELECT field, level,
       (CASE WHEN has_slot THEN 3 + row_number() OVER (PARTITION BY has_slot ORDER BY field_no, level) END)::INT
           AS slot,
       train_rows, test_rows, train_wins
FROM counted"""


WITH_LEVELS = """features
LEFT JOIN levels d ON d.field = 'driver' AND d.level = driver
LEFT JOIN levels t ON t.field = 'team' AND t.level = team
LEFT JOIN levels r ON r.field = 'race' AND r.level = race"""
SLOTS = "d.slot AS driver_slot, t.slot AS team_slot, r.slot AS race_slot"
WIDTH = "(SELECT 4 + count(slot) FROM levels)::INT AS width"
SPLIT = "CASE WHEN season < 2021 THEN 'train' ELSE 'test' END AS split"

INDICATOR_LEVELS = levels(f"({BUILD_FEATURES})")

DESIGN_MATRIX = f"""
WITH features AS ({BUILD_FEATURES}), levels AS ({levels("features")})
SELECT row_id, race_number, {SPLIT}, position_race, win, position_quali, recent_form, quali_delta_z,
       team_season_dnf, {SLOTS}, {WIDTH}
FROM {WITH_LEVELS}"""

TRAIN_FITTED_INPUTS = f"""
WITH features AS ({BUILD_FEATURES}), training AS (SELECT * FROM features WHERE season < 2021),
     levels AS ({levels("training")})
SELECT row_id,
       (quali_delta - (SELECT avg(quali_delta) FROM training))
           / (SELECT coalesce(nullif(stddev_pop(quali_delta), 0), 1) FROM training) AS quali_delta_z,
       {SLOTS}, (d.level IS NULL)::INT + (t.level IS NULL)::INT + (r.level IS NULL)::INT AS unseen, {WIDTH}
FROM {WITH_LEVELS}
WHERE season >= 2021 AND EXISTS (SELECT 1 FROM training)"""
