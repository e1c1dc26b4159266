"""DuckDB reference queries used by the tests to verify ``feature_updates``."""

from formline.plans.entries_sql import build_dedup_query, entries
from formline.plans.features_sql import BUILD_FEATURES, features


def any_differs(*columns: str) -> str:
    conditions = (
        f"(o.{name} IS NULL) <> (n.{name} IS NULL) OR abs(o.{name} - n.{name}) > 1e-9"
        for name in columns
    )
    return " OR ".join(conditions)


APPEND_SEASON_FEATURES = f"""
SELECT row_id, season, race, driver, team, position_quali, position_race, team_season_dnf, season_points,
       recent_form, quali_delta
FROM ({BUILD_FEATURES}) WHERE season >= 2024"""

AMENDED_FEATURES = f"""
SELECT row_id, season, race, driver,
       CASE WHEN o.team IS NULL THEN 'added'
            WHEN n.team IS NULL THEN 'removed'
            WHEN {any_differs("position_race", "points", "race_dnf")} THEN 'amended'
            WHEN {any_differs("team_season_dnf", "season_points", "recent_form")} THEN 'knock_on' END AS change,
       o.position_race AS old_position_race, n.position_race AS new_position_race,
       o.team_season_dnf AS old_team_season_dnf, n.team_season_dnf AS new_team_season_dnf,
       o.season_points AS old_season_points, n.season_points AS new_season_points,
       o.recent_form AS old_recent_form, n.recent_form AS new_recent_form
FROM ({features(entries(build_dedup_query("race_results", "ASC")))}) o
FULL JOIN ({BUILD_FEATURES}) n USING (row_id, season, race, driver)
WHERE change IS NOT NULL"""
