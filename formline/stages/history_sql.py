"""DuckDB reference queries used to test the ``history`` stages."""

from formline.plans.entries_sql import ENTRIES
from formline.plans.features_sql import BUILD_FEATURES

EVENT_ORDINAL = f"SELECT DISTINCT season, race, race_number FROM ({BUILD_FEATURES})"

GROUP_PRIOR_SUM = f"""
SELECT season, race_number, team, sum(race_dnf)::BIGINT AS race_dnf,
       (sum(sum(race_dnf)) OVER (PARTITION BY season, team ORDER BY race_number) - sum(race_dnf))::BIGINT
           AS team_season_dnf
FROM ({ENTRIES}) GROUP BY season, race_number, team"""

GROUP_EVENT_SUM = f"SELECT season, race_number, team, race_dnf FROM ({GROUP_PRIOR_SUM})"

JOIN_GROUP_HISTORY = f"""
SELECT row_id, race_number, driver, team, team_season_dnf
FROM ({ENTRIES}) JOIN ({GROUP_PRIOR_SUM}) USING (race_number, team)"""

ENTITY_PRIOR_SUM = (
    f"SELECT driver, season, race_number, points, season_points FROM ({BUILD_FEATURES})"
)

TRAILING_MEAN = f"SELECT driver, season, race_number, position_race, recent_form FROM ({BUILD_FEATURES})"

JOIN_ENTITY_HISTORY = f"SELECT row_id, season, race, driver, position_quali, recent_form FROM ({BUILD_FEATURES})"

EVENT_BEST = (
    f"SELECT row_id, season, race, best_time, event_best_time FROM ({BUILD_FEATURES})"
)

GAP_TO_BEST = f"SELECT row_id, season, race, quali_delta FROM ({BUILD_FEATURES})"
