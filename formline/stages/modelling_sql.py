"""DuckDB reference queries used to test the ``modelling`` stages that do not fit a model."""

from formline.plans.baselines_sql import BEST_QUALIFIERS, HIT_RATE
from formline.plans.entries_sql import ENTRIES
from formline.plans.features_sql import BUILD_FEATURES
from formline.plans.model_inputs_sql import DESIGN_MATRIX, INDICATOR_LEVELS, SPLIT
from formline.plans.tips_sql import ATTACHED_TIPS

STANDARDIZE = f"SELECT row_id, quali_delta, quali_delta_z FROM ({BUILD_FEATURES})"

ONE_HOT_DROP_FIRST = f"""
SELECT row_id, driver, team, race, driver_slot, team_slot, race_slot
FROM ({BUILD_FEATURES}) JOIN ({DESIGN_MATRIX}) USING (row_id)"""

SELECT_FEATURES = f"""
SELECT slot, field || '=' || level AS term FROM ({INDICATOR_LEVELS}) WHERE slot IS NOT NULL
UNION ALL VALUES (0, 'position_quali'), (1, 'recent_form'), (2, 'quali_delta_z'), (3, 'team_season_dnf')"""

ASSEMBLE_FEATURES = f"""
SELECT * FROM (
    SELECT row_id, unnest([0, 1, 2, 3, driver_slot, team_slot, race_slot]) AS slot,
           unnest([position_quali, recent_form, quali_delta_z, team_season_dnf, 1, 1, 1]) AS value
    FROM ({DESIGN_MATRIX})
) WHERE slot IS NOT NULL"""

TEMPORAL_SPLIT = f"SELECT row_id, season, {SPLIT} FROM ({ENTRIES})"

ATTACH_PREDICTIONS = (
    f"SELECT tipster, row_id, race_number, position_race, score FROM ({ATTACHED_TIPS})"
)

TOP_PICK = f"""
SELECT row_id, race_number, {SPLIT}, position_race, position_quali AS score,
       row_number() OVER (PARTITION BY race_number ORDER BY position_quali, row_id) = 1 AS is_pick
FROM ({ENTRIES})"""

CORRECT_PICKS = f"SELECT race_number, row_id FROM ({BEST_QUALIFIERS}) WHERE win = 1"

WINNER_HIT_RATE = f"SELECT {SPLIT}, {HIT_RATE}, hits / events AS hit_share FROM ({BEST_QUALIFIERS}) GROUP BY split"

EVENT_SPAN = f"SELECT split, events, event_span FROM ({WINNER_HIT_RATE})"
