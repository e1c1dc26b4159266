"""DuckDB reference queries that the tests use to verify the output of ``tips``."""

from formline.plans.baselines_sql import BEST_QUALIFIERS, HIT_RATE
from formline.plans.entries_sql import ENTRIES

ATTACHED_TIPS = f"""
SELECT * FROM race_tips JOIN ({ENTRIES}) USING (season, race, driver) WHERE NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY tipster, row_id ORDER BY issued_at DESC, score) = 1"""

TIP_TOP_PICKS = f"""
SELECT tipster, season, race, race_number, count(*) OVER (PARTITION BY tipster, race_number) AS scored,
       driver, score, position_race, position_race = 1 AS correct
FROM ({ATTACHED_TIPS})
QUALIFY row_number() OVER (PARTITION BY tipster, race_number ORDER BY score, row_id) = 1"""

TIP_HIT_RATES = f"""
SELECT tipster, {HIT_RATE}, hits / events AS hit_share, sum(pole_won)::BIGINT AS pole_hits
FROM ({TIP_TOP_PICKS}) JOIN (SELECT race_number, win AS pole_won FROM ({BEST_QUALIFIERS})) USING (race_number)
GROUP BY tipster"""
