"""DuckDB reference query used to test the final scoreboard of the ``picks`` stream."""

from formline.plans.tips_sql import TIP_TOP_PICKS

STREAM_TIP_SCOREBOARD = f"""
SELECT tipster, season, count(*) AS events, count(*) FILTER (correct) AS hits, hits / events AS hit_share
FROM ({TIP_TOP_PICKS}) GROUP BY tipster, season"""
