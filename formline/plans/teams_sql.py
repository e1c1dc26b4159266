"""DuckDB reference queries used by the tests to verify the ``teams`` plans."""

from formline.plans.entries_sql import ALL_RESULTS

TEAM_NAME_COVERAGE = f"""
WITH used AS (
    SELECT team AS raw_name, count(*) AS result_rows, count(DISTINCT driver) AS drivers,
           min(season) AS first_season, max(season) AS last_season
    FROM ({ALL_RESULTS}) WHERE team IS NOT NULL GROUP BY team
)
SELECT raw_name, coalesce(standard_name, raw_name) AS team,
       CASE WHEN standard_name IS NOT NULL THEN 'alias'
            WHEN raw_name IN (SELECT standard_name FROM team_aliases) THEN 'standard'
            ELSE 'unknown' END AS coverage,
       result_rows, drivers, first_season, last_season
FROM used LEFT JOIN team_aliases USING (raw_name)"""

TEAM_LINEAGES = """
WITH RECURSIVE walks AS (
    SELECT raw_name, [raw_name] AS visited, standard_name AS ahead FROM team_aliases
    UNION ALL
    SELECT w.raw_name, list_append(visited, ahead), a.standard_name
    FROM walks w LEFT JOIN team_aliases a ON a.raw_name = ahead
    WHERE NOT list_contains(visited, ahead)
), ended AS (
    SELECT raw_name, coalesce(ahead <> visited[-1], false) AS loops,
           CASE WHEN loops THEN list_min(visited[list_position(visited, ahead):]) ELSE visited[-1] END AS final_name,
           (CASE WHEN NOT loops THEN len(visited) - 1 END)::INT AS hops
    FROM walks WHERE ahead IS NULL OR list_contains(visited, ahead)
)
SELECT raw_name, final_name, hops, loops, count(*) OVER (PARTITION BY final_name) AS family_size FROM ended"""
