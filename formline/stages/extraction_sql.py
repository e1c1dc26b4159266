"""DuckDB reference queries used to test the ``extraction`` stages that do not parse HTML."""

SEASON_URLS = """
SELECT site_id, season, base_url || '/' || season || '/races' AS index_url
FROM (SELECT *, unnest(range(2006, 2025))::INT AS season FROM result_sites)"""

ERA_LAYOUT = """
SELECT site_id, season,
       CASE WHEN season <= 1982 THEN 'starting-grid' WHEN season <= 2005 THEN 'qualifying/0'
            ELSE 'qualifying' END AS layout,
       CASE WHEN season <= 1982 THEN 5 WHEN season <= 2005 THEN 6 ELSE 8 END AS width
FROM (SELECT *, unnest(range(1950, 2025))::INT AS season FROM result_sites)"""

PAGE_STATUS_GATE = """
SELECT DISTINCT fetch_id, url, http_status, http_status IS NOT DISTINCT FROM 200 AS accepted FROM page_fetches"""
