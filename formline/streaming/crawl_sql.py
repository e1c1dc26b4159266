"""DuckDB reference query used to test the final output of the fetch health stream."""

STREAM_FETCH_HEALTH = """
SELECT host_name, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) FILTER (http_status = 200) AS accepted, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS unanswered, count(*) FILTER (http_status NOT IN (200, 429)) AS failed
FROM (SELECT DISTINCT fetch_id, host_name, fetched_at, http_status FROM page_fetches)
GROUP BY host_name, hour_start"""
