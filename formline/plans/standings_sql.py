"""DuckDB reference queries used by the tests to verify the ``standings`` plans."""

from formline.plans.entries_sql import CURRENT_RACE_ROWS, ENTRIES, RETIRED, place

RESULTS = f"""
SELECT season, race, driver, team AS raw_team, coalesce(standard_name, team) AS team, points,
       {place("pos")} AS place, {RETIRED} AS race_dnf
FROM ({CURRENT_RACE_ROWS}) LEFT JOIN team_aliases ON team = raw_name"""

DRIVER_SEASON_TOTALS = f"""
SELECT *, rank() OVER (PARTITION BY season ORDER BY points DESC, wins DESC) AS season_rank
FROM (SELECT season, driver, count(*) AS starts, count(*) FILTER (place = 1) AS wins,
             count(*) FILTER (place BETWEEN 1 AND 3) AS podiums, min(place) AS best_finish,
             sum(race_dnf)::BIGINT AS dnfs, coalesce(sum(points), 0) AS points
      FROM ({RESULTS}) GROUP BY season, driver)"""

TEAM_SEASON_TOTALS = f"""
SELECT season, team, count(*) AS starts, count(DISTINCT race) AS events, count(DISTINCT driver) AS drivers,
       count(DISTINCT raw_team) AS raw_names, count(*) FILTER (place = 1) AS wins, sum(race_dnf)::BIGINT AS dnfs,
       coalesce(sum(points), 0) AS points
FROM ({RESULTS}) GROUP BY season, team"""

TEAM_RELIABILITY = f"""
WITH outings AS (
    SELECT season, race, team, count(*) AS starts, sum(race_dnf)::BIGINT AS dnfs
    FROM ({RESULTS}) GROUP BY season, race, team
), events AS (SELECT season, race, min(row_id) AS first_row FROM race_results GROUP BY season, race)
SELECT season, race, team, starts, dnfs, (sum(starts) OVER so_far - starts)::BIGINT AS prior_starts,
       (sum(dnfs) OVER so_far - dnfs)::BIGINT AS prior_dnfs, prior_dnfs / nullif(prior_starts, 0) AS prior_dnf_rate
FROM outings JOIN events USING (season, race)
WINDOW so_far AS (PARTITION BY season, team ORDER BY first_row)"""

TEAMMATE_DUELS = f"""
WITH members AS (SELECT * FROM ({ENTRIES}) WHERE team <> 'Privateer')
SELECT season, a.driver AS driver_a, b.driver AS driver_b, count(*) AS duels,
       count(*) FILTER (a.position_quali < b.position_quali) AS quali_a,
       count(*) FILTER (b.position_quali < a.position_quali) AS quali_b,
       count(*) FILTER (a.position_race < b.position_race) AS race_a,
       count(*) FILTER (b.position_race < a.position_race) AS race_b
FROM members a JOIN members b USING (season, race, team)
WHERE a.driver < b.driver GROUP BY season, a.driver, b.driver"""
