"""Reference SQL for the vote reports, stated directly over the tables.

Each constant computes the same rows as the report of the same name, written
row by row from its definition (plain joins and GROUP BY, no
pre-aggregation), so tests can compare the Spark plans with an independent
formulation.  The SQL is standard enough for DuckDB; sums are cast back to
BIGINT because DuckDB widens them.
"""

DEFAULT_REGION = "CZ0201"

VOTES_BY_MUNICIPALITY_PARTY_SQL = """
SELECT r.year, r.municipality_id, p.party_name,
       CAST(COALESCE(SUM(r.votes), 0) AS BIGINT) AS votes
FROM results r JOIN parties p ON r.party_id = p.party_id
GROUP BY r.year, r.municipality_id, p.party_name
"""

PARTY_TOTALS_SQL = """
SELECT p.party_name, CAST(COALESCE(SUM(r.votes), 0) AS BIGINT) AS votes
FROM results r JOIN parties p ON r.party_id = p.party_id
GROUP BY p.party_name
ORDER BY votes DESC, p.party_name
"""

PARTY_TREND_NATIONAL_SQL = """
SELECT p.party_name, r.year, CAST(COALESCE(SUM(r.votes), 0) AS BIGINT) AS votes
FROM results r JOIN parties p ON r.party_id = p.party_id
GROUP BY p.party_name, r.year
"""

MUNICIPALITY_WINNERS_SQL = f"""
WITH v AS ({VOTES_BY_MUNICIPALITY_PARTY_SQL}),
ranked AS (
  SELECT *, SUM(votes) OVER (PARTITION BY year, municipality_id) AS total_votes,
         ROW_NUMBER() OVER (PARTITION BY year, municipality_id ORDER BY votes DESC, party_name) AS rn
  FROM v)
SELECT year, municipality_id, party_name, votes, CAST(total_votes AS BIGINT) AS total_votes,
       CAST(votes AS DOUBLE) / total_votes AS share
FROM ranked WHERE rn = 1 AND total_votes > 0
"""

REGION_MUNICIPALITIES_SQL = f"""
SELECT year, municipality_id, municipality_name, region_id
FROM summaries WHERE year = 2021 AND upper(region_id) = '{DEFAULT_REGION}'
"""

PREVIEW_MUNICIPALITIES_SQL = f"""
SELECT municipality_id, municipality_name FROM ({REGION_MUNICIPALITIES_SQL}) m
ORDER BY municipality_id, municipality_name NULLS FIRST LIMIT 10
"""

# Every results row of a named party, counted once per same-year summary row
# (once if none) and, for each, once per region row with the same upper-cased
# code (once if none): exactly what two left joins produce.
_NAME_ROUTE_ROWS = """
SELECT r.year, r.municipality_id, p.party_name, COALESCE(r.votes, 0) AS votes
FROM results r
JOIN parties p ON r.party_id = p.party_id
LEFT JOIN summaries s ON s.year = r.year AND s.municipality_id = r.municipality_id
LEFT JOIN regions g ON upper(g.region_id) = upper(s.region_id)
"""

REGION_VOTES_SQL = f"""
SELECT municipality_id, party_name, CAST(SUM(votes) AS BIGINT) AS votes, year
FROM ({_NAME_ROUTE_ROWS}) x
WHERE municipality_id IN (
  SELECT municipality_id FROM summaries WHERE year = 2021 AND upper(region_id) = '{DEFAULT_REGION}')
GROUP BY year, municipality_id, party_name
HAVING SUM(votes) > 0
"""

TOP_PARTIES_SQL = f"""
WITH totals AS (
  SELECT party_name, CAST(SUM(votes) AS BIGINT) AS votes FROM ({REGION_VOTES_SQL}) v GROUP BY party_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY votes DESC, party_name) AS INTEGER) AS rank, party_name, votes
FROM totals ORDER BY votes DESC, party_name LIMIT 5
"""

PARTY_TREND_SQL = f"""
SELECT party_name, year, CAST(SUM(votes) AS BIGINT) AS votes
FROM ({REGION_VOTES_SQL}) v GROUP BY party_name, year
"""

REGION_VOTES_ALL_REGIONS_SQL = f"""
WITH sel AS (
  SELECT DISTINCT upper(region_id) AS region_id, municipality_id
  FROM summaries WHERE year = 2021 AND region_id IS NOT NULL),
v AS (
  SELECT year, municipality_id, party_name, SUM(votes) AS votes
  FROM ({_NAME_ROUTE_ROWS}) x GROUP BY year, municipality_id, party_name HAVING SUM(votes) > 0)
SELECT sel.region_id, v.year, v.municipality_id, v.party_name, CAST(v.votes AS BIGINT) AS votes
FROM v JOIN sel ON sel.municipality_id = v.municipality_id
"""

TOP_PARTIES_BY_REGION_SQL = f"""
WITH totals AS (
  SELECT region_id, party_name, CAST(SUM(votes) AS BIGINT) AS votes
  FROM ({REGION_VOTES_ALL_REGIONS_SQL}) a GROUP BY region_id, party_name),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region_id ORDER BY votes DESC, party_name) AS rn FROM totals)
SELECT region_id, CAST(rn AS INTEGER) AS rank, party_name, votes FROM ranked WHERE rn <= 5
"""

PARTY_SHARE_BY_MUNICIPALITY_SQL = f"""
WITH v AS ({VOTES_BY_MUNICIPALITY_PARTY_SQL})
SELECT year, municipality_id, party_name, votes,
       CAST(SUM(votes) OVER (PARTITION BY year, municipality_id) AS BIGINT) AS total_votes,
       CASE WHEN SUM(votes) OVER (PARTITION BY year, municipality_id) = 0 THEN NULL
            ELSE CAST(votes AS DOUBLE) / SUM(votes) OVER (PARTITION BY year, municipality_id) END AS share
FROM v
"""
