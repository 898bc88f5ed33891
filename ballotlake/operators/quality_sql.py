"""Reference SQL for the data-quality checks and plain joins (DuckDB dialect)."""

RESULTS_WITH_PARTY_NAMES_SQL = """
SELECT r.year, r.municipality_id, r.precinct_no, r.party_id, p.party_name, r.votes
FROM results r LEFT JOIN parties p ON r.party_id = p.party_id
"""

RESULTS_WITH_SUMMARIES_SQL = """
SELECT r.year, r.municipality_id, r.precinct_no, r.party_id, r.votes, s.municipality_name, s.region_id
FROM results r LEFT JOIN summaries s ON s.year = r.year AND s.municipality_id = r.municipality_id
"""

SUMMARIES_WITH_REGIONS_SQL = """
SELECT s.year, s.municipality_id, s.municipality_name, upper(s.region_id) AS region_id, g.region_name
FROM summaries s LEFT JOIN regions g ON upper(g.region_id) = upper(s.region_id)
"""

ORPHAN_RESULTS_SQL = """
SELECT r.year, r.municipality_id, COUNT(*) AS n_rows, CAST(COALESCE(SUM(r.votes), 0) AS BIGINT) AS votes
FROM results r
WHERE NOT EXISTS (SELECT 1 FROM summaries s WHERE s.year = r.year AND s.municipality_id = r.municipality_id)
GROUP BY r.year, r.municipality_id
"""

UNKNOWN_PARTY_RESULTS_SQL = """
SELECT r.year, r.party_id, COUNT(*) AS n_rows, CAST(COALESCE(SUM(r.votes), 0) AS BIGINT) AS votes
FROM results r
WHERE NOT EXISTS (SELECT 1 FROM parties p WHERE p.party_id = r.party_id)
GROUP BY r.year, r.party_id
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT table_name, key_value, COUNT(*) AS n_rows FROM (
  SELECT 'regions' AS table_name, upper(region_id) AS key_value FROM regions
  UNION ALL SELECT 'parties', CAST(party_id AS VARCHAR) FROM parties
  UNION ALL SELECT 'summaries', CAST(year AS VARCHAR) || '|' || municipality_id FROM summaries) k
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value HAVING COUNT(*) >= 2
"""

SUMMARY_GAPS_SQL = """
SELECT m.municipality_id, e.year
FROM (SELECT DISTINCT municipality_id FROM summaries) m CROSS JOIN election_years e
WHERE NOT EXISTS (SELECT 1 FROM summaries s WHERE s.municipality_id = m.municipality_id AND s.year = e.year)
"""

REGION_CODE_ISSUES_SQL = """
SELECT s.year, s.region_id, COUNT(*) AS n_rows,
       COALESCE(bool_or(upper(s.region_id) IN (SELECT upper(region_id) FROM regions)), FALSE)
         AS matches_ignoring_case
FROM summaries s
WHERE s.region_id IS NULL OR s.region_id NOT IN (SELECT region_id FROM regions)
GROUP BY s.year, s.region_id
"""

REPEATED_RESULT_ROWS_SQL = """
SELECT year, municipality_id, precinct_no, party_id, votes, COUNT(*) AS copies
FROM results GROUP BY year, municipality_id, precinct_no, party_id, votes HAVING COUNT(*) >= 2
"""
