"""Reference SQL for the page store and link queries (DuckDB dialect)."""

REGION_URL_PREFIX = "https://results.example/pls/ps2017nss/ps311?xjazyk=CZ&xkraj="

LATEST_PAGES_SQL = """
SELECT url, status, html, fetched_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM result_pages) p
WHERE rn = 1
"""

OK_PAGES_SQL = f"""
WITH latest AS ({LATEST_PAGES_SQL}),
region_urls AS (SELECT '{REGION_URL_PREFIX}' || CAST(n AS VARCHAR) AS url FROM range(1, 16) t(n))
SELECT url, status, html, fetched_at FROM latest
WHERE (url IN (SELECT url FROM region_urls) AND status = 200)
   OR (url NOT IN (SELECT url FROM region_urls) AND NOT (status BETWEEN 400 AND 599))
"""

VALID_LINKS_SQL = """
SELECT region_id, region_name, district_id, district_name, municipality_id, municipality_name, url
FROM links WHERE url IS NOT NULL
"""

LINKS_BY_YEAR_SQL = """
SELECT e.year, l.region_id, l.region_name, l.district_id, l.district_name,
       l.municipality_id, l.municipality_name, replace(l.url, 'ps2017nss', e.token) AS url
FROM links l CROSS JOIN election_years e
WHERE l.url IS NOT NULL
"""

LINK_PAGES_SQL = f"""
SELECT y.year, y.region_id, y.district_id, y.municipality_id, y.url,
       p.status, p.html, p.fetched_at, p.url IS NOT NULL AS has_page
FROM ({LINKS_BY_YEAR_SQL}) y LEFT JOIN ({LATEST_PAGES_SQL}) p ON p.url = y.url
"""

FETCH_STATUS_SUMMARY_SQL = """
WITH p AS (
  SELECT url, status, ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM result_pages),
y AS (
  SELECT p.*, (SELECT MIN(e.year) FROM election_years e WHERE contains(p.url, '/' || e.token || '/')) AS year
  FROM p)
SELECT year,
       CASE WHEN contains(url, 'xkraj=') AND NOT contains(url, 'obec=') THEN 'region' ELSE 'municipality' END AS kind,
       status, COUNT(*) AS fetches, CAST(SUM(CASE WHEN rn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS latest
FROM y GROUP BY 1, 2, 3
"""

# Writing the yearly link lists as CSV and reading them back loses nothing.
YEARLY_LINKS_CSV_SQL = LINKS_BY_YEAR_SQL
