"""Reference SQL (DuckDB dialect) for the visit-log jobs.

Each constant states what a job returns over the landed tables registered as
views under their own names; the test suite compares the Spark jobs with it.
"""

#: Lines split at commas with trailing empty fields dropped, then validated.
VISITS_CTE = r"""
split AS (
  SELECT object_key, line_no, value, regexp_replace(value, ',+$', '') AS stripped
  FROM visit_lines),
fields AS (
  SELECT *, string_split(stripped, ',') AS f,
    CAST(CASE WHEN strpos(value, ',') = 0 THEN 1 WHEN stripped = '' THEN 0
              ELSE len(string_split(stripped, ',')) END AS INTEGER) AS n_fields
  FROM split),
checked AS (
  SELECT *,
    CASE WHEN n_fields = 9 AND regexp_full_match(f[4], '\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS revenue,
    CASE WHEN n_fields <> 9 THEN 'field_count'
         WHEN NOT regexp_full_match(f[4], '\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*')
         THEN 'bad_revenue' END AS reason
  FROM fields),
visits AS (
  SELECT object_key, line_no, f[1] AS sourceIP, f[2] AS destURL, f[3] AS visitDate,
         revenue AS adRevenue, f[5] AS userAgent, f[6] AS countryCode, f[7] AS languageCode,
         f[8] AS searchWord, f[9] AS duration
  FROM checked WHERE reason IS NULL),
popularity AS (
  SELECT destURL, count(*) AS visits, sum(adRevenue) AS revenue FROM visits GROUP BY destURL)
"""

PARSE_VISITS = "WITH " + VISITS_CTE + "SELECT * FROM visits"

REJECTED_VISITS = "WITH " + VISITS_CTE + """
SELECT object_key, line_no, value, n_fields, reason FROM checked WHERE reason IS NOT NULL"""

PAGE_POPULARITY = "WITH " + VISITS_CTE + "SELECT * FROM popularity"

PAGE_COUNT = "WITH " + VISITS_CTE + "SELECT count(*) AS total_pages FROM popularity"

TOP_PAGES_BY_REVENUE = "WITH " + VISITS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY round(revenue, 6) DESC, destURL) AS INTEGER) AS rank,
       destURL, visits, revenue
FROM popularity ORDER BY round(revenue, 6) DESC, destURL LIMIT 20"""

TOP_PAGES_BY_VISITS = "WITH " + VISITS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, destURL) AS INTEGER) AS rank,
       destURL, visits, revenue
FROM popularity ORDER BY visits DESC, destURL LIMIT 20"""

PAGE_RANKING = "WITH " + VISITS_CTE + """
SELECT destURL, visits, revenue,
       row_number() OVER (ORDER BY round(revenue, 6) DESC, destURL) AS revenue_rank,
       row_number() OVER (ORDER BY visits DESC, destURL) AS visits_rank
FROM popularity"""

TOP_PAGES_REPORT = "WITH " + VISITS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(revenue, 6) DESC, destURL) AS r_rev,
            row_number() OVER (ORDER BY visits DESC, destURL) AS r_vis
  FROM popularity)
SELECT 'revenue' AS ranking, CAST(r_rev AS INTEGER) AS rank, destURL, visits, revenue,
       (SELECT count(*) FROM popularity) AS total_pages FROM ranked WHERE r_rev <= 20
UNION ALL
SELECT 'visits', CAST(r_vis AS INTEGER), destURL, visits, revenue,
       (SELECT count(*) FROM popularity) FROM ranked WHERE r_vis <= 20"""

INPUT_MANIFEST = """
SELECT CAST(row_number() OVER (ORDER BY object_key) AS INTEGER) AS rank, object_key
FROM log_objects WHERE strpos(object_key, '$folder$') = 0
ORDER BY object_key LIMIT 10"""

VISIT_LOG_SCAN = """
SELECT object_key, line_no, value FROM visit_lines WHERE object_key IN (
  SELECT object_key FROM log_objects WHERE strpos(object_key, '$folder$') = 0
  ORDER BY object_key LIMIT 10)"""

UNION_VISIT_LOGS = """
SELECT object_key, line_no, value FROM visit_lines WHERE object_key IN (
  SELECT object_key FROM log_objects WHERE strpos(object_key, '$folder$') = 0)"""

TOP_PAGES = TOP_PAGES_REPORT.replace("FROM visit_lines),", """FROM visit_lines
  WHERE object_key IN (SELECT object_key FROM log_objects
                       WHERE strpos(object_key, '$folder$') = 0
                       ORDER BY object_key LIMIT 10)),""", 1)
