"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

The raw extracts are views named after their files (``g_patent``, ...).
Source order is the scan order of each view.  The SQL is deliberately the
plain textbook formulation -- the bridge is formed row by row and counted
with COUNT(DISTINCT ...) -- so it checks the Spark plans' shortcuts
(semi-joins instead of the m x n bridge, ranks over the top k only, exact
integer percentages) independently.
"""

# Unicode white space, as in patentscope.functions.columns (RE2 syntax).
_WS = r"[\t\n\x0B\f\r\x85\p{Z}]"

CURATED_TABLES_SQL = rf"""
pat_raw AS (SELECT *, row_number() OVER () AS _seq FROM g_patent),
inv_raw AS (SELECT *, row_number() OVER () AS _seq FROM g_inventor_disambiguated),
asg_raw AS (SELECT *, row_number() OVER () AS _seq FROM g_assignee_disambiguated),
loc_raw AS (SELECT *, row_number() OVER () AS _seq FROM g_location_disambiguated),
patents AS (
  SELECT patent_id, coalesce(patent_title, 'Unknown') AS title, 'Abstract available' AS abstract,
         strftime(d, '%Y-%m-%d') AS filing_date, CAST(coalesce(year(d), 0) AS INTEGER) AS year
  FROM (SELECT patent_id, patent_title,
               CASE WHEN regexp_full_match(patent_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_cast(patent_date AS DATE) END AS d
        FROM pat_raw WHERE patent_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY _seq) = 1) p),
loc AS (
  SELECT location_id, coalesce(disambig_country, 'Unknown') AS country FROM loc_raw
  WHERE location_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY _seq) = 1),
inventors AS (
  SELECT i.inventor_id, i.name, coalesce(l.country, 'Unknown') AS country
  FROM (SELECT inventor_id, location_id,
               regexp_replace(coalesce(disambig_inventor_name_first, '') || ' ' ||
                              coalesce(disambig_inventor_name_last, ''),
                              '^{_WS}+|{_WS}+$', '', 'g') AS name
        FROM inv_raw WHERE inventor_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY _seq) = 1) i
  LEFT JOIN loc l ON i.location_id = l.location_id),
companies AS (
  SELECT assignee_id AS company_id, coalesce(disambig_assignee_organization, 'Unknown') AS name FROM asg_raw
  WHERE assignee_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY _seq) = 1),
inv_links AS (SELECT DISTINCT patent_id, inventor_id FROM g_inventor_disambiguated
              WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL),
co_links AS (SELECT DISTINCT patent_id, assignee_id AS company_id FROM g_assignee_disambiguated
             WHERE patent_id IS NOT NULL AND assignee_id IS NOT NULL),
rel AS (SELECT i.patent_id, i.inventor_id, c.company_id FROM inv_links i JOIN co_links c ON i.patent_id = c.patent_id),
name_counts AS (SELECT i.name, count(DISTINCT r.patent_id) AS patent_count
                FROM rel r JOIN inventors i ON r.inventor_id = i.inventor_id GROUP BY i.name),
company_counts AS (SELECT c.name, count(DISTINCT r.patent_id) AS patent_count
                   FROM rel r JOIN companies c ON r.company_id = c.company_id GROUP BY c.name),
country_counts AS (SELECT i.country, count(DISTINCT r.patent_id) AS patent_count
                   FROM rel r JOIN inventors i ON r.inventor_id = i.inventor_id
                   WHERE i.country <> 'Unknown' GROUP BY i.country),
series AS (SELECT year, count(*) AS patent_count FROM patents WHERE year > 2000 GROUP BY year),
trend AS (SELECT year, count(*) AS patent_count FROM patents WHERE year > 2000 AND year <= 2025 GROUP BY year)
"""


def _with(body: str) -> str:
    return "WITH " + CURATED_TABLES_SQL + body


def _pct(part: str, total: str) -> str:
    """Half-up percentage with two decimals, exact on integers."""
    return f"CAST((20000 * ({part}) + ({total})) // nullif(2 * ({total}), 0) AS DOUBLE) / 100"


BUILD_PATENTS_SQL = _with("SELECT * FROM patents")
BUILD_INVENTORS_SQL = _with("SELECT * FROM inventors")
BUILD_COMPANIES_SQL = _with("SELECT * FROM companies")
INVENTOR_LINKS_SQL = _with("SELECT * FROM inv_links")
COMPANY_LINKS_SQL = _with("SELECT * FROM co_links")
BUILD_RELATIONSHIPS_SQL = _with("SELECT * FROM rel")
BUILD_RELATIONSHIPS_OUTER_SQL = _with(
    "SELECT coalesce(i.patent_id, c.patent_id) AS patent_id, i.inventor_id, c.company_id "
    "FROM inv_links i FULL OUTER JOIN co_links c ON i.patent_id = c.patent_id")
LOCATION_COUNTRY_LOOKUP_SQL = _with("SELECT * FROM loc")
SOURCE_PREFIX_SQL = _with(
    "SELECT patent_id, patent_type, patent_date, patent_title, patent_abstract, wipo_kind, num_claims, "
    "withdrawn, filename FROM pat_raw WHERE _seq <= 100000")

INVENTOR_NAME_PATENT_COUNTS_SQL = _with("SELECT name, patent_count FROM name_counts")
COMPANY_NAME_PATENT_COUNTS_SQL = _with("SELECT name, patent_count FROM company_counts")
COUNTRY_PATENT_COUNTS_SQL = _with("SELECT country, patent_count FROM country_counts")
TOP_INVENTORS_SQL = _with("SELECT name, patent_count FROM name_counts ORDER BY patent_count DESC, name DESC LIMIT 10")
TOP_COMPANIES_SQL = _with(
    "SELECT name, patent_count FROM company_counts ORDER BY patent_count DESC, name DESC LIMIT 10")
TOP_COUNTRIES_SQL = _with(
    "SELECT country, patent_count FROM country_counts ORDER BY patent_count DESC, country DESC LIMIT 10")
TOP_INVENTORS_BY_ID_SQL = _with(
    "SELECT r.inventor_id, i.name, count(DISTINCT r.patent_id) AS patent_count "
    "FROM rel r JOIN inventors i ON r.inventor_id = i.inventor_id GROUP BY r.inventor_id, i.name "
    "ORDER BY patent_count DESC, r.inventor_id DESC LIMIT 10")
INVENTOR_SHARE_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", tot AS (SELECT CAST(sum(patent_count) AS BIGINT) AS s FROM name_counts) "
    f"SELECT name, patent_count, {_pct('patent_count', 's')} AS percentage FROM name_counts, tot "
    "ORDER BY patent_count DESC, name DESC LIMIT 10")
INVENTOR_RANK_SQL = _with(
    "SELECT name, patent_count, CAST(rank() OVER (ORDER BY patent_count DESC) AS INTEGER) AS rank "
    "FROM name_counts ORDER BY patent_count DESC, name DESC LIMIT 10")
SHARE_WITHIN_TOP_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", top AS (SELECT * FROM name_counts ORDER BY patent_count DESC, name DESC LIMIT 10), "
    "tot AS (SELECT CAST(sum(patent_count) AS BIGINT) AS s FROM top) "
    f"SELECT name, patent_count, {_pct('patent_count', 's')} AS percentage FROM top, tot")
POSITION_IN_TOP_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY patent_count DESC, name DESC) AS INTEGER) AS position, name, "
    "patent_count FROM (SELECT * FROM name_counts ORDER BY patent_count DESC, name DESC LIMIT 10) t "
    "ORDER BY position")


def _top_vs_rest(counts: str, top_label: str, rest_label: str) -> str:
    return "WITH " + CURATED_TABLES_SQL + (
        f", ranked AS (SELECT patent_count, row_number() OVER (ORDER BY patent_count DESC, name DESC) AS pos "
        f"FROM {counts}), "
        "parts AS (SELECT CAST(coalesce(sum(patent_count) FILTER (WHERE pos <= 5), 0) AS BIGINT) AS t, "
        "CAST(coalesce(sum(patent_count) FILTER (WHERE pos > 5), 0) AS BIGINT) AS r FROM ranked) "
        f"SELECT '{top_label}' AS category, t AS patents, {_pct('t', 't + r')} AS percentage FROM parts "
        f"UNION ALL SELECT '{rest_label}', r, {_pct('r', 't + r')} FROM parts")


TOP_VS_REST_INVENTORS_SQL = _top_vs_rest("name_counts", "Top 5 Inventors", "All Other Inventors")
TOP_VS_REST_COMPANIES_SQL = _top_vs_rest("company_counts", "Top 5 Companies", "All Other Companies")
LEADERS_SQL = _with(
    "(SELECT 'inventor' AS category, name, patent_count FROM name_counts "
    " ORDER BY patent_count DESC, name DESC LIMIT 1) UNION ALL "
    "(SELECT 'company', name, patent_count FROM company_counts ORDER BY patent_count DESC, name DESC LIMIT 1) "
    "UNION ALL (SELECT 'country', country, patent_count FROM country_counts "
    " ORDER BY patent_count DESC, country DESC LIMIT 1)")
TOP_INVENTORS_PER_COUNTRY_SQL = _with(
    "SELECT country, CAST(position AS INTEGER) AS position, name, patent_count FROM ("
    " SELECT country, name, patent_count, row_number() OVER (PARTITION BY country "
    "   ORDER BY patent_count DESC, name DESC) AS position FROM ("
    "  SELECT i.country, i.name, count(DISTINCT r.patent_id) AS patent_count FROM rel r "
    "  JOIN inventors i ON r.inventor_id = i.inventor_id WHERE i.country <> 'Unknown' "
    "  GROUP BY i.country, i.name) c) t WHERE position <= 5")
COMPANY_INVENTOR_COUNTS_SQL = _with(
    "SELECT c.name, count(DISTINCT r.inventor_id) AS inventors, count(DISTINCT r.patent_id) AS patent_count "
    "FROM rel r JOIN companies c ON r.company_id = c.company_id GROUP BY c.name")
COMPANY_COUNTRY_PATENTS_SQL = _with(
    "SELECT c.name AS company_name, i.country, count(DISTINCT r.patent_id) AS patent_count FROM rel r "
    "JOIN companies c ON r.company_id = c.company_id JOIN inventors i ON r.inventor_id = i.inventor_id "
    "WHERE i.country <> 'Unknown' GROUP BY c.name, i.country")

YEARLY_TRENDS_SQL = _with("SELECT year, patent_count FROM trend ORDER BY year")
YEARLY_SERIES_SQL = _with("SELECT year, patent_count FROM series ORDER BY year")
CUMULATIVE_PATENTS_SQL = _with(
    "SELECT year, patent_count, CAST(sum(patent_count) OVER (ORDER BY year) AS BIGINT) AS cumulative "
    "FROM series ORDER BY year")
YOY_GROWTH_SQL = _with(
    "SELECT year, patent_count, (patent_count / lag(patent_count) OVER (ORDER BY year) - 1) * 100 AS growth_rate "
    "FROM series ORDER BY year")
LATEST_GROWTH_SQL = _with(
    "SELECT coalesce(g, 0.0) AS latest_growth FROM (SELECT year, "
    "(patent_count / lag(patent_count) OVER (ORDER BY year) - 1) * 100 AS g FROM series) s "
    "ORDER BY year DESC LIMIT 1")
RECENT_YEARS_SQL = _with(
    "SELECT year, patent_count FROM (SELECT * FROM trend ORDER BY year DESC LIMIT 5) t ORDER BY year")
GRANTS_PER_ISSUE_DATE_SQL = _with(
    "SELECT filing_date, count(*) AS patents FROM patents WHERE filing_date IS NOT NULL "
    "GROUP BY filing_date ORDER BY filing_date")
COUNTRY_YEARLY_TRENDS_SQL = _with(
    "SELECT i.country, p.year, count(DISTINCT r.patent_id) AS patent_count FROM rel r "
    "JOIN inventors i ON r.inventor_id = i.inventor_id JOIN patents p ON r.patent_id = p.patent_id "
    "WHERE i.country <> 'Unknown' AND p.year <> 0 GROUP BY i.country, p.year")
COMPANY_YEARLY_TRENDS_SQL = _with(
    "SELECT c.name, p.year, count(DISTINCT r.patent_id) AS patent_count FROM rel r "
    "JOIN companies c ON r.company_id = c.company_id JOIN patents p ON r.patent_id = p.patent_id "
    "WHERE p.year <> 0 GROUP BY c.name, p.year")
TEAM_SIZE_DISTRIBUTION_SQL = _with(
    "SELECT p.year, CAST(coalesce(t.n, 0) AS BIGINT) AS team_size, count(*) AS patents FROM patents p "
    "LEFT JOIN (SELECT patent_id, count(DISTINCT inventor_id) AS n FROM inv_links GROUP BY patent_id) t "
    "ON p.patent_id = t.patent_id WHERE p.year <> 0 GROUP BY p.year, coalesce(t.n, 0)")
INVENTOR_CAREER_SPAN_SQL = _with(
    "SELECT l.inventor_id, min(p.year) AS first_year, max(p.year) AS last_year, "
    "count(DISTINCT l.patent_id) AS patents, count(DISTINCT p.year) AS active_years "
    "FROM inv_links l JOIN patents p ON l.patent_id = p.patent_id WHERE p.year <> 0 GROUP BY l.inventor_id")

CPC_SECTION_COUNTS_SQL = (
    "SELECT cpc_section, count(*) AS count FROM g_cpc_current WHERE cpc_section IS NOT NULL "
    "GROUP BY cpc_section ORDER BY cpc_section")
CPC_SECTION_PATENT_COUNTS_SQL = (
    "SELECT cpc_section, count(DISTINCT patent_id) AS patent_count FROM g_cpc_current "
    "WHERE cpc_section IS NOT NULL GROUP BY cpc_section ORDER BY cpc_section")
CPC_SECTION_YEARLY_TRENDS_SQL = _with(
    "SELECT c.cpc_section, p.year, count(DISTINCT c.patent_id) AS patent_count FROM g_cpc_current c "
    "JOIN patents p ON c.patent_id = p.patent_id WHERE c.cpc_section IS NOT NULL AND p.year <> 0 "
    "GROUP BY c.cpc_section, p.year")
WIPO_TOP_FIELDS_SQL = (
    "SELECT wipo_field_title, count(*) AS patent_count FROM g_wipo_technology "
    "WHERE wipo_field_title IS NOT NULL GROUP BY wipo_field_title "
    "ORDER BY patent_count DESC, wipo_field_title DESC LIMIT 10")
WIPO_FIELD_PATENT_COUNTS_SQL = (
    "SELECT wipo_field_title, count(DISTINCT patent_id) AS patent_count FROM g_wipo_technology "
    "WHERE wipo_field_title IS NOT NULL GROUP BY wipo_field_title")
WIPO_SECTOR_COUNTS_SQL = (
    "SELECT wipo_sector_title, count(DISTINCT patent_id) AS patent_count, count(*) AS row_count "
    "FROM g_wipo_technology WHERE wipo_sector_title IS NOT NULL GROUP BY wipo_sector_title")
COUNTRY_CPC_MATRIX_SQL = _with(
    "SELECT i.country, c.cpc_section, count(DISTINCT r.patent_id) AS patent_count FROM rel r "
    "JOIN inventors i ON r.inventor_id = i.inventor_id JOIN g_cpc_current c ON r.patent_id = c.patent_id "
    "WHERE i.country <> 'Unknown' AND c.cpc_section IS NOT NULL GROUP BY i.country, c.cpc_section")
TOP_COMPANIES_PER_CPC_SECTION_SQL = _with(
    "SELECT cpc_section, CAST(position AS INTEGER) AS position, name, patent_count FROM ("
    " SELECT cpc_section, name, patent_count, row_number() OVER (PARTITION BY cpc_section "
    "   ORDER BY patent_count DESC, name DESC) AS position FROM ("
    "  SELECT g.cpc_section, c.name, count(DISTINCT r.patent_id) AS patent_count FROM rel r "
    "  JOIN companies c ON r.company_id = c.company_id JOIN g_cpc_current g ON r.patent_id = g.patent_id "
    "  WHERE g.cpc_section IS NOT NULL GROUP BY g.cpc_section, c.name) x) t WHERE position <= 5")

COUNTRY_COUNT_SQL = _with("SELECT count(*) AS countries FROM country_counts")
COUNTRY_INTENSITY_SQL = _with(
    "SELECT country, patent_count, patent_count / (SELECT max(patent_count) FROM country_counts) AS intensity "
    "FROM country_counts ORDER BY patent_count DESC, country DESC LIMIT 30")
COUNTRY_SHARE_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", top AS (SELECT * FROM country_counts ORDER BY patent_count DESC, country DESC LIMIT 20), "
    "tot AS (SELECT CAST(sum(patent_count) AS BIGINT) AS s FROM top) "
    f"SELECT country, patent_count, {_pct('patent_count', 's')} AS share FROM top, tot")
COUNTRY_ROLLUP_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", top AS (SELECT * FROM country_counts ORDER BY patent_count DESC, country DESC LIMIT 10) "
    "SELECT country AS label, 'Countries' AS parent, patent_count FROM top "
    "UNION ALL SELECT 'Countries', NULL, CAST(sum(patent_count) AS BIGINT) FROM top")
INVENTOR_COUNT_HISTOGRAM_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", b AS (SELECT min(patent_count) AS lo, CAST(ceil((max(patent_count) - min(patent_count) + 1) / 20) AS BIGINT)"
    " AS w FROM name_counts) "
    "SELECT CAST(lo + ((patent_count - lo) // w) * w AS BIGINT) AS bin_lo, "
    "CAST(lo + ((patent_count - lo) // w) * w + w - 1 AS BIGINT) AS bin_hi, count(*) AS n "
    "FROM name_counts, b GROUP BY 1, 2")
INVENTOR_COUNT_BOX_STATS_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", q AS (SELECT quantile_cont(patent_count, 0.25) AS q1, quantile_cont(patent_count, 0.5) AS median, "
    "quantile_cont(patent_count, 0.75) AS q3, count(*) AS n FROM name_counts) "
    "SELECT CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3, "
    "CAST(q3 - q1 AS DOUBLE) AS iqr, "
    "(SELECT min(patent_count) FROM name_counts WHERE patent_count >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, "
    "(SELECT max(patent_count) FROM name_counts WHERE patent_count <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
    "(SELECT count(*) FROM name_counts WHERE patent_count < q1 - 1.5 * (q3 - q1) "
    "   OR patent_count > q3 + 1.5 * (q3 - q1)) AS outliers FROM q WHERE n > 0")
CONCENTRATION_CURVE_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", f AS (SELECT patent_count, count(*) AS entities FROM name_counts GROUP BY patent_count), "
    "tot AS (SELECT sum(patent_count) AS s FROM name_counts) "
    "SELECT patent_count, entities, CAST(sum(entities) OVER (ORDER BY patent_count) AS BIGINT) "
    "AS cumulative_entities, "
    "CAST(100 * sum(patent_count * entities) OVER (ORDER BY patent_count) AS BIGINT) / CAST(s AS DOUBLE) "
    "AS cumulative_percent FROM f, tot ORDER BY patent_count")
ENTITY_TOTALS_SQL = _with(
    "SELECT (SELECT count(*) FROM patents) AS total_patents, (SELECT count(*) FROM inventors) AS total_inventors, "
    "(SELECT count(*) FROM companies) AS total_companies")
CAPPED_TOP_INVENTORS_SQL = "WITH " + CURATED_TABLES_SQL + r"""
, inv_cap AS (SELECT * FROM inv_raw WHERE _seq <= 100000),
asg_cap AS (SELECT * FROM asg_raw WHERE _seq <= 50000),
inv_cap_first AS (
  SELECT i.inventor_id, i.name FROM (
    SELECT inventor_id, regexp_replace(coalesce(disambig_inventor_name_first, '') || ' ' ||
           coalesce(disambig_inventor_name_last, ''), '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS name
    FROM inv_cap WHERE inventor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY _seq) = 1) i),
cap_rel AS (SELECT DISTINCT i.patent_id, i.inventor_id, a.assignee_id FROM inv_cap i JOIN asg_cap a
            ON i.patent_id = a.patent_id WHERE i.inventor_id IS NOT NULL AND a.assignee_id IS NOT NULL)
SELECT f.name, count(DISTINCT r.patent_id) AS patent_count FROM cap_rel r
JOIN inv_cap_first f ON r.inventor_id = f.inventor_id GROUP BY f.name
ORDER BY patent_count DESC, f.name DESC LIMIT 10"""
PATENT_DETAILS_SQL = _with(
    "SELECT r.patent_id, p.title, i.name AS inventor_name, c.name AS company_name FROM rel r "
    "JOIN patents p ON r.patent_id = p.patent_id JOIN inventors i ON r.inventor_id = i.inventor_id "
    "JOIN companies c ON r.company_id = c.company_id")
AUDIT_FOREIGN_KEYS_SQL = _with(
    "SELECT 'patent_id' AS fk, (SELECT count(*) FROM rel WHERE patent_id NOT IN (SELECT patent_id FROM patents)) "
    "AS orphan_rows UNION ALL "
    "SELECT 'inventor_id', (SELECT count(*) FROM rel WHERE inventor_id NOT IN (SELECT inventor_id FROM inventors)) "
    "UNION ALL "
    "SELECT 'company_id', (SELECT count(*) FROM rel WHERE company_id NOT IN (SELECT company_id FROM companies))")


def _key_profile(entity: str, table: str, key: str) -> str:
    return (f"SELECT '{entity}' AS entity, count(*) AS source_rows, count(*) FILTER (WHERE {key} IS NULL) "
            f"AS null_keys, count(DISTINCT {key}) AS distinct_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} "
            f"HAVING count(*) >= 2) r) AS repeated_keys FROM {table}")


AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join([
    _key_profile("patents", "g_patent", "patent_id"),
    _key_profile("inventors", "g_inventor_disambiguated", "inventor_id"),
    _key_profile("companies", "g_assignee_disambiguated", "assignee_id"),
    _key_profile("locations", "g_location_disambiguated", "location_id"),
])
VALIDATE_RAW_EXTRACTS_SQL = _with(r"""
SELECT 'g_patent' AS source, 'later_repeat' AS rule,
       (SELECT count(*) FROM (SELECT row_number() OVER (PARTITION BY patent_id ORDER BY _seq) AS k
        FROM pat_raw WHERE patent_id IS NOT NULL) t WHERE k > 1) AS rows
UNION ALL SELECT 'g_patent', 'bad_date', (SELECT count(*) FROM g_patent
  WHERE NOT coalesce(regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_cast(patent_date AS DATE) IS NOT NULL, false))
UNION ALL SELECT 'g_inventor_disambiguated', 'null_inventor_id',
  (SELECT count(*) FROM g_inventor_disambiguated WHERE inventor_id IS NULL)
UNION ALL SELECT 'g_inventor_disambiguated', 'null_patent_id',
  (SELECT count(*) FROM g_inventor_disambiguated WHERE patent_id IS NULL)
UNION ALL SELECT 'g_inventor_disambiguated', 'unknown_patent',
  (SELECT count(*) FROM g_inventor_disambiguated WHERE patent_id IS NOT NULL
   AND patent_id NOT IN (SELECT patent_id FROM g_patent WHERE patent_id IS NOT NULL))
UNION ALL SELECT 'g_inventor_disambiguated', 'unknown_location',
  (SELECT count(*) FROM g_inventor_disambiguated WHERE location_id IS NOT NULL
   AND location_id NOT IN (SELECT location_id FROM g_location_disambiguated WHERE location_id IS NOT NULL))
UNION ALL SELECT 'g_assignee_disambiguated', 'null_assignee_id',
  (SELECT count(*) FROM g_assignee_disambiguated WHERE assignee_id IS NULL)
UNION ALL SELECT 'g_assignee_disambiguated', 'null_patent_id',
  (SELECT count(*) FROM g_assignee_disambiguated WHERE patent_id IS NULL)
UNION ALL SELECT 'g_assignee_disambiguated', 'unknown_patent',
  (SELECT count(*) FROM g_assignee_disambiguated WHERE patent_id IS NOT NULL
   AND patent_id NOT IN (SELECT patent_id FROM g_patent WHERE patent_id IS NOT NULL))
UNION ALL SELECT 'g_location_disambiguated', 'later_repeat',
  (SELECT count(*) FROM (SELECT row_number() OVER (PARTITION BY location_id ORDER BY _seq) AS k
   FROM loc_raw WHERE location_id IS NOT NULL) t WHERE k > 1)""")
INVENTOR_NAME_CONFLICTS_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", v AS (SELECT inventor_id, count(DISTINCT regexp_replace(coalesce(disambig_inventor_name_first, '') || ' ' || "
    f"coalesce(disambig_inventor_name_last, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS variants "
    "FROM g_inventor_disambiguated WHERE inventor_id IS NOT NULL GROUP BY inventor_id HAVING variants >= 2) "
    "SELECT v.inventor_id, i.name, v.variants FROM v JOIN inventors i ON v.inventor_id = i.inventor_id")
LOCATION_COUNTRY_CONFLICTS_SQL = "WITH " + CURATED_TABLES_SQL + (
    ", v AS (SELECT location_id, count(DISTINCT disambig_country) AS countries FROM g_location_disambiguated "
    "WHERE location_id IS NOT NULL GROUP BY location_id HAVING countries >= 2) "
    "SELECT v.location_id, l.country, v.countries FROM v JOIN loc l ON v.location_id = l.location_id")
COINVENTOR_PAIRS_SQL = _with(
    "SELECT a.inventor_id AS inventor_id_a, b.inventor_id AS inventor_id_b, count(*) AS shared_patents "
    "FROM inv_links a JOIN inv_links b ON a.patent_id = b.patent_id AND a.inventor_id < b.inventor_id "
    "GROUP BY 1, 2 HAVING count(*) >= 2")
COMPANY_COASSIGNMENT_PAIRS_SQL = _with(
    "SELECT a.company_id AS company_id_a, b.company_id AS company_id_b, count(*) AS shared_patents "
    "FROM co_links a JOIN co_links b ON a.patent_id = b.patent_id AND a.company_id < b.company_id "
    "GROUP BY 1, 2")


def _records(fields: str, source: str, order: str, limit: str = "") -> str:
    return (f"(SELECT coalesce(list(struct_pack({fields}) ORDER BY {order}), []) "
            f"FROM (SELECT * FROM {source} ORDER BY {order} {limit}) t)")


SUMMARY_REPORT_SQL = _with(
    "SELECT (SELECT count(*) FROM patents) AS total_patents, (SELECT count(*) FROM inventors) AS total_inventors, "
    "(SELECT count(*) FROM companies) AS total_companies, "
    + _records("name := name, patent_count := patent_count", "name_counts", "patent_count DESC, name DESC",
               "LIMIT 10") + " AS top_inventors, "
    + _records("name := name, patent_count := patent_count", "company_counts", "patent_count DESC, name DESC",
               "LIMIT 10") + " AS top_companies, "
    + _records("country := country, patent_count := patent_count", "country_counts",
               "patent_count DESC, country DESC", "LIMIT 10") + " AS top_countries, "
    + _records("year := year, patent_count := patent_count", "trend", "year") + " AS yearly_trends")

CURATE_PATENT_TABLES_SQL = _with(
    "SELECT 'patents' AS table_name, count(*) AS row_count FROM patents "
    "UNION ALL SELECT 'inventors', count(*) FROM inventors "
    "UNION ALL SELECT 'companies', count(*) FROM companies "
    "UNION ALL SELECT 'patent_relationships', count(*) FROM rel")

_FIRST_PATENT_ROWS = (
    "(SELECT patent_type, withdrawn, "
    "CASE WHEN regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(year(try_cast(patent_date AS DATE)) AS INTEGER) END AS y "
    "FROM (SELECT *, row_number() OVER () AS _seq FROM g_patent) WHERE patent_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY _seq) = 1) f")

PATENT_TYPE_YEARLY_COUNTS_SQL = (
    "SELECT patent_type, y AS year, count(*) AS patents FROM " + _FIRST_PATENT_ROWS +
    " WHERE y IS NOT NULL AND y <> 0 GROUP BY patent_type, y")

WITHDRAWN_PATENTS_PER_YEAR_SQL = (
    "SELECT year, patents, withdrawn, " + _pct("withdrawn", "patents") + " AS percentage FROM ("
    "SELECT y AS year, count(*) AS patents, count(*) FILTER (WHERE withdrawn = 1) AS withdrawn FROM "
    + _FIRST_PATENT_ROWS + " WHERE y IS NOT NULL AND y <> 0 GROUP BY y) t")

ASSIGNEE_TYPE_PATENT_COUNTS_SQL = _with(
    ", kinds AS (SELECT assignee_id AS company_id, assignee_type FROM asg_raw WHERE assignee_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY _seq) = 1) "
    "SELECT k.assignee_type, count(DISTINCT r.company_id) AS companies, count(DISTINCT r.patent_id) AS patent_count "
    "FROM rel r JOIN kinds k ON r.company_id = k.company_id GROUP BY k.assignee_type")

CPC_SECTION_PAIRS_SQL = (
    "WITH s AS (SELECT DISTINCT patent_id, cpc_section FROM g_cpc_current WHERE cpc_section IS NOT NULL) "
    "SELECT a.cpc_section AS section_a, b.cpc_section AS section_b, count(*) AS patent_count "
    "FROM s a JOIN s b ON a.patent_id = b.patent_id AND a.cpc_section < b.cpc_section GROUP BY 1, 2")

INVENTOR_RELOCATIONS_SQL = _with(
    ", moves AS (SELECT m.inventor_id, count(DISTINCT l.country) AS countries "
    "FROM (SELECT DISTINCT inventor_id, location_id FROM g_inventor_disambiguated "
    "      WHERE inventor_id IS NOT NULL AND location_id IS NOT NULL) m "
    "JOIN loc l ON m.location_id = l.location_id WHERE l.country <> 'Unknown' "
    "GROUP BY m.inventor_id HAVING count(DISTINCT l.country) >= 2) "
    "SELECT i.inventor_id, i.country, m.countries FROM moves m JOIN inventors i ON m.inventor_id = i.inventor_id")

COMPANY_COUNT_DENSITY_SQL = _with(
    ", x AS (SELECT CAST(patent_count AS DOUBLE) AS v FROM company_counts), "
    "st AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS s, "
    "       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM x), "
    "bw AS (SELECT *, CASE WHEN s IS NULL OR s = 0 THEN 1.0 "
    "       ELSE 1.059 * (CASE WHEN iqr > 0 THEN least(s, iqr / 1.349) ELSE s END) * pow(n, -0.2) END AS h "
    "       FROM st WHERE n > 0), "
    "grid AS (SELECT CAST(j AS INTEGER) AS point, lo - 2 * h + j * ((hi - lo + 4 * h) / 49) AS gx, h, n "
    "         FROM bw, range(50) t(j)) "
    "SELECT point, gx AS x, sum(exp(-pow((gx - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density "
    "FROM grid, x GROUP BY point, gx, h, n ORDER BY point")

PATENT_ANALYSIS_REPORTS_SQL = _with(
    ", details AS (SELECT count(*) AS n FROM rel r JOIN patents p ON r.patent_id = p.patent_id "
    "              JOIN inventors i ON r.inventor_id = i.inventor_id JOIN companies c ON r.company_id = c.company_id) "
    "SELECT 'clean_patents' AS output, (SELECT count(*) FROM patents) AS rows "
    "UNION ALL SELECT 'clean_inventors', (SELECT count(*) FROM inventors) "
    "UNION ALL SELECT 'clean_companies', (SELECT count(*) FROM companies) "
    "UNION ALL SELECT 'top_inventors', least(10, (SELECT count(*) FROM name_counts)) "
    "UNION ALL SELECT 'top_companies', least(10, (SELECT count(*) FROM company_counts)) "
    "UNION ALL SELECT 'country_trends', least(10, (SELECT count(*) FROM country_counts)) "
    "UNION ALL SELECT 'join_results', least(10, (SELECT n FROM details)) "
    "UNION ALL SELECT 'cpc_analysis', (SELECT count(DISTINCT cpc_section) FROM g_cpc_current) "
    "UNION ALL SELECT 'wipo_analysis', least(10, (SELECT count(DISTINCT wipo_field_title) FROM g_wipo_technology)) "
    "UNION ALL SELECT 'patent_report', 1")

DASHBOARD_DATASETS_SQL = _with(
    ", growth AS (SELECT year, (patent_count / lag(patent_count) OVER (ORDER BY year) - 1) * 100 AS g FROM series) "
    "SELECT (SELECT count(*) FROM patents) AS total_patents, (SELECT count(*) FROM inventors) AS total_inventors, "
    "(SELECT count(*) FROM companies) AS total_companies, (SELECT count(*) FROM country_counts) AS countries, "
    "(SELECT coalesce(g, 0.0) FROM growth ORDER BY year DESC LIMIT 1) AS latest_growth")

# Components as reachability: every inventor reaches itself and, step by step,
# everyone sharing a patent with someone it reaches.
INVENTOR_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT patent_id, inventor_id FROM g_inventor_disambiguated
                         WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL),
edges AS (SELECT DISTINCT a.inventor_id AS x, b.inventor_id AS y FROM links a JOIN links b ON a.patent_id = b.patent_id),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x)
SELECT x AS inventor_id, min(y) AS component_id, count(*) AS component_size FROM reach GROUP BY x
"""

LOAD_PUBLISHED_OUTPUTS_SQL = _with(
    "SELECT 'clean_patents' AS dataset, (SELECT count(*) FROM patents) AS rows "
    "UNION ALL SELECT 'clean_inventors', (SELECT count(*) FROM inventors) "
    "UNION ALL SELECT 'clean_companies', (SELECT count(*) FROM companies) "
    "UNION ALL SELECT 'top_inventors', least(10, (SELECT count(*) FROM name_counts)) "
    "UNION ALL SELECT 'top_companies', least(10, (SELECT count(*) FROM company_counts)) "
    "UNION ALL SELECT 'country_trends', least(10, (SELECT count(*) FROM country_counts)) "
    "UNION ALL SELECT 'yearly', (SELECT count(*) FROM series)")

CLAIMS_DISTRIBUTION_SQL = """
WITH f AS (SELECT patent_type, num_claims FROM (SELECT *, row_number() OVER () AS s FROM g_patent) WHERE patent_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY s) = 1),
q AS (SELECT patent_type, quantile_cont(CAST(num_claims AS DOUBLE), [0.25, 0.5, 0.75]) AS q FROM f GROUP BY patent_type)
SELECT f.patent_type, num_claims, count(*) AS patents, any_value(q[1]) AS q1, any_value(q[2]) AS median, any_value(q[3]) AS q3
FROM f JOIN q ON f.patent_type IS NOT DISTINCT FROM q.patent_type GROUP BY ALL"""

_CHANGES = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM z.{c} THEN '{c}' END" for c in (
    "num_claims", "patent_abstract", "patent_date", "patent_title", "patent_type", "wipo_kind", "withdrawn"))
PATENT_CORRECTIONS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS s FROM g_patent),
ends AS (SELECT patent_id, min(s) AS first, max(s) AS last FROM r WHERE patent_id IS NOT NULL GROUP BY patent_id),
t AS (SELECT e.patent_id, list_filter([{_CHANGES}], lambda c: c IS NOT NULL) AS changed, z.patent_title AS latest_title,
             z.patent_date AS latest_date, z.withdrawn AS latest_withdrawn
      FROM ends e JOIN r a ON a.s = e.first JOIN r z ON z.s = e.last)
SELECT * FROM t WHERE len(changed) > 0"""

EMERGING_TITLE_WORDS_SQL = _with(r"""
, t AS (SELECT p.year > 2020 AS recent, list_distinct(list_transform(
          regexp_extract_all(f.patent_title, '[\p{L}\p{M}\p{N}]+'), lambda w: lower(w))) AS words
        FROM patents p JOIN (SELECT * FROM pat_raw QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY _seq) = 1) f
          ON p.patent_id = f.patent_id WHERE f.patent_title IS NOT NULL AND p.year BETWEEN 2016 AND 2025),
n AS (SELECT count(*) FILTER (WHERE recent) AS r, count(*) FILTER (WHERE NOT recent) AS e FROM t),
w AS (SELECT word, count(*) FILTER (WHERE recent) AS recent_patents, count(*) FILTER (WHERE NOT recent) AS earlier_patents
      FROM (SELECT recent, unnest(words) AS word FROM t) GROUP BY word)
SELECT w.*, CASE WHEN earlier_patents = 0 THEN NULL WHEN recent_patents = 0 THEN 0.0
            ELSE (recent_patents / r) / (earlier_patents / e) END AS growth FROM w, n""")

INVENTOR_GENDER_SHARE_PER_YEAR_SQL = _with(f"""
, g AS (SELECT p.year, CASE WHEN gender_code IN ('M', 'F') THEN gender_code ELSE 'unknown' END AS gender, count(*) AS mentions
        FROM (SELECT DISTINCT * FROM g_inventor_disambiguated) i JOIN patents p ON i.patent_id = p.patent_id
        WHERE p.year <> 0 GROUP BY ALL),
y AS (SELECT year, CAST(sum(mentions) AS BIGINT) AS n FROM g GROUP BY year)
SELECT g.*, {_pct("mentions", "n")} AS percentage FROM g JOIN y ON g.year = y.year""")

INVENTOR_FIRST_PATENT_COHORTS_SQL = _with("""
, y AS (SELECT l.inventor_id, min(p.year) AS a, max(p.year) AS z FROM inv_links l JOIN patents p ON l.patent_id = p.patent_id
        WHERE p.year <> 0 GROUP BY l.inventor_id)
SELECT a AS first_year, count(*) AS inventors, count(*) FILTER (WHERE z > a) AS patented_again FROM y GROUP BY a""")

INVENTOR_COMPANY_MOVES_SQL = _with("""
, s AS (SELECT r.inventor_id, r.company_id, min(p.filing_date) AS start FROM rel r JOIN patents p ON r.patent_id = p.patent_id
        WHERE p.filing_date IS NOT NULL GROUP BY ALL)
SELECT a.company_id AS from_company_id, b.company_id AS to_company_id, f.name AS from_name, t.name AS to_name,
       count(DISTINCT a.inventor_id) AS inventors
FROM s a JOIN s b ON a.inventor_id = b.inventor_id AND b.start > a.start
JOIN companies f ON f.company_id = a.company_id JOIN companies t ON t.company_id = b.company_id
WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.inventor_id = a.inventor_id AND c.start > a.start AND c.start < b.start)
GROUP BY ALL""")

COMPANY_PROFILES_SQL = _with("""
, years AS (SELECT company_id, count(DISTINCT l.patent_id) AS patents, min(year) FILTER (WHERE year <> 0) AS a,
                   max(year) FILTER (WHERE year <> 0) AS z
            FROM co_links l LEFT JOIN patents p ON l.patent_id = p.patent_id GROUP BY company_id),
people AS (SELECT company_id, count(DISTINCT inventor_id) AS n FROM rel GROUP BY company_id),
sections AS (SELECT company_id, cpc_section AS v FROM co_links l JOIN g_cpc_current c ON l.patent_id = c.patent_id
             WHERE cpc_section IS NOT NULL GROUP BY company_id, cpc_section
             QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(DISTINCT l.patent_id) DESC, cpc_section) = 1),
places AS (SELECT company_id, country AS v FROM rel r JOIN inventors i ON r.inventor_id = i.inventor_id
           WHERE country <> 'Unknown' GROUP BY company_id, country
           QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(DISTINCT patent_id) DESC, country) = 1),
owners AS (SELECT a.company_id, count(DISTINCT b.company_id) AS n FROM co_links a JOIN co_links b
           ON a.patent_id = b.patent_id AND a.company_id <> b.company_id GROUP BY a.company_id)
SELECT c.company_id, c.name, coalesce(years.patents, 0) AS patents, coalesce(people.n, 0) AS inventors, years.a AS first_year,
       years.z AS last_year, sections.v AS main_section, places.v AS main_country, coalesce(owners.n, 0) AS co_owners
FROM companies c LEFT JOIN years USING (company_id) LEFT JOIN people USING (company_id) LEFT JOIN sections USING (company_id)
LEFT JOIN places USING (company_id) LEFT JOIN owners USING (company_id)""")

TECHNOLOGY_LANDSCAPE_SQL = _with("""
, f AS (SELECT DISTINCT wipo_field_title AS t, patent_id FROM g_wipo_technology WHERE wipo_field_title IS NOT NULL),
n AS (SELECT t, count(f.patent_id) AS patents, count(*) FILTER (WHERE year BETWEEN 2021 AND 2025) AS recent,
             count(*) FILTER (WHERE year BETWEEN 2016 AND 2020) AS earlier
      FROM f LEFT JOIN patents p ON f.patent_id = p.patent_id GROUP BY t),
c AS (SELECT t, company_id AS v, count(*) AS n FROM f JOIN co_links l ON f.patent_id = l.patent_id GROUP BY ALL),
cs AS (SELECT t, count(*) AS companies, sum(n * n) / pow(sum(n), 2) AS concentration FROM c GROUP BY t),
k AS (SELECT t, country AS v, count(DISTINCT f.patent_id) AS n FROM f JOIN inv_links l ON f.patent_id = l.patent_id
      JOIN inventors i ON l.inventor_id = i.inventor_id WHERE country <> 'Unknown' GROUP BY ALL),
c1 AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY t ORDER BY n DESC, v) = 1),
k1 AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY t ORDER BY n DESC, v) = 1)
SELECT n.t AS wipo_field_title, patents, recent AS recent_patents, earlier AS earlier_patents, coalesce(companies, 0) AS companies,
       c1.v AS leading_company_id, coalesce(c1.n, 0) AS leading_company_patents, concentration, k1.v AS leading_country,
       coalesce(k1.n, 0) AS leading_country_patents
FROM n LEFT JOIN cs ON cs.t = n.t LEFT JOIN c1 ON c1.t = n.t LEFT JOIN k1 ON k1.t = n.t""")

PATENT_HOTSPOTS_SQL = """
WITH l AS (SELECT location_id, latitude, longitude FROM (SELECT *, row_number() OVER () AS s FROM g_location_disambiguated)
           QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY s) = 1)
SELECT CAST(floor(latitude) AS INTEGER) AS cell_latitude, CAST(floor(longitude) AS INTEGER) AS cell_longitude,
       count(DISTINCT patent_id) AS patents, count(DISTINCT inventor_id) AS inventors
FROM g_inventor_disambiguated i JOIN l ON i.location_id = l.location_id
WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL"""

ASSIGNEE_COUNTRY_PATENT_COUNTS_SQL = _with("""
, o AS (SELECT assignee_id, location_id FROM asg_raw WHERE assignee_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY _seq) = 1)
SELECT l.country, count(DISTINCT c.patent_id) AS patent_count FROM co_links c JOIN o ON c.company_id = o.assignee_id
JOIN loc l ON o.location_id = l.location_id WHERE l.country <> 'Unknown' GROUP BY l.country""")

COUNTRY_COLLABORATION_PAIRS_SQL = _with("""
, c AS (SELECT DISTINCT r.patent_id, i.country FROM rel r JOIN inventors i ON r.inventor_id = i.inventor_id
        WHERE i.country <> 'Unknown')
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_patents
FROM c a JOIN c b ON a.patent_id = b.patent_id AND a.country < b.country GROUP BY ALL""")

NEAR_DUPLICATE_PATENTS_SQL = r"""
WITH f AS (SELECT patent_id, patent_abstract FROM (SELECT *, row_number() OVER () AS s FROM g_patent) WHERE patent_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY s) = 1),
w AS (SELECT patent_id, list_distinct(regexp_extract_all(lower(patent_abstract), '[\p{L}\p{M}\p{N}]+')) AS w FROM f),
p AS (SELECT a.patent_id AS patent_id_a, b.patent_id AS patent_id_b, len(list_intersect(a.w, b.w)) AS both_, len(a.w) + len(b.w) AS all_
      FROM w a JOIN w b ON a.patent_id < b.patent_id WHERE len(a.w) > 0 AND len(b.w) > 0)
SELECT patent_id_a, patent_id_b, both_ / (all_ - both_) AS similarity FROM p WHERE both_ / (all_ - both_) >= 0.8"""

DUPLICATE_INVENTOR_CANDIDATES_SQL = _with(rf"""
, n AS (SELECT inventor_id, regexp_replace(lower(name), '{_WS}+', ' ', 'g') AS name FROM inventors WHERE name <> ''),
p AS (SELECT a.inventor_id AS a, b.inventor_id AS b FROM n a JOIN n b ON a.name = b.name AND a.inventor_id < b.inventor_id),
c AS (SELECT a, b, count(DISTINCT x.company_id) AS k FROM p JOIN rel x ON x.inventor_id = a
      JOIN rel y ON y.inventor_id = b AND x.company_id = y.company_id GROUP BY a, b),
e AS (SELECT DISTINCT x.inventor_id AS i, y.inventor_id AS j FROM inv_links x JOIN inv_links y
      ON x.patent_id = y.patent_id AND x.inventor_id <> y.inventor_id),
o AS (SELECT a, b, count(*) AS k FROM p JOIN e x ON x.i = a JOIN e y ON y.i = b AND x.j = y.j GROUP BY a, b)
SELECT p.a AS inventor_id_a, p.b AS inventor_id_b, coalesce(c.k, 0) AS shared_companies, coalesce(o.k, 0) AS shared_coinventors
FROM p LEFT JOIN c ON p.a = c.a AND p.b = c.b LEFT JOIN o ON p.a = o.a AND p.b = o.b WHERE c.k > 0 OR o.k > 0""")

TECHNOLOGY_COMBINATIONS_SQL = """
WITH c AS (SELECT DISTINCT 'class' AS level, patent_id, cpc_class AS code FROM g_cpc_current WHERE cpc_class IS NOT NULL
           UNION ALL SELECT DISTINCT 'subclass', patent_id, cpc_subclass FROM g_cpc_current WHERE cpc_subclass IS NOT NULL),
t AS (SELECT level, count(DISTINCT patent_id) AS total FROM c GROUP BY level),
s AS (SELECT level, code, count(*) / any_value(total) AS p FROM c JOIN t USING (level) GROUP BY level, code),
f AS (SELECT level, [a.code, b.code] AS codes, count(*) AS patents FROM c a JOIN c b USING (level, patent_id) WHERE a.code < b.code GROUP BY ALL
      UNION ALL SELECT level, [a.code, b.code, d.code], count(*) FROM c a JOIN c b USING (level, patent_id) JOIN c d USING (level, patent_id)
      WHERE a.code < b.code AND b.code < d.code GROUP BY ALL)
SELECT f.level, codes, patents, patents / total / (x.p * y.p * coalesce(z.p, 1)) AS lift FROM f JOIN t ON f.level = t.level
JOIN s x ON x.level = f.level AND x.code = codes[1] JOIN s y ON y.level = f.level AND y.code = codes[2]
LEFT JOIN s z ON z.level = f.level AND z.code = codes[3]
WHERE patents >= 2 AND patents / total / (x.p * y.p * coalesce(z.p, 1)) > 1"""

COMPANY_KEY_INVENTORS_SQL = _with("""
, o AS (SELECT company_id, count(DISTINCT patent_id) AS n FROM rel GROUP BY company_id),
k AS (SELECT company_id, inventor_id, count(DISTINCT patent_id) AS n FROM rel GROUP BY company_id, inventor_id
      QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(DISTINCT patent_id) DESC, inventor_id) = 1)
SELECT o.company_id, c.name, o.n AS patents, k.inventor_id AS key_inventor_id, i.name AS key_inventor_name,
       k.n AS key_inventor_patents, floor(CAST(20000 * k.n + o.n AS HUGEINT) // (2 * o.n)) / 100 AS percentage
FROM o JOIN k ON o.company_id = k.company_id JOIN companies c ON c.company_id = o.company_id
JOIN inventors i ON i.inventor_id = k.inventor_id""")

PUBLISH_LINK_TABLES_SQL = _with("""
SELECT 'inventor_links' AS table_name, count(*) AS row_count FROM inv_links
UNION ALL SELECT 'company_links', count(*) FROM co_links UNION ALL SELECT 'patent_relationships', count(*) FROM rel""")

PATENT_TYPE_CLAIMS_TREND_SQL = _with("""
, f AS (SELECT patent_id, patent_type, num_claims FROM pat_raw WHERE patent_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY _seq) = 1)
SELECT patent_type, year, median(num_claims) AS median_claims FROM f JOIN patents p ON f.patent_id = p.patent_id
WHERE year > 0 GROUP BY patent_type, year""")

INVENTOR_AFFILIATION_AT_GRANT_SQL = _with("""
, d AS (SELECT patent_id, filing_date FROM patents WHERE filing_date IS NOT NULL),
g AS (SELECT DISTINCT inventor_id, filing_date FROM inv_links JOIN d USING (patent_id)),
c AS (SELECT inventor_id, filing_date AS day, min(company_id) AS id FROM rel JOIN d USING (patent_id) GROUP BY ALL),
l AS (SELECT inventor_id, filing_date AS day, min(location_id) AS id FROM inv_raw JOIN d USING (patent_id)
      WHERE location_id IS NOT NULL GROUP BY ALL)
SELECT g.inventor_id, g.filing_date, c.id AS company_id, c.day AS company_date, l.id AS location_id, l.day AS location_date
FROM g ASOF LEFT JOIN c ON g.inventor_id = c.inventor_id AND g.filing_date >= c.day
ASOF LEFT JOIN l ON g.inventor_id = l.inventor_id AND g.filing_date >= l.day""")

# Exact counts, which the estimates come close to.
ACTIVE_ENTITIES_BY_SPAN_SQL = _with("""
, a AS (SELECT year, inventor_id, NULL AS company_id FROM inv_links JOIN patents USING (patent_id)
        UNION ALL SELECT year, NULL, company_id FROM co_links JOIN patents USING (patent_id)),
s AS (SELECT f.range AS from_year, t.range AS to_year FROM range(2001, 2026) f JOIN range(2001, 2026) t ON f.range <= t.range)
SELECT from_year, to_year, count(DISTINCT inventor_id) AS inventors, count(DISTINCT company_id) AS companies
FROM s LEFT JOIN a ON year BETWEEN from_year AND to_year GROUP BY from_year, to_year""")
