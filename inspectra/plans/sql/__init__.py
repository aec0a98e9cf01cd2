"""DuckDB SQL restating what the core jobs compute, used to cross-check them.

Each statement reads the input tables as views under their own names
(``inspection_log``, ``violation_codes``, ``establishment_dim``, ...). The
shared common table expressions build facts and visits the same way the
Spark jobs do, independently of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


# Common table expressions: clean lines -> facts -> visits -> scored -> rollup -> eligible.
FACTS_CTE = _load("facts_cte")


def half_up(expr: str, places: int) -> str:
    """Decimal half-up rounding of a double's shortest text form, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


def with_facts(body: str) -> str:
    """A statement over the shared facts/visits/rollup definitions."""
    return FACTS_CTE + "\n" + body


FACTS_SQL = with_facts("SELECT permit, establishment_name, address, inspection_date, inspection_type, "
                       "food_or_retail, score, cited_code, scrape_date, source_file, row_no, category, "
                       "explanation FROM facts")
VISITS_SQL = with_facts("SELECT permit, inspection_date, inspection_type, score, status, establishment_name, "
                        "scrape_date FROM visits")
ROLLUP_SQL = with_facts("SELECT permit, n, mean, worst, first_date, last_date, latest, weighted FROM rollup")
ELIGIBLE_SQL = with_facts("SELECT permit, n, mean, latest, weighted, last_date, gap FROM eligible")
REPUTATION_GAP_SQL = with_facts("""
SELECT CAST(row_number() OVER (ORDER BY gap DESC, e.permit) AS INTEGER) AS rank, e.permit,
       d.establishment_name, n, latest, weighted, mean, gap
FROM (SELECT * FROM eligible ORDER BY gap DESC, permit LIMIT 12) e
LEFT JOIN establishment_dim d ON d.permit = e.permit""")
PERSISTENTLY_LOW_SQL = with_facts("""
SELECT CAST(row_number() OVER (ORDER BY weighted, e.permit) AS INTEGER) AS rank, e.permit,
       d.establishment_name, n, latest, weighted, mean, gap
FROM (SELECT * FROM eligible ORDER BY weighted, permit LIMIT 12) e
LEFT JOIN establishment_dim d ON d.permit = e.permit""")
DATASET_SUMMARY_SQL = with_facts("""
SELECT count(*) AS row_count, count(DISTINCT permit) AS permits, min(inspection_date) AS first_date,
       max(inspection_date) AS last_date, count(DISTINCT scrape_date) AS scrape_dates FROM facts""")
MULTI_SCRAPE_SQL = with_facts("""
SELECT permit, count(DISTINCT scrape_date) AS scrapes FROM facts GROUP BY permit
HAVING count(DISTINCT scrape_date) > 1""")
DISAPPEARED_SQL = with_facts("""
SELECT DISTINCT permit FROM facts WHERE scrape_date < DATE '2025-06-01'
EXCEPT SELECT permit FROM facts WHERE scrape_date >= DATE '2025-06-01'""")
SCORE_HISTORY_SQL = with_facts("""
SELECT DISTINCT inspection_date, scrape_date, score FROM facts WHERE permit = '9000001'""")
LATEST_ATTRIBUTES_SQL = with_facts("""
SELECT permit, address, food_or_retail FROM (
  SELECT *, row_number() OVER (PARTITION BY permit ORDER BY inspection_date DESC, feed_rank DESC,
         scrape_date DESC, source_file DESC, row_no DESC) AS rn FROM facts) WHERE rn = 1""")
REPEAT_OFFENDERS_SQL = with_facts("""
SELECT permit, cited_code, count(DISTINCT inspection_date) AS dates, min(inspection_date) AS first_date,
       max(inspection_date) AS last_date
FROM facts WHERE cited_code IS NOT NULL GROUP BY permit, cited_code
HAVING count(DISTINCT inspection_date) >= 2""")
HEADLINE_SQL = with_facts("""
SELECT (SELECT count(*) FROM visits) AS visits, (SELECT count(*) FROM visits WHERE score > 0) AS scored,
       count(DISTINCT permit) AS permits, count(category) AS citations,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date FROM facts""")
YEARLY_TREND_SQL = with_facts(f"""
SELECT CAST(year(inspection_date) AS INTEGER) AS year, count(*) AS n,
       quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
       quantile_cont(score, 0.75) AS q3, {half_up("avg(score)", 2)} AS mean
FROM scored WHERE inspection_date >= DATE '2005-01-01' GROUP BY 1 HAVING count(*) > 200""")
SCORE_DISTRIBUTION_SQL = with_facts("""
SELECT b.band, CAST(b.lower AS DOUBLE) AS lower, CAST(b.upper AS DOUBLE) AS upper,
       CAST(count(s.score) AS BIGINT) AS n,
       100.0 * count(s.score) / (SELECT count(*) FROM scored) AS share
FROM (VALUES ('<70', 0.0, 70.0), ('70-74', 70.0, 75.0), ('75-79', 75.0, 80.0), ('80-84', 80.0, 85.0),
             ('85-89', 85.0, 90.0), ('90-94', 90.0, 95.0), ('95-97', 95.0, 98.0), ('98-99', 98.0, 100.0),
             ('100', 100.0, 101.0)) AS b(band, lower, upper)
LEFT JOIN scored s ON s.score >= b.lower AND s.score < b.upper
GROUP BY b.band, b.lower, b.upper""")
ZIP_STATS_SQL = with_facts("""
SELECT d.zip, count(*) AS n, quantile_cont(s.score, 0.5) AS median, avg(s.score) AS mean,
       count(DISTINCT s.permit) AS permits
FROM scored s JOIN establishment_dim d ON d.permit = s.permit
WHERE d.zip IS NOT NULL AND trim(d.zip) <> '' GROUP BY d.zip HAVING count(*) >= 300""")
TOP_VIOLATIONS_SQL = with_facts("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, TRY_CAST(code AS DOUBLE), code) AS INTEGER) AS rank,
       code, n, explanation, category FROM (
  SELECT cited_code AS code, count(*) AS n, min(explanation) AS explanation, min(category) AS category
  FROM facts WHERE category IS NOT NULL GROUP BY cited_code
  ORDER BY n DESC, TRY_CAST(code AS DOUBLE), code LIMIT 12)""")
SCORES_BY_TYPE_SQL = with_facts("""
SELECT CAST(year(inspection_date) AS INTEGER) AS year, inspection_type, count(*) AS n, avg(score) AS mean
FROM scored GROUP BY 1, 2""")
SEASONALITY_SQL = with_facts("""
SELECT v.month, v.visits, coalesce(c.citations, 0) AS citations,
       coalesce(c.citations, 0) / v.visits AS per_visit
FROM (SELECT CAST(month(inspection_date) AS INTEGER) AS month, count(*) AS visits FROM visits GROUP BY 1) v
LEFT JOIN (SELECT CAST(month(inspection_date) AS INTEGER) AS month, count(*) AS citations
           FROM facts WHERE cited_code IS NOT NULL GROUP BY 1) c ON c.month = v.month""")
REJECTED_ROWS_SQL = with_facts("SELECT reason, count(*) AS row_count FROM lines GROUP BY reason")
INGEST_FILE_SUMMARY_SQL = with_facts("""
SELECT raw_source_file AS source_file, count(*) AS row_count, count(*) FILTER (WHERE reason = 'valid') AS valid,
       min(inspection_date) FILTER (WHERE reason = 'valid') AS first_date,
       max(inspection_date) FILTER (WHERE reason = 'valid') AS last_date,
       count(DISTINCT permit) FILTER (WHERE reason = 'valid') AS permits
FROM lines GROUP BY raw_source_file""")
ESTABLISHMENT_PROFILES_SQL = with_facts(f"""
SELECT r.permit, coalesce(d.establishment_name, '') AS establishment_name, coalesce(d.address, '') AS address,
       coalesce(d.zip, '') AS zip, {half_up("d.lat", 5)} AS lat, {half_up("d.lon", 5)} AS lon, r.n,
       {half_up("r.latest", 1)} AS latest, {half_up("r.weighted", 1)} AS weighted, {half_up("r.mean", 1)} AS mean,
       {half_up("r.worst", 1)} AS worst, r.first_date, r.last_date
FROM rollup r LEFT JOIN establishment_dim d ON d.permit = r.permit""")
GAP_TABLE_SQL = with_facts(f"""
SELECT e.permit, {half_up("e.weighted", 1)} AS x, {half_up("e.latest", 0)} AS y, t.permit IS NOT NULL AS flagged
FROM eligible e LEFT JOIN (SELECT permit FROM eligible ORDER BY gap DESC, permit LIMIT 12) t
ON t.permit = e.permit""")
CODE_MAP_SQL = """
SELECT CAST(CAST(trunc(TRY_CAST(code AS DOUBLE)) AS BIGINT) AS VARCHAR) AS code, explanation, category
FROM violation_codes WHERE TRY_CAST(code AS DOUBLE) IS NOT NULL"""

# Header positions per sheet and field: the keyword rules as a table, matched
# against each normalised header cell; the lowest rule priority, then the
# lowest position, wins.
RESOLVED_COLUMNS_SQL = """
WITH sheets AS (
  SELECT source_file, sheet_name, any_value(header) AS header FROM report_rows GROUP BY 1, 2),
cells AS (
  SELECT source_file, sheet_name, i - 1 AS pos, regexp_replace(lower(header[i]), '[^a-z0-9]', '', 'g') AS h
  FROM sheets, generate_series(1, len(header)) AS t(i)),
rules(field, prio, k1, k2, x1, x2) AS (VALUES
  ('permit', 1, 'permit', NULL, NULL, NULL), ('permit', 2, 'est', 'number', NULL, NULL),
  ('date', 1, 'inspection', 'date', NULL, NULL), ('date', 2, 'date', NULL, 'open', NULL),
  ('inspection_type', 1, 'inspection', 'type', NULL, NULL),
  ('score', 1, 'score', NULL, NULL, NULL),
  ('violations', 1, 'violation', NULL, NULL, NULL),
  ('zip', 1, 'zip', NULL, NULL, NULL), ('zip', 2, 'city', NULL, NULL, NULL),
  ('address', 1, 'premise', 'address', NULL, NULL), ('address', 2, 'address', NULL, NULL, NULL),
  ('food_or_retail', 1, 'rfinsp', NULL, NULL, NULL),
  ('est_type', 1, 'esttype', NULL, NULL, NULL), ('est_type', 2, 'type', NULL, 'inspection', 'est'),
  ('name', 1, 'premise', 'name', NULL, NULL)),
hits AS (
  SELECT c.source_file, c.sheet_name, r.field, r.prio, c.pos FROM cells c JOIN rules r
    ON contains(c.h, r.k1) AND (r.k2 IS NULL OR contains(c.h, r.k2))
   AND (r.x1 IS NULL OR NOT contains(c.h, r.x1)) AND (r.x2 IS NULL OR NOT contains(c.h, r.x2)))
SELECT source_file, sheet_name, field, CAST(arg_min(pos, prio * 100000 + pos) AS INTEGER) AS pos
FROM hits GROUP BY source_file, sheet_name, field"""

# Media-catalogue URLs that look like inspection spreadsheets.
REPORT_URLS_SQL = """
SELECT DISTINCT source_url FROM media_urls
WHERE regexp_matches(lower(source_url), '\\.(xlsx|xls|csv)$')
  AND regexp_matches(lower(source_url), '(inspection|establishments|premise|foodservice|food[_-]?scores|scores)')
  AND NOT regexp_matches(lower(source_url), '(codes|poster|guideline|form|sheet-|template)')"""

# Landed-file status: the digest of the previous non-empty landing of the same
# name (in modification order, then id) equals the last accepted digest.
LANDING_STATUS_SQL = """
WITH f AS (
  SELECT file_id, name, modified, md5(content) AS md5, octet_length(content) = 0 AS empty FROM landed_files),
judged AS (
  SELECT file_id, name, modified, md5,
         CASE WHEN lag(md5) OVER (PARTITION BY name ORDER BY modified, file_id) IS NULL THEN 'new'
              WHEN lag(md5) OVER (PARTITION BY name ORDER BY modified, file_id) <> md5 THEN 'changed'
              ELSE 'unchanged' END AS status
  FROM f WHERE NOT empty
  UNION ALL SELECT file_id, name, modified, md5, 'empty' FROM f WHERE empty)
SELECT file_id, name, md5, status, status IN ('new', 'changed') AS accepted,
       CASE WHEN status IN ('new', 'changed') THEN
         regexp_extract(name, '^(.+?)(\\.[^.]*)?$', 1) || '_' || strftime(modified, '%Y%m%d_%H%M%S')
         || regexp_extract(name, '^(.+?)(\\.[^.]*)?$', 2) END AS version_name
FROM judged"""

# The eight nearest places (profiles with coordinates) to every probe, by
# brute force over all pairs: a statement of the answer for small tables.
NEAREST_PLACES_SQL = with_facts(f"""
, places AS (
  SELECT r.permit, {half_up("d.lat", 5)} AS lat, {half_up("d.lon", 5)} AS lon
  FROM rollup r JOIN establishment_dim d ON d.permit = r.permit
  WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL),
pairs AS (
  SELECT p.probe_id, pl.permit,
         2 * 3958.8 * asin(sqrt(least(1.0, pow(sin((radians(pl.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(pl.lat)) * pow(sin((radians(pl.lon) - radians(p.lon)) / 2), 2))))
           AS miles
  FROM probe_points p CROSS JOIN places pl)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, permit, miles FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY miles, permit) AS rank FROM pairs)
WHERE rank <= 8""")

# Published profiles and the map's places, shared by the map statements.
PROFILES_BODY = f"""
, profiles AS (
  SELECT r.permit, coalesce(d.establishment_name, '') AS establishment_name,
         coalesce(d.address, '') AS address, coalesce(d.zip, '') AS zip,
         {half_up("d.lat", 5)} AS lat, {half_up("d.lon", 5)} AS lon, r.n,
         {half_up("r.latest", 1)} AS latest, {half_up("r.weighted", 1)} AS weighted
  FROM rollup r LEFT JOIN establishment_dim d ON d.permit = r.permit),
mappable AS (SELECT permit, lat, lon, zip, n FROM profiles WHERE lat IS NOT NULL AND lon IS NOT NULL AND n >= 1)
"""

MAPPABLE_PLACES_SQL = with_facts(PROFILES_BODY + "SELECT permit, lat, lon, zip, n FROM mappable")
ZIP_FACETS_SQL = with_facts(PROFILES_BODY + "SELECT DISTINCT zip FROM mappable WHERE zip IS NOT NULL AND zip <> ''")
PROJECT_POINTS_SQL = with_facts(PROFILES_BODY + """
SELECT permit, lon * cos(radians((SELECT avg(lat) FROM mappable))) AS x, -lat AS y FROM mappable""")


def _diverging(expr: str, lo: float, mid: float, hi: float) -> str:
    return (f"CASE WHEN ({expr}) IS NULL THEN NULL "
            f"ELSE greatest(0.0, least(1.0, CASE WHEN ({expr}) <= {mid} "
            f"THEN (({expr}) - ({lo})) / ({mid - lo}) * 0.5 "
            f"ELSE 0.5 + (({expr}) - ({mid})) / ({hi - mid}) * 0.5 END)) END")


SCORE_COLOUR_SCALE_SQL = with_facts(PROFILES_BODY + f"""
SELECT permit, {_diverging("weighted", 88.0, 96.0, 100.0)} AS score_t,
       {_diverging("latest - weighted", -6.0, 0.0, 6.0)} AS gap_t,
       CASE WHEN latest IS NULL THEN '' WHEN latest >= 97 THEN 'good' WHEN latest >= 90 THEN 'ok' ELSE 'bad' END
         AS band
FROM profiles""")

COVERAGE_COUNTS_SQL = with_facts(PROFILES_BODY + """
SELECT (SELECT count(*) FROM visits WHERE score IS NULL) AS null_scores,
       (SELECT count(*) FROM visits WHERE score = 0) AS zero_scores,
       count(*) AS dim_rows,
       count(*) FILTER (WHERE address IS NOT NULL AND trim(address) <> '') AS with_address,
       count(*) FILTER (WHERE zip IS NOT NULL AND trim(zip) <> '') AS with_zip,
       (SELECT count(*) FROM profiles WHERE lat IS NOT NULL AND lon IS NOT NULL) AS geocoded
FROM establishment_dim""")

PLACES_IN_FRAME_SQL = with_facts(PROFILES_BODY + """
, county_points AS (
  SELECT p[1] AS lon, p[2] AS lat
  FROM (SELECT unnest(CASE WHEN geometry_type = 'Polygon'
                           THEN [CAST(coordinates AS DOUBLE[][][])[1]]
                           ELSE list_transform(CAST(coordinates AS DOUBLE[][][][]), lambda poly: poly[1]) END)
               AS ring
        FROM boundary_features WHERE kind = 'county') r,
       unnest(ring) AS t(p)),
frame AS (
  SELECT CASE WHEN (SELECT count(*) FROM county_points) > 0 THEN (SELECT min(lon) FROM county_points)
              ELSE (SELECT min(lon) FROM mappable) END AS lon_lo,
         CASE WHEN (SELECT count(*) FROM county_points) > 0 THEN (SELECT max(lon) FROM county_points)
              ELSE (SELECT max(lon) FROM mappable) END AS lon_hi,
         CASE WHEN (SELECT count(*) FROM county_points) > 0 THEN (SELECT min(lat) FROM county_points)
              ELSE (SELECT min(lat) FROM mappable) END AS lat_lo,
         CASE WHEN (SELECT count(*) FROM county_points) > 0 THEN (SELECT max(lat) FROM county_points)
              ELSE (SELECT max(lat) FROM mappable) END AS lat_hi)
SELECT p.permit, coalesce(p.lon BETWEEN f.lon_lo AND f.lon_hi AND p.lat BETWEEN f.lat_lo AND f.lat_hi, false)
         AS inside
FROM profiles p, frame f WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL""")

# Strictly parsed history codes missing from the catalogue, over every history row.
TOP_REJECTED_CODES_SQL = """
WITH tokens AS (
  SELECT regexp_replace(split_part(t, '/', 1), '^0+', '') AS code
  FROM (SELECT unnest(regexp_extract_all(violations, '\\S+')) AS t FROM inspection_log
        WHERE lower(trim(feed, E' \\t\\n\\r\\f\\x0b')) = 'history')
  WHERE split_part(t, '/', 1) NOT IN ('', '0') AND regexp_full_match(split_part(t, '/', 1), '[0-9]+')),
rejected AS (
  SELECT code, count(*) AS n FROM tokens
  WHERE code <> '' AND code NOT IN (SELECT code FROM violation_codes) GROUP BY code)
SELECT CAST(row_number() OVER (ORDER BY n DESC, code) AS INTEGER) AS rank, code, n,
       CAST((SELECT sum(n) FROM rejected) AS BIGINT) AS total
FROM (SELECT * FROM rejected ORDER BY n DESC, code LIMIT 10)"""

# Visits numbered by date then report order, with the matched codes of their day and type.
VISIT_HISTORIES_SQL = with_facts("""
, code_sets AS (
  SELECT permit, inspection_date, inspection_type,
         list_transform(list_sort(list_distinct(list({'n': TRY_CAST(cited_code AS DOUBLE), 't': cited_code}))),
                        lambda x: x.t) AS codes
  FROM facts WHERE category IS NOT NULL GROUP BY ALL)
SELECT v.permit,
       CAST(row_number() OVER (PARTITION BY v.permit ORDER BY v.inspection_date, v.feed_rank NULLS FIRST,
                               v.scrape_date NULLS FIRST, v.source_file NULLS FIRST, v.row_no NULLS FIRST,
                               v.inspection_type NULLS FIRST, v.score NULLS FIRST) AS INTEGER) AS seq,
       v.inspection_date, v.inspection_type, v.score, coalesce(c.codes, []) AS codes
FROM visits v LEFT JOIN code_sets c
  ON c.permit = v.permit AND c.inspection_date = v.inspection_date AND c.inspection_type = v.inspection_type""")

# Search requests answered by brute force over every request and profile pair.
SEARCH_PROFILES_SQL = with_facts(PROFILES_BODY + f"""
, req AS (
  SELECT request_id, preset, zip AS rzip,
         list_filter(regexp_split_to_array(lower(coalesce(text, '')), '\\s+'), lambda t: t <> '') AS terms
  FROM search_terms),
hay AS (
  SELECT permit, zip, n, weighted, lower(concat_ws(' ', establishment_name, address, zip, permit)) AS h,
         {half_up("latest - weighted", 1)} AS dgap
  FROM profiles),
matched AS (
  SELECT r.request_id, r.preset, h.permit, h.n, h.weighted, h.dgap
  FROM req r JOIN hay h
    ON (r.rzip IS NULL OR h.zip = r.rzip)
   AND len(list_filter(r.terms, lambda t: NOT contains(h.h, t))) = 0
   AND (r.preset = 'all' OR (r.preset IN ('gap', 'low') AND h.n >= 10))),
ranked AS (
  SELECT request_id, permit,
         row_number() OVER (PARTITION BY request_id ORDER BY
           CASE WHEN preset = 'all' THEN -CAST(n AS DOUBLE) WHEN preset = 'gap' THEN -dgap ELSE weighted END
           NULLS LAST, permit) AS rank,
         count(*) OVER (PARTITION BY request_id) AS total
  FROM matched)
SELECT request_id, CAST(rank AS INTEGER) AS rank, permit, CAST(total AS BIGINT) AS total
FROM ranked WHERE rank <= 300""")


# Address keys for geocoding, written as SQL text around an expression.
ADDRESS_CUTS = [" STE ", " SUITE ", " UNIT ", " APT ", " #", " BLDG "]


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[ ,]+|[ ,]+$', '', 'g')"


def normalised_address_sql(expr: str) -> str:
    """White space collapsed, upper-cased, spaces and commas trimmed, cut at unit markers in order."""
    a = _strip_sql(f"upper(regexp_replace(regexp_replace({expr}, '\\s+', ' ', 'g'), '^ | $', '', 'g'))")
    for marker in ADDRESS_CUTS:
        a = _strip_sql(f"split_part({a}, '{marker}', 1)")
    return a


def loosened_address_sql(expr: str) -> str:
    """A normalised address rewritten loosely; '' for PO boxes and text not starting with a digit."""
    words = f"string_split({expr}, ' ')"
    street = (f"CASE WHEN len({words}) > 2 AND {words}[-2] IN ('LOT', 'SPACE', 'SP', 'RM', 'ROOM') "
              f"THEN rtrim(array_to_string({words}[:-3], ' '), ',') ELSE rtrim({expr}, ',') END")
    undotted = (f"list_transform(string_split({street}, ' '), "
                "lambda w: CASE WHEN w IN ('N.', 'S.', 'E.', 'W.') THEN w[1] ELSE w END)")
    kept = (f"CASE WHEN len({undotted}) > 1 AND regexp_full_match({undotted}[-1], '[0-9]{{1,4}}[A-Z]?') "
            f"THEN {undotted}[:-2] ELSE {undotted} END")
    return (f"CASE WHEN ({expr}) IS NULL THEN NULL WHEN regexp_matches({expr}, '^[0-9]') "
            f"THEN {_strip_sql(f'array_to_string({kept}, chr(32))')} ELSE '' END")


NORMALISE_ADDRESSES_SQL = f"""
SELECT permit, strict, {loosened_address_sql("strict")} AS loose
FROM (SELECT permit, {normalised_address_sql("address")} AS strict FROM establishment_dim)"""

GEOCODE_WORKLIST_SQL = f"""
WITH keyed AS (
  SELECT {normalised_address_sql("address")} AS address, permit, zip FROM establishment_dim)
SELECT address, min(permit) AS permit, arg_min(zip, permit) AS zip
FROM keyed WHERE address IS NOT NULL AND address <> ''
  AND address NOT IN (SELECT query FROM geocode_cache WHERE query IS NOT NULL)
GROUP BY address"""

RETRY_WORKLIST_SQL = f"""
WITH failed AS (
  SELECT {loosened_address_sql("query")} AS rewrite, query, permit FROM geocode_cache WHERE status <> 'Match')
SELECT rewrite, min(query) AS query, first(permit ORDER BY query, permit) AS permit
FROM failed
WHERE rewrite IS NOT NULL AND rewrite <> '' AND rewrite <> query
  AND rewrite NOT IN (SELECT query FROM geocode_cache WHERE status = 'Match')
GROUP BY rewrite"""

BEST_MATCH_CTE = """
best AS (
  SELECT query,
         first(matched_address ORDER BY matched_address NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS matched_address,
         first(lat ORDER BY matched_address NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS lat,
         first(lon ORDER BY matched_address NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS lon
  FROM geocode_cache WHERE status = 'Match' GROUP BY query)"""

ALIAS_RETRIES_SQL = f"""
WITH {BEST_MATCH_CTE},
failed AS (
  SELECT query, {loosened_address_sql("query")} AS rewrite FROM geocode_cache
  GROUP BY query HAVING count(*) FILTER (WHERE status = 'Match') = 0)
SELECT f.query, f.rewrite, 'Match' AS status, b.matched_address, b.lat, b.lon
FROM failed f JOIN best b ON b.query = f.rewrite WHERE f.rewrite <> ''"""

ATTACH_COORDINATES_SQL = f"""
WITH {BEST_MATCH_CTE},
keyed AS (SELECT permit, {normalised_address_sql("address")} AS address_key FROM establishment_dim)
SELECT k.permit, k.address_key, b.lat, b.lon
FROM keyed k LEFT JOIN best b ON b.query = k.address_key AND k.address_key <> ''"""

GEOCODE_SUMMARY_SQL = f"""
WITH coords AS ({ATTACH_COORDINATES_SQL})
SELECT count(*) AS total,
       count(*) FILTER (WHERE address_key IS NOT NULL AND address_key <> '') AS addressed,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS geocoded,
       100.0 * count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL)
         / greatest(1, count(*) FILTER (WHERE address_key IS NOT NULL AND address_key <> '')) AS pct,
       (SELECT count(*) FROM geocode_cache WHERE status = 'Match') AS match,
       (SELECT count(*) FROM geocode_cache WHERE status = 'No_Match') AS no_match,
       (SELECT count(*) FROM geocode_cache WHERE status = 'Tie') AS tie,
       (SELECT count(*) FROM geocode_cache WHERE status = 'Parse_Error') AS parse_error
FROM coords"""

# Visits newest first with decoded violation texts.
VISIT_DETAIL_SQL = f"""
WITH h AS ({VISIT_HISTORIES_SQL}),
cm AS (
  SELECT CAST(CAST(trunc(TRY_CAST(code AS DOUBLE)) AS BIGINT) AS VARCHAR) AS k, explanation
  FROM violation_codes WHERE TRY_CAST(code AS DOUBLE) IS NOT NULL),
x AS (SELECT permit, seq, unnest(codes) AS c, generate_subscripts(codes, 1) AS i FROM h),
d AS (
  SELECT x.permit, x.seq, list(coalesce(cm.explanation, 'Code ' || x.c) ORDER BY x.i) AS details
  FROM x LEFT JOIN cm ON cm.k = CAST(CAST(trunc(TRY_CAST(x.c AS DOUBLE)) AS BIGINT) AS VARCHAR)
  GROUP BY x.permit, x.seq)
SELECT h.permit, CAST(count(*) OVER (PARTITION BY h.permit) - h.seq + 1 AS INTEGER) AS newest,
       h.inspection_date, h.inspection_type, h.score,
       CASE WHEN h.score IS NULL THEN '' WHEN h.score >= 97 THEN 'good' WHEN h.score >= 90 THEN 'ok' ELSE 'bad' END
         AS band,
       CASE WHEN len(h.codes) > 0 THEN d.details WHEN h.score IS NULL THEN ['not scored']
            ELSE ['no violations'] END AS details
FROM h LEFT JOIN d ON d.permit = h.permit AND d.seq = h.seq"""

# Repaired names from the history feed's valid lines.
BEST_NAMES_SQL = with_facts("""
, named AS (
  SELECT permit, establishment_name AS name, inspection_date, feed_rank, scrape_date, source_file, row_no
  FROM lines WHERE reason = 'valid' AND feed_rank = 1 AND establishment_name IS NOT NULL),
per_name AS (
  SELECT permit, name,
         min((inspection_date, feed_rank, scrape_date, source_file, row_no)) AS first_seen,
         max((inspection_date, feed_rank, scrape_date, source_file, row_no)) AS last_seen
  FROM named GROUP BY permit, name),
latest AS (
  SELECT permit, arg_max(name, last_seen) AS latest FROM per_name GROUP BY permit),
stems AS (SELECT permit, latest, regexp_replace(upper(latest), '[ &\\-,(]+$', '') AS stem FROM latest),
best AS (
  SELECT s.permit, arg_min(p.name, (-length(p.name), p.first_seen)) AS best
  FROM stems s JOIN per_name p ON p.permit = s.permit
  WHERE starts_with(upper(p.name), s.stem) AND length(p.name) > length(s.latest)
  GROUP BY s.permit)
SELECT s.permit, coalesce(b.best, s.latest) AS establishment_name
FROM stems s LEFT JOIN best b ON b.permit = s.permit""")

# Every distinct violations cell read leniently and strictly, split by the catalogue.
PARSE_VIOLATION_CODES_SQL = """
WITH cat AS (SELECT list(code) AS codes FROM violation_codes),
cells AS (SELECT DISTINCT violations FROM inspection_log WHERE violations IS NOT NULL),
lenient AS (
  SELECT violations,
         list_filter(list_transform(regexp_extract_all(violations, '\\S+'), lambda t: split_part(t, '/', 1)),
                     lambda t: t <> '' AND t <> '0') AS lenient
  FROM cells),
strict AS (
  SELECT *, list_filter(list_transform(list_filter(lenient, lambda t: regexp_full_match(t, '[0-9]+')),
                                       lambda t: regexp_replace(t, '^0+', '')),
                        lambda t: t <> '') AS strict
  FROM lenient)
SELECT violations, lenient, strict,
       list_filter(strict, lambda t: list_contains(cat.codes, t)) AS valid,
       list_filter(strict, lambda t: NOT list_contains(cat.codes, t)) AS rejected
FROM strict, cat"""

# Which reader can use each sheet, and the fields each reader misses.
REPORT_LAYOUTS_SQL = """
WITH sheets AS (
  SELECT source_file, sheet_name, any_value(header) AS header FROM report_rows GROUP BY 1, 2),
cells AS (
  SELECT source_file, sheet_name, i - 1 AS pos, regexp_replace(lower(header[i]), '[^a-z0-9]', '', 'g') AS h
  FROM sheets, generate_series(1, len(header)) AS t(i)),
rules(reader, field, ord, prio, k1, k2, x1, x2) AS (VALUES
  ('current', 'permit', 1, 1, 'permit', NULL, NULL, NULL), ('current', 'city', 2, 1, 'city', NULL, NULL, NULL),
  ('current', 'inspection_type', 3, 1, 'inspection', 'type', NULL, NULL),
  ('current', 'date', 4, 1, 'date', NULL, NULL, NULL), ('current', 'score', 5, 1, 'score', NULL, NULL, NULL),
  ('current', 'violations', 6, 1, 'violation', NULL, NULL, NULL),
  ('history', 'permit', 1, 1, 'permit', NULL, NULL, NULL), ('history', 'permit', 1, 2, 'est', 'number', NULL, NULL),
  ('history', 'date', 2, 1, 'inspection', 'date', NULL, NULL), ('history', 'date', 2, 2, 'date', NULL, 'open', NULL),
  ('history', 'inspection_type', 3, 1, 'inspection', 'type', NULL, NULL),
  ('history', 'score', 4, 1, 'score', NULL, NULL, NULL), ('history', 'violations', 5, 1, 'violation', NULL, NULL, NULL),
  ('history', 'zip', 6, 1, 'zip', NULL, NULL, NULL), ('history', 'zip', 6, 2, 'city', NULL, NULL, NULL),
  ('history', 'address', 7, 1, 'premise', 'address', NULL, NULL), ('history', 'address', 7, 2, 'address', NULL, NULL, NULL),
  ('history', 'food_or_retail', 8, 1, 'rfinsp', NULL, NULL, NULL),
  ('history', 'est_type', 9, 1, 'esttype', NULL, NULL, NULL),
  ('history', 'est_type', 9, 2, 'type', NULL, 'inspection', 'est'),
  ('history', 'name', 10, 1, 'premise', 'name', NULL, NULL)),
fields AS (SELECT DISTINCT reader, field, ord FROM rules),
hits AS (
  SELECT c.source_file, c.sheet_name, r.reader, r.field, arg_min(c.pos, r.prio * 100000 + c.pos) AS pos
  FROM cells c JOIN rules r
    ON contains(c.h, r.k1) AND (r.k2 IS NULL OR contains(c.h, r.k2))
   AND (r.x1 IS NULL OR NOT contains(c.h, r.x1)) AND (r.x2 IS NULL OR NOT contains(c.h, r.x2))
  GROUP BY 1, 2, 3, 4),
grid AS (
  SELECT s.source_file, s.sheet_name, len(s.header) AS width, f.reader, f.field, f.ord, h.pos
  FROM sheets s CROSS JOIN fields f
  LEFT JOIN hits h ON h.source_file = s.source_file AND h.sheet_name = s.sheet_name
   AND h.reader = f.reader AND h.field = f.field),
per_sheet AS (
  SELECT source_file, sheet_name, any_value(width) AS width,
         list(field ORDER BY ord) FILTER (WHERE reader = 'current' AND pos IS NULL) AS missing_current,
         list(field ORDER BY ord) FILTER (WHERE reader = 'history' AND pos IS NULL) AS missing_history,
         max(pos) FILTER (WHERE reader = 'history' AND field = 'permit') AS permit_pos,
         max(pos) FILTER (WHERE reader = 'history' AND field = 'zip') AS zip_pos,
         max(pos) FILTER (WHERE reader = 'history' AND field = 'name') AS name_pos
  FROM grid GROUP BY 1, 2)
SELECT source_file, sheet_name,
       CASE WHEN len(coalesce(missing_current, [])) = 0 THEN 'current'
            WHEN permit_pos IS NOT NULL AND (name_pos IS NOT NULL OR coalesce(zip_pos, width) > permit_pos + 1)
            THEN 'history' ELSE 'unreadable' END AS readable_as,
       coalesce(missing_current, []) AS missing_current, coalesce(missing_history, []) AS missing_history
FROM per_sheet"""
