-- Shared definitions: clean raw lines, then facts, visits, scored visits, rollup and eligible.
WITH cleaned AS (
  SELECT
    CASE WHEN trim(permit, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(permit, E' \t\n\r\f\x0b') END AS permit,
    trim(permit, E' \t\n\r\f\x0b') = 'Permit #' AS is_header,
    CASE WHEN trim(establishment_name, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(establishment_name, E' \t\n\r\f\x0b') END AS establishment_name,
    CASE WHEN trim(address, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(address, E' \t\n\r\f\x0b') END AS address,
    CASE WHEN trim(inspection_date, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(inspection_date, E' \t\n\r\f\x0b') END AS date_text,
    CASE WHEN trim(inspection_type, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(inspection_type, E' \t\n\r\f\x0b') END AS type_text,
    CASE WHEN trim(food_or_retail, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(food_or_retail, E' \t\n\r\f\x0b') END AS food_or_retail,
    CASE WHEN trim(score, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(score, E' \t\n\r\f\x0b') END AS score_text,
    CASE WHEN trim(violations, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(violations, E' \t\n\r\f\x0b') END AS violations,
    CASE WHEN trim(scrape_date, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(scrape_date, E' \t\n\r\f\x0b') END AS scrape_text,
    CASE WHEN trim(source_file, E' \t\n\r\f\x0b') IN ('', 'nan', 'None', 'NaT', '<NA>') THEN NULL
         ELSE trim(source_file, E' \t\n\r\f\x0b') END AS source_file,
    source_file AS raw_source_file,
    CASE lower(trim(feed, E' \t\n\r\f\x0b')) WHEN 'live' THEN 0 WHEN 'history' THEN 1 ELSE 2 END AS feed_rank,
    row_no
  FROM inspection_log
),
parsed AS (
  SELECT *,
    CAST(CASE WHEN contains(date_text, ':') THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
         WHEN contains(date_text, '/') THEN try_strptime(date_text, '%m/%d/%Y')
         WHEN regexp_matches(date_text, '[A-Za-z]') THEN try_strptime(date_text, '%d-%b-%Y')
         ELSE try_strptime(date_text, '%Y-%m-%d') END AS DATE) AS inspection_date,
    CAST(CASE WHEN contains(scrape_text, ':') THEN try_strptime(scrape_text, '%Y-%m-%d %H:%M:%S')
         WHEN contains(scrape_text, '/') THEN try_strptime(scrape_text, '%m/%d/%Y')
         WHEN regexp_matches(scrape_text, '[A-Za-z]') THEN try_strptime(scrape_text, '%d-%b-%Y')
         ELSE try_strptime(scrape_text, '%Y-%m-%d') END AS DATE) AS scrape_date,
    CASE WHEN regexp_full_match(score_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(score_text AS DOUBLE) END AS score,
    CASE WHEN regexp_full_match(type_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trunc(TRY_CAST(type_text AS DOUBLE)) AS BIGINT) END AS type_number
  FROM cleaned
),
lines AS (
  SELECT *,
    CASE WHEN type_number = 1 THEN 'REGULAR' WHEN type_number = 2 THEN 'FOLLOWUP'
         WHEN type_number = 3 THEN 'COMPLAINT'
         WHEN type_number IS NOT NULL THEN 'TYPE_' || CAST(type_number AS VARCHAR)
         ELSE upper(type_text) END AS inspection_type,
    CASE WHEN coalesce(is_header, false) THEN 'header'
         WHEN NOT coalesce(regexp_full_match(permit, '[0-9]+'), false) THEN 'bad_permit'
         WHEN inspection_date IS NULL THEN 'bad_date' ELSE 'valid' END AS reason
  FROM parsed
),
exploded AS (
  SELECT l.*, unnest(CASE WHEN len(c) = 0 OR c IS NULL THEN [NULL::VARCHAR] ELSE c END) AS cited_code
  FROM (SELECT *, list_filter(list_transform(regexp_extract_all(violations, '\S+'),
                                             lambda x: split_part(x, '/', 1)),
                              lambda x: x <> '' AND x <> '0') AS c
        FROM lines WHERE reason = 'valid') l
),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY permit, inspection_date, inspection_type, cited_code
                                 ORDER BY feed_rank, scrape_date, source_file, row_no,
                                          establishment_name NULLS FIRST, address NULLS FIRST, food_or_retail NULLS FIRST, score NULLS FIRST) AS rn
    FROM exploded) WHERE rn = 1
),
facts AS (
  SELECT f.permit,
         CASE WHEN d.permit IS NOT NULL THEN d.establishment_name ELSE f.establishment_name END
           AS establishment_name,
         f.address, f.inspection_date, f.inspection_type, f.food_or_retail, f.score, f.cited_code,
         f.scrape_date, f.source_file, f.row_no, v.category, v.explanation,
         f.feed_rank
  FROM dedup f
  LEFT JOIN establishment_dim d ON d.permit = f.permit
  LEFT JOIN violation_codes v ON v.code = f.cited_code
),
visits AS (
  SELECT permit, inspection_date, inspection_type, score,
         CASE WHEN score IS NULL THEN 'unscored' WHEN score > 0 THEN 'scored'
              WHEN score = 0 THEN 'zero' ELSE 'negative' END AS status,
         establishment_name, scrape_date, feed_rank, source_file, row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY permit, inspection_date, inspection_type, score
                                     ORDER BY feed_rank, scrape_date, source_file, row_no) AS rn
        FROM facts) WHERE rn = 1
),
scored AS (SELECT * FROM visits WHERE score > 0),
as_of_date AS (SELECT max(inspection_date) AS d FROM visits),
rollup AS (
  SELECT permit, count(*) AS n, avg(score) AS mean, min(score) AS worst,
         min(inspection_date) AS first_date, max(inspection_date) AS last_date,
         arg_max(score, (inspection_date, feed_rank, scrape_date, source_file, row_no)) AS latest,
         sum(score * pow(0.5, CAST((SELECT d FROM as_of_date) - inspection_date AS DOUBLE) / 730.0))
           / sum(pow(0.5, CAST((SELECT d FROM as_of_date) - inspection_date AS DOUBLE) / 730.0)) AS weighted
  FROM scored GROUP BY permit
),
eligible AS (
  SELECT permit, n, mean, latest, weighted, last_date, latest - weighted AS gap
  FROM rollup WHERE n >= 10 AND last_date >= DATE '2025-01-01'
)
