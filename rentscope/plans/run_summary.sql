-- What the job run_summary returns.
WITH a AS (SELECT DISTINCT ON (run_id, seq) * FROM listing_archive),
c AS (
  SELECT *,
    (CASE WHEN rent IS NULL OR isnan(rent) THEN 0.0 ELSE rent END) AS rent_n, (CASE WHEN condo_fee IS NULL OR isnan(condo_fee) THEN 0.0 ELSE condo_fee END) AS condo_fee_n, (CASE WHEN property_tax IS NULL OR isnan(property_tax) THEN 0.0 ELSE property_tax END) AS property_tax_n,
    (CASE WHEN rent IS NULL OR isnan(rent) THEN 0.0 ELSE rent END) + (CASE WHEN condo_fee IS NULL OR isnan(condo_fee) THEN 0.0 ELSE condo_fee END) + (CASE WHEN property_tax IS NULL OR isnan(property_tax) THEN 0.0 ELSE property_tax END) AS total_cost_n,
    coalesce(TRY_CAST(nullif(regexp_extract(CAST(replace(area, 'm²', '') AS VARCHAR), '^\s*([0-9]+(?:\.[0-9]+)?)\s*$', 1), '') AS DOUBLE), 0.0) AS area_m2,
    coalesce(TRY_CAST(nullif(regexp_extract(CAST(rooms AS VARCHAR), '^\s*([0-9]+(?:\.[0-9]+)?)\s*$', 1), '') AS DOUBLE), 0.0) AS rooms_n,
    coalesce(TRY_CAST(nullif(regexp_extract(CAST(parking AS VARCHAR), '^\s*([0-9]+(?:\.[0-9]+)?)\s*$', 1), '') AS DOUBLE), 0.0) AS parking_n
  FROM a
),
p AS (
  SELECT *,
    CASE WHEN total_cost_n <= 3000 THEN 40 WHEN total_cost_n <= 3500 THEN 30 WHEN total_cost_n <= 4000 THEN 20
         WHEN total_cost_n <= 4500 THEN 10 ELSE 5 END AS cost_points,
    CASE WHEN area_m2 >= 70 THEN 20 WHEN area_m2 >= 50 THEN 15 WHEN area_m2 >= 30 THEN 10 ELSE 5 END AS area_points,
    CASE WHEN rooms_n >= 2 THEN 15 WHEN rooms_n = 1 THEN 5 ELSE 3 END AS room_points,
    (CASE WHEN lower(title) LIKE '%flamengo%' THEN 40
      WHEN lower(title) LIKE '%botafogo%' OR lower(title) LIKE '%gloria%' OR lower(title) LIKE '%glória%' THEN 35
      WHEN lower(title) LIKE '%catete%' OR lower(title) LIKE '%laranjeiras%' THEN 25
      WHEN lower(title) LIKE '%niteroi%' OR lower(title) LIKE '%niterói%' THEN 20
      ELSE 10 END) AS location_points,
    least(
      (CASE WHEN lower(title) LIKE '%varanda%' THEN 3 ELSE 0 END)
    + (CASE WHEN lower(title) LIKE '%reforma%' THEN 3 ELSE 0 END)
    + (CASE WHEN lower(title) LIKE '%sol%' THEN 2 ELSE 0 END)
    + (CASE WHEN lower(title) LIKE '%silencioso%' OR lower(title) LIKE '%silêncioso%' THEN 2 ELSE 0 END), 10) AS amenity_points
  FROM c
),
s AS (
  SELECT *, CAST(cost_points + area_points + room_points + location_points + amenity_points AS DOUBLE) AS score FROM p
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY search_id, run_id ORDER BY score DESC, url ASC, seq ASC) AS ranking FROM s
),
seen AS (
  SELECT url,
    CASE
      WHEN regexp_full_match(first_seen, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}') THEN TRY_CAST(replace(first_seen, 'T', ' ') AS TIMESTAMP)
      WHEN regexp_full_match(first_seen, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(first_seen AS TIMESTAMP)
      WHEN regexp_full_match(first_seen, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(first_seen AS TIMESTAMP)
    END AS first_seen,
    last_score
  FROM seen_state
),
ign AS (SELECT DISTINCT url FROM ignored_urls WHERE url IS NOT NULL),
runs AS (SELECT DISTINCT ON (run_id) * FROM search_runs), nal AS (
  SELECT run_id, count(*) AS n_alerts FROM (
    SELECT search_id, run_id, ranking, score, title, neighbourhood, total_cost_n AS total_cost, url, 'novo' AS alert_type FROM r
WHERE ranking <= 10 AND score >= 90 AND url NOT IN (SELECT url FROM ign)
  AND url NOT IN (SELECT url FROM seen WHERE url <> '')
    UNION ALL
    SELECT search_id, run_id, ranking, score, title, neighbourhood, total_cost_n AS total_cost, url, 'melhoria' AS alert_type FROM r JOIN (SELECT url AS su, last_score FROM seen WHERE url <> '') k ON r.url = k.su
WHERE ranking <= 10 AND score >= 90 AND url NOT IN (SELECT url FROM ign)
  AND score > coalesce(last_score, 0) + 5
  ) GROUP BY run_id
), nl AS (SELECT run_id, count(*) AS n_listings FROM a GROUP BY run_id),
nk AS (SELECT run_id, count(DISTINCT url) AS n_known FROM a WHERE url <> '' AND url IN (SELECT url FROM seen) GROUP BY run_id)
SELECT runs.run_id, runs.search_id, runs.run_ts,
  CASE WHEN coalesce(n_listings, 0) > 0 THEN 'sucesso' ELSE 'erro' END AS status,
  coalesce(n_listings, 0) AS n_listings, least(coalesce(n_listings, 0), 10) AS n_top,
  coalesce(n_alerts, 0) AS n_alerts, coalesce(n_known, 0) AS n_known
FROM runs LEFT JOIN nl USING (run_id) LEFT JOIN nal USING (run_id) LEFT JOIN nk USING (run_id)
WHERE runs.run_ts < TIMESTAMP '2026-09-01 00:00:00'
