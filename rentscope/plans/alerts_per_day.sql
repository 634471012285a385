-- What the job alerts_per_day returns.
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
runs AS (SELECT DISTINCT ON (run_id) * FROM search_runs), rr AS (SELECT r.*, runs.run_ts FROM r JOIN runs USING (run_id)),
pr AS (SELECT url, run_id, run_ts, min(score) AS score FROM rr WHERE url <> '' GROUP BY url, run_id, run_ts),
ser AS (
  SELECT url, NULL::BIGINT AS run_id, NULL::TIMESTAMP AS run_ts, last_score AS score, 0 AS src FROM seen
  UNION ALL SELECT url, run_id, run_ts, score, 1 FROM pr
),
car AS (
  SELECT url, run_id, run_ts, score,
    lag(src) OVER w IS NOT NULL AS known_before, lag(score) OVER w AS prev_score, src
  FROM ser WINDOW w AS (PARTITION BY url ORDER BY src, run_ts, run_id)
),
hal AS (
  SELECT rr.search_id, rr.run_id, rr.ranking, rr.score, rr.title, rr.neighbourhood, rr.total_cost_n AS total_cost, rr.url,
    CASE WHEN NOT coalesce(car.known_before, false) THEN 'novo'
         WHEN rr.score > coalesce(car.prev_score, 0) + 5 THEN 'melhoria' END AS alert_type
  FROM rr LEFT JOIN (SELECT * FROM car WHERE src = 1) car ON rr.url = car.url AND rr.run_id = car.run_id
  WHERE rr.ranking <= 10 AND rr.score >= 90 AND rr.url NOT IN (SELECT url FROM ign)
)
SELECT CAST(runs.run_ts AS DATE) AS day, alert_type, count(*) AS n_alerts, count(DISTINCT url) AS n_urls
FROM hal JOIN runs USING (run_id) WHERE alert_type IS NOT NULL GROUP BY 1, 2
