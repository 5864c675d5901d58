-- The typed report of every month's end, over the versions that were valid then.
WITH history AS (
{{title_history}}
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', timezone('UTC', min(ingested_at))),
                                     date_trunc('month', timezone('UTC', max(ingested_at))), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM titles
),
valid AS (
  SELECT m.month, h.*
  FROM months m JOIN history h
    ON h.valid_from < m.month + INTERVAL 1 MONTH AND (h.valid_to IS NULL OR h.valid_to >= m.month + INTERVAL 1 MONTH)
),
dims AS (
  SELECT month, 'country' AS dimension, country AS key FROM valid WHERE country <> ''
  UNION ALL SELECT month, 'director', director FROM valid WHERE director <> ''
  UNION ALL SELECT month, 'release_year', release_year FROM valid WHERE release_year <> ''
  UNION ALL SELECT month, 'date_added', date_added FROM valid WHERE date_added <> ''
  UNION ALL SELECT month, 'type', type FROM valid WHERE type IN ('Movie', 'TV Show')
),
ranked AS (
  SELECT month, dimension, key, count(*) AS n,
         row_number() OVER (PARTITION BY month, dimension ORDER BY count(*) DESC, key) AS rank
  FROM dims GROUP BY month, dimension, key
),
tops AS (
  SELECT month,
    map_from_entries(coalesce(list(struct_pack(key := key, value := n)) FILTER (WHERE dimension = 'country' AND rank <= 5), [])) AS top_countries,
    map_from_entries(coalesce(list(struct_pack(key := key, value := n)) FILTER (WHERE dimension = 'director' AND rank <= 5), [])) AS top_directors,
    max(key) FILTER (WHERE dimension = 'date_added' AND rank = 1) AS day_with_more_additions,
    map_from_entries(coalesce(list(struct_pack(key := key, value := n)) FILTER (WHERE dimension = 'type'), [])) AS total_types,
    map_from_entries(coalesce(list(struct_pack(key := key, value := n)) FILTER (WHERE dimension = 'release_year' AND rank <= 50), [])) AS releases
  FROM ranked GROUP BY month
),
numbers AS (
  SELECT month, duration, CASE WHEN regexp_full_match(split_part(duration, ' ', 1), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(duration, '^[+-]?[0-9]+') AS INTEGER) END AS number
  FROM valid
),
measures AS (
  SELECT month, count(*) AS total,
         coalesce(avg(number) FILTER (WHERE suffix(duration, 'min')), 0.0) AS duration,
         coalesce(avg(number) FILTER (WHERE suffix(duration, 'Season') OR suffix(duration, 'Seasons')), 0.0) AS seasons
  FROM numbers GROUP BY month
)
SELECT t.month, t.top_countries, t.top_directors, t.day_with_more_additions, t.total_types, t.releases,
       struct_pack(duration := s.duration, seasons := s.seasons) AS means, s.total
FROM tops t JOIN measures s ON s.month = t.month
