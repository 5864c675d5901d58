-- Country, director and type counts of each valid report as pie series:
-- position in stored order, label, value and share of the series' sum.
WITH valid AS (
  SELECT doc_id, object_name, published_at, body
  FROM report_documents
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
docs AS (
  SELECT doc_id, object_name, published_at,
         CASE WHEN json_keys(body) = ['data'] AND json_type(body, '$.data') = 'OBJECT'
              THEN json_extract(body, '$.data') ELSE CAST(body AS JSON) END AS doc
  FROM valid
),
scan AS (
  SELECT doc_id, object_name, published_at,
    CASE WHEN json_type(doc, '$.top_countries') = 'OBJECT'
              AND (SELECT coalesce(bool_and(je.type IN ('UBIGINT', 'BIGINT') AND TRY_CAST(je.atom AS BIGINT) IS NOT NULL), true)
                   FROM json_each(doc, '$.top_countries') je)
         THEN (SELECT map_from_entries(coalesce(list(struct_pack(key := k, value := v) ORDER BY first_id), []))
               FROM (SELECT je.key AS k, min(je.id) AS first_id, arg_max(TRY_CAST(je.atom AS BIGINT), je.id) AS v
                     FROM json_each(doc, '$.top_countries') je WHERE je.key IS NOT NULL GROUP BY je.key)) END AS top_countries,
    CASE WHEN json_type(doc, '$.top_directors') = 'OBJECT'
              AND (SELECT coalesce(bool_and(je.type IN ('UBIGINT', 'BIGINT') AND TRY_CAST(je.atom AS BIGINT) IS NOT NULL), true)
                   FROM json_each(doc, '$.top_directors') je)
         THEN (SELECT map_from_entries(coalesce(list(struct_pack(key := k, value := v) ORDER BY first_id), []))
               FROM (SELECT je.key AS k, min(je.id) AS first_id, arg_max(TRY_CAST(je.atom AS BIGINT), je.id) AS v
                     FROM json_each(doc, '$.top_directors') je WHERE je.key IS NOT NULL GROUP BY je.key)) END AS top_directors,
    CASE WHEN json_type(doc, '$.day_with_more_additions') = 'VARCHAR'
         THEN json_extract_string(doc, '$.day_with_more_additions') END AS day_with_more_additions,
    CASE WHEN json_type(doc, '$.total_types') = 'OBJECT'
              AND (SELECT coalesce(bool_and(je.type IN ('UBIGINT', 'BIGINT') AND TRY_CAST(je.atom AS BIGINT) IS NOT NULL), true)
                   FROM json_each(doc, '$.total_types') je)
         THEN (SELECT map_from_entries(coalesce(list(struct_pack(key := k, value := v) ORDER BY first_id), []))
               FROM (SELECT je.key AS k, min(je.id) AS first_id, arg_max(TRY_CAST(je.atom AS BIGINT), je.id) AS v
                     FROM json_each(doc, '$.total_types') je WHERE je.key IS NOT NULL GROUP BY je.key)) END AS total_types,
    CASE WHEN json_type(doc, '$.releases') = 'OBJECT'
              AND (SELECT coalesce(bool_and(je.type IN ('UBIGINT', 'BIGINT') AND TRY_CAST(je.atom AS BIGINT) IS NOT NULL), true)
                   FROM json_each(doc, '$.releases') je)
         THEN (SELECT map_from_entries(coalesce(list(struct_pack(key := k, value := v) ORDER BY first_id), []))
               FROM (SELECT je.key AS k, min(je.id) AS first_id, arg_max(TRY_CAST(je.atom AS BIGINT), je.id) AS v
                     FROM json_each(doc, '$.releases') je WHERE je.key IS NOT NULL GROUP BY je.key)) END AS releases,
    CASE WHEN json_type(doc, '$.means') = 'OBJECT' THEN struct_pack(
      duration := CASE WHEN json_type(doc, '$.means.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       THEN CAST(json_extract(doc, '$.means.duration') AS DOUBLE) END,
      seasons := CASE WHEN json_type(doc, '$.means.seasons') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                      THEN CAST(json_extract(doc, '$.means.seasons') AS DOUBLE) END) END AS means,
    CASE WHEN json_type(doc, '$.total') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(doc, '$.total') AS BIGINT) END AS total
  FROM docs
),
pies AS (
  SELECT doc_id, 'countries' AS series, top_countries AS m FROM scan
  UNION ALL SELECT doc_id, 'directors', top_directors FROM scan
  UNION ALL SELECT doc_id, 'types', total_types FROM scan
),
entries AS (
  SELECT doc_id, series, list_sum(map_values(m)) AS series_total,
         unnest(map_entries(m)) AS e, unnest(generate_series(1, len(map_entries(m)))) AS position
  FROM pies
  WHERE m IS NOT NULL AND cardinality(m) > 0
)
SELECT doc_id, series, CAST(position AS INTEGER) AS position, e.key AS label, e.value AS value,
       CASE WHEN series_total = 0 THEN NULL ELSE CAST(e.value AS DOUBLE) / series_total END AS share
FROM entries
