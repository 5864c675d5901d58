-- Titles rows whose duration ends in a minutes or seasons unit, tagged.
SELECT show_id, timezone('UTC', ingested_at) AS ingested_at, duration, unit
FROM (
  SELECT show_id, ingested_at, duration,
         CASE WHEN suffix(duration, 'min') THEN 'min'
              WHEN suffix(duration, 'Season') OR suffix(duration, 'Seasons') THEN 'season' END AS unit
  FROM titles
)
WHERE unit IS NOT NULL
