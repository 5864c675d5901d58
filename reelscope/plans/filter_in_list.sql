-- Titles rows whose type is exactly 'Movie' or 'TV Show'.
SELECT show_id, timezone('UTC', ingested_at) AS ingested_at, type FROM titles WHERE type IN ('Movie', 'TV Show')
