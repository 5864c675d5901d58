-- Titles rows that have a director.
SELECT show_id, timezone('UTC', ingested_at) AS ingested_at, director FROM titles WHERE director IS NOT NULL AND director <> ''
