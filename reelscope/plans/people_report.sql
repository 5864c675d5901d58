-- Figures of everyone in the directors and credits of the clean catalog.
WITH clean AS (
{{clean_catalog}}
),
directed AS (SELECT show_id, release_year, unnest(directors) AS name FROM clean),
acted AS (SELECT show_id, release_year, unnest(credits) AS name FROM clean),
figures AS (
  SELECT name, count(DISTINCT show_id) AS titles, count(*) FILTER (WHERE directs) AS directed,
         count(*) FILTER (WHERE NOT directs) AS acted, min(release_year) AS first_year, max(release_year) AS last_year
  FROM (SELECT *, true AS directs FROM directed UNION ALL SELECT *, false FROM acted)
  GROUP BY name
),
partners AS (
  SELECT d.name, a.name AS partner, count(*) AS partner_titles
  FROM directed d JOIN acted a ON a.show_id = d.show_id AND a.name <> d.name
  GROUP BY d.name, a.name
  QUALIFY row_number() OVER (PARTITION BY d.name ORDER BY count(*) DESC, a.name) = 1
)
SELECT f.*, p.partner, p.partner_titles FROM figures f LEFT JOIN partners p ON p.name = f.name
