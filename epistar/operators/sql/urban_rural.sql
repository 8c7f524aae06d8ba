WITH g AS (
  SELECT year,
    CASE WHEN starts_with(area_name, 'KOTA ') THEN 'city'
         WHEN starts_with(area_name, 'KABUPATEN ') THEN 'regency' ELSE 'other' END AS area_type,
    count(*) AS areas, sum(cases) AS cases
  FROM area_summary GROUP BY ALL
)
SELECT year, area_type, areas, CAST(cases AS BIGINT) AS cases,
  CAST(((20000 * (cases) + (sum(cases) OVER (PARTITION BY year))) // (2 * (sum(cases) OVER (PARTITION BY year)))) / 100.0 AS DECIMAL(9, 2)) AS case_share,
  CAST(((200 * cases + areas) // (2 * areas)) / 100.0 AS DECIMAL(20, 2)) AS cases_per_area
FROM g
