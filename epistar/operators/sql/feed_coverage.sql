WITH b AS (SELECT DISTINCT area_code, year FROM tb_cases WHERE area_code IS NOT NULL AND year IS NOT NULL),
c AS (
SELECT 'tb_treated' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tb_treated x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
UNION ALL
SELECT 'tb_cured' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tb_cured x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
UNION ALL
SELECT 'tb_succeeded' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tb_succeeded x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
UNION ALL
SELECT 'tb_suspects' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tb_suspects x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
UNION ALL
SELECT 'tb_deaths' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tb_deaths x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
UNION ALL
SELECT 'tb_children' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tb_children x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
UNION ALL
SELECT 'tb_case_totals' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tb_case_totals x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
UNION ALL
SELECT 'disease_cases' AS feed, b.year, count(*) AS area_years,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM disease_cases x WHERE x.area_code = b.area_code AND x.year = b.year)) AS covered
FROM b GROUP BY b.year
)
SELECT feed, year, area_years, covered,
  CAST(((20000 * covered + area_years) // (2 * area_years)) / 100.0 AS DECIMAL(9, 2)) AS coverage
FROM c
