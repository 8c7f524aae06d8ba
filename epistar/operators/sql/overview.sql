WITH pa AS (
  SELECT province_code, year, area_code, sum(cases) AS cases, sum(cured) AS cured, sum(deaths) AS deaths
  FROM fact_cases GROUP BY province_code, year, area_code
)
SELECT province_code, year, count(*) AS areas, CAST(sum(cases) AS BIGINT) AS cases,
  CAST(sum(cured) AS BIGINT) AS cured, CAST(sum(deaths) AS BIGINT) AS deaths,
  CAST(CASE WHEN sum(cases) > 0 THEN ((20000 * (sum(cured)) + (sum(cases))) // (2 * (sum(cases)))) / 100.0 END AS DECIMAL(9, 2)) AS cure_rate,
  CAST(CASE WHEN sum(cases) > 0 THEN ((20000 * (sum(deaths)) + (sum(cases))) // (2 * (sum(cases)))) / 100.0 END AS DECIMAL(9, 2)) AS death_rate,
  first(area_code ORDER BY cases DESC, area_code) AS top_area_code,
  CAST(max(cases) AS BIGINT) AS top_area_cases
FROM pa GROUP BY province_code, year
