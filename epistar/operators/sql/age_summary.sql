SELECT age_group, year, CAST(cases AS BIGINT) AS cases,
  CAST(((20000 * (cases) + (tot)) // (2 * (tot))) / 100.0 AS DECIMAL(9, 2)) AS case_share
FROM (SELECT age_group, year, sum(cases) AS cases, sum(sum(cases)) OVER (PARTITION BY year) AS tot
      FROM fact_cases WHERE cases > 0 GROUP BY age_group, year)
