WITH c AS (
  SELECT area_code, year, upper(trim(disease)) AS disease, cases FROM disease_cases
  WHERE area_code IS NOT NULL AND year IS NOT NULL AND disease IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area_code, year, upper(trim(disease)) ORDER BY id DESC) = 1
),
g AS (
  SELECT year, disease, count(*) AS areas, sum(cases) AS cases FROM c WHERE cases > 0
  GROUP BY year, disease
)
SELECT year, disease, areas, CAST(cases AS BIGINT) AS cases,
  CAST(((20000 * cases + sum(cases) OVER (PARTITION BY year))
        // (2 * sum(cases) OVER (PARTITION BY year))) / 100.0 AS DECIMAL(9, 2)) AS case_share
FROM g
