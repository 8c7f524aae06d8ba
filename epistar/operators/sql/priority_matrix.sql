WITH g AS (
  SELECT area_code, area_name, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(treated) AS BIGINT) AS treated,
    CAST(sum(succeeded) AS BIGINT) AS succeeded
  FROM fact_adult WHERE year = 2019 GROUP BY area_code, area_name
),
r AS (
  SELECT *, CAST(CASE WHEN treated > 0 THEN sign(succeeded) * ((20000 * abs(succeeded) + (treated)) // (2 * (treated))) / 100.0 END AS DECIMAL(9, 2)) AS success_rate,
    treated - succeeded AS adherence_gap FROM g
),
med AS (SELECT median(CAST(cases AS DOUBLE)) AS mc, median(CAST(success_rate AS DOUBLE)) AS ms FROM r)
SELECT area_code, area_name, cases, treated, succeeded, success_rate, adherence_gap,
  mc AS median_cases, ms AS median_success, coalesce(cases > mc, false) AS high_burden,
  coalesce(CAST(success_rate AS DOUBLE) > ms, false) AS high_success
FROM r, med
