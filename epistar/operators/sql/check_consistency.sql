SELECT 'Data Consistency Check' AS check_type, area_name, total_cases, total_recovered,
  total_deceased, total_outcomes,
  CASE WHEN total_outcomes > total_cases THEN 'INCONSISTENT: Outcomes > Cases'
       ELSE 'WARNING: No outcomes recorded' END AS validation_result
FROM (
  SELECT a.area_name, CAST(sum(f.cases) AS BIGINT) AS total_cases,
    CAST(sum(f.cured) AS BIGINT) AS total_recovered, CAST(sum(f.deaths) AS BIGINT) AS total_deceased,
    CAST(sum(f.cured) + sum(f.deaths) AS BIGINT) AS total_outcomes
  FROM fact_cases f JOIN dim_area a ON a.area_code = f.area_code
  GROUP BY a.area_name
)
WHERE total_outcomes > total_cases OR (total_cases > 0 AND total_outcomes = 0)
