WITH g AS (
  SELECT area_code, CAST(sum(suspects) AS BIGINT) AS suspects, CAST(sum(cases) AS BIGINT) AS cases,
    CAST(sum(treated) AS BIGINT) AS treated, CAST(sum(cured) AS BIGINT) AS cured
  FROM fact_cases WHERE suspects > 0 AND year = 2019 GROUP BY area_code HAVING sum(suspects) >= 50
)
SELECT g.area_code, d.area_name, g.suspects, g.cases, g.treated, g.cured,
  CAST(((2000 * (cases) + (suspects)) // (2 * (suspects))) / 10.0 AS DECIMAL(9, 1)) AS detection_rate,
  CAST(CASE WHEN cases > 0 THEN ((2000 * (treated) + (cases)) // (2 * (cases))) / 10.0 END AS DECIMAL(9, 1)) AS treatment_rate,
  CAST(CASE WHEN treated > 0 THEN ((2000 * (cured) + (treated)) // (2 * (treated))) / 10.0 END AS DECIMAL(9, 1)) AS success_rate,
  CASE WHEN 100 * cases >= 70 * suspects AND 100 * treated >= 90 * cases AND treated > 0
            AND 100 * cured >= 85 * treated THEN 'Optimal'
       WHEN 100 * cases < 50 * suspects OR 100 * treated < 70 * cases THEN 'Critical'
       ELSE 'Moderate' END AS status
FROM g JOIN dim_area d ON d.area_code = g.area_code
ORDER BY detection_rate DESC, g.area_code
