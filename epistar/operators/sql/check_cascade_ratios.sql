SELECT area_code, year, cases, treated, cured, succeeded,
  CASE WHEN treated > cases THEN 'treated > cases' WHEN cured > treated THEN 'cured > treated'
       ELSE 'succeeded > treated' END AS issue
FROM (SELECT area_code, year, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(treated) AS BIGINT) AS treated,
        CAST(sum(cured) AS BIGINT) AS cured, CAST(sum(succeeded) AS BIGINT) AS succeeded
      FROM fact_adult GROUP BY area_code, year)
WHERE treated > cases OR cured > treated OR succeeded > treated
