SELECT area_code, year, treated, succeeded, treated - succeeded AS gap,
  CAST(sign((treated - succeeded)) * ((20000 * abs((treated - succeeded)) + (treated)) // (2 * (treated))) / 100.0 AS DECIMAL(9, 2)) AS gap_rate
FROM (SELECT area_code, year, CAST(sum(treated) AS BIGINT) AS treated, CAST(sum(succeeded) AS BIGINT) AS succeeded
      FROM fact_adult GROUP BY area_code, year)
WHERE treated > 0
