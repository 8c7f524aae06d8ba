SELECT area_code, area_name, year,
  CAST(((20000 * (cases) + (100000)) // (2 * (100000))) / 100.0 AS DECIMAL(10, 2)) AS incidence, CAST(100000 AS BIGINT) AS population,
  CASE WHEN cases > 5000 THEN 'VERY HIGH' ELSE 'HIGH' END AS category,
  CAST(CASE WHEN cases > 5000 THEN 1 ELSE 2 END AS INTEGER) AS priority
FROM area_summary WHERE cases > 100 AND cases > 3000
