WITH t AS (SELECT CAST(sum(cases) AS BIGINT) AS k1 FROM fact_cases),
y AS (SELECT CAST(sum(cure_rate * 100) AS BIGINT) AS c, CAST(sum(death_rate * 100) AS BIGINT) AS d,
             count(*) AS n, count(*) FILTER (WHERE cases > 3000) AS h
      FROM area_summary WHERE year = 2019),
k AS (
  SELECT 1 AS kpi_id, 'Total Kasus TB Provinsi' AS metric, CAST(k1 AS DECIMAL(15, 2)) AS value,
         CAST(0 AS DECIMAL(15, 2)) AS target, 'ACTUAL' AS status FROM t
  UNION ALL
  SELECT 2, 'Rata-rata Tingkat Kesembuhan',
         CAST(CASE WHEN n > 0 THEN ((2 * c + n) // (2 * n)) / 100.0 END AS DECIMAL(15, 2)),
         CAST(85 AS DECIMAL(15, 2)), 'MONITORING' FROM y
  UNION ALL
  SELECT 3, 'Rata-rata Tingkat Kematian',
         CAST(CASE WHEN n > 0 THEN ((2 * d + n) // (2 * n)) / 100.0 END AS DECIMAL(15, 2)),
         CAST(5 AS DECIMAL(15, 2)), 'MONITORING' FROM y
  UNION ALL
  SELECT 4, 'Jumlah Kabupaten High Burden', CAST(h AS DECIMAL(15, 2)),
         CAST(10 AS DECIMAL(15, 2)), 'ALERT' FROM y
)
SELECT CAST(kpi_id AS INTEGER) AS kpi_id, metric, value, target,
  CAST(CASE WHEN target > 0 THEN
         CASE WHEN kpi_id = 2 THEN sign(CAST(value * 100 AS BIGINT)) * ((20000 * abs(CAST(value * 100 AS BIGINT)) + (CAST(target * 100 AS BIGINT))) // (2 * (CAST(target * 100 AS BIGINT)))) / 100.0
              WHEN kpi_id = 3 THEN sign((CAST(target * 100 AS BIGINT) - CAST(value * 100 AS BIGINT))) * ((20000 * abs((CAST(target * 100 AS BIGINT) - CAST(value * 100 AS BIGINT))) + (CAST(target * 100 AS BIGINT))) // (2 * (CAST(target * 100 AS BIGINT)))) / 100.0
              ELSE 100 END
       ELSE 0 END AS DECIMAL(9, 2)) AS achievement,
  '2019' AS period, status FROM k
