WITH m AS (SELECT * FROM area_summary WHERE year = 2019),
s AS (SELECT quantile_cont(cases, 0.25) AS q1, quantile_cont(cases, 0.75) AS q3, avg(cases) AS mean, stddev_samp(cases) AS sd,
             sum(cases) AS tot, count(*) AS n FROM m),
j AS (
  SELECT m.*, CAST((2 * tot + n) // (2 * n) AS BIGINT) AS avg_cases,
    CAST(round(sd) AS BIGINT) AS stddev_cases,
    CASE WHEN cases > q3 + 1.5 * (q3 - q1) THEN 'HIGH OUTLIER (IQR Method)'
         WHEN cases < q1 - 1.5 * (q3 - q1) THEN 'LOW OUTLIER (IQR Method)'
         WHEN cases > mean + 2 * sd THEN 'HIGH OUTLIER (2-Sigma Method)'
         WHEN cases < mean - 2 * sd THEN 'LOW OUTLIER (2-Sigma Method)' END AS outlier_status
  FROM m, s
)
SELECT 'Outlier Detection' AS check_type, area_code, area_name, cases, avg_cases, stddev_cases,
  outlier_status FROM j WHERE outlier_status IS NOT NULL
