WITH m AS (
  SELECT s.area_code, s.area_name, CAST(t.mth AS INTEGER) AS month,
    CAST(round_even(CAST(s.cases AS DOUBLE) / 12.0 * (1 + 0.1 * sin((t.mth) * pi() / 6)), 0) AS BIGINT) AS cases
  FROM area_summary s, range(1, 13) AS t(mth) WHERE s.year = 2019 AND s.cases > 1000
),
w AS (
  SELECT *, lag(cases) OVER (PARTITION BY area_code ORDER BY month) AS previous,
    sum(cases) OVER (PARTITION BY area_code ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    count(*) OVER (PARTITION BY area_code ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS k3
  FROM m
)
SELECT area_code, area_name, month, cases, previous,
  CAST(((20 * s3 + k3) // (2 * k3)) / 10.0 AS DECIMAL(20, 1)) AS moving_avg_3,
  CAST(CASE WHEN previous > 0 THEN sign((cases - previous)) * ((2000 * abs((cases - previous)) + (previous)) // (2 * (previous))) / 10.0 ELSE 0 END AS DECIMAL(20, 1)) AS growth
FROM w WHERE month >= 3
