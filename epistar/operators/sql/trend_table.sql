WITH a AS (
  SELECT s.area_code, s.year, s.cases, s.cured, p.cases AS pcases
  FROM area_summary s LEFT JOIN area_summary p ON p.area_code = s.area_code AND p.year = s.year - 1
),
m AS (SELECT a.*, CAST(t.mth AS INTEGER) AS month FROM a, range(1, 13) AS t(mth)),
v AS (
  SELECT year, month, area_code,
    CAST(round_even(CAST(cases AS DOUBLE) / 12.0 * (1 + 0.1 * sin((month) * pi() / 6)), 0) AS BIGINT) AS c,
    CAST(round_even(CAST(cured AS DOUBLE) / 12.0 * (1 + 0.1 * sin((month) * pi() / 6)), 0) AS BIGINT) AS r,
    CAST(CASE WHEN month >= 2 THEN round_even(CAST(cases AS DOUBLE) / 12.0 * (1 + 0.1 * sin((month - 1) * pi() / 6)), 0) ELSE round_even(CAST(pcases AS DOUBLE) / 12.0 * (1 + 0.1 * sin((12) * pi() / 6)), 0) END AS BIGINT) AS mb,
    CAST(round_even(CAST(pcases AS DOUBLE) / 12.0 * (1 + 0.1 * sin((month) * pi() / 6)), 0) AS BIGINT) AS yb
  FROM m
)
SELECT year, month, area_code, c AS cases, r AS cured,
  CAST(CASE WHEN mb <> 0 THEN sign((c - mb)) * ((20000 * abs((c - mb)) + (abs(mb))) // (2 * (abs(mb)))) / 100.0 * sign(mb) END AS DECIMAL(9, 2)) AS mom_growth,
  CAST(CASE WHEN yb <> 0 THEN sign((c - yb)) * ((20000 * abs((c - yb)) + (abs(yb))) // (2 * (abs(yb)))) / 100.0 * sign(yb) END AS DECIMAL(9, 2)) AS yoy_growth
FROM v
