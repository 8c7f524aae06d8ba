WITH s AS (
  SELECT area_code, year, CAST(sum(cases) AS BIGINT) AS by_sex_cases FROM clean_cases
  WHERE sex IN ('LAKI-LAKI', 'PEREMPUAN') AND cases IS NOT NULL AND area_code IS NOT NULL
    AND year BETWEEN 2019 AND 2024
  GROUP BY area_code, year
),
t AS (
  SELECT area_code, year, cases AS total_cases FROM tb_case_totals
  WHERE area_code IS NOT NULL AND year BETWEEN 2019 AND 2024
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY id DESC) = 1
)
SELECT coalesce(s.area_code, t.area_code) AS area_code, coalesce(s.year, t.year) AS year,
  s.by_sex_cases, t.total_cases, t.total_cases - s.by_sex_cases AS difference
FROM s FULL OUTER JOIN t ON s.area_code = t.area_code AND s.year = t.year
WHERE (s.by_sex_cases IS NOT NULL OR t.total_cases IS NOT NULL)
  AND s.by_sex_cases IS DISTINCT FROM t.total_cases
