WITH c AS (
  SELECT area_code, year, cases AS total FROM tb_case_totals
  WHERE area_code IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY id DESC) = 1
),
k AS (SELECT * FROM c WHERE total IS NOT NULL)
SELECT k.area_code, k.year, k.total, p.total AS prev_total,
  CAST(CASE WHEN p.total <> 0 THEN sign(k.total - p.total) * sign(p.total)
       * ((20000 * abs(k.total - p.total) + abs(p.total)) // (2 * abs(p.total))) / 100.0 END
       AS DECIMAL(9, 2)) AS growth
FROM k LEFT JOIN k AS p ON p.area_code = k.area_code AND p.year = k.year - 1
