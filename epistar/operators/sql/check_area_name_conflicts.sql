WITH r AS (
  SELECT area_code, area_name FROM tb_cases
  UNION ALL SELECT area_code, area_name FROM tb_treated
  UNION ALL SELECT area_code, area_name FROM tb_cured
  UNION ALL SELECT area_code, area_name FROM tb_succeeded
  UNION ALL SELECT area_code, area_name FROM tb_suspects
  UNION ALL SELECT area_code, area_name FROM tb_deaths
  UNION ALL SELECT area_code, area_name FROM tb_children
  UNION ALL SELECT area_code, area_name FROM tb_case_totals
  UNION ALL SELECT area_code, area_name FROM disease_cases
),
g AS (
  SELECT area_code, count(DISTINCT area_name) AS name_count,
    list_sort(list(DISTINCT area_name)) AS names, count(*) AS rows
  FROM r WHERE area_code IS NOT NULL AND area_name IS NOT NULL
  GROUP BY area_code HAVING count(DISTINCT area_name) >= 2
)
SELECT g.area_code, g.name_count, g.names, d.area_name AS chosen_name, g.rows
FROM g LEFT JOIN dim_area d ON d.area_code = g.area_code
