WITH stored AS (
  SELECT row_number() OVER (ORDER BY area_code) AS area_id, province_code, province_name, area_code, area_name
  FROM (SELECT * FROM tb_cases WHERE area_code IS NOT NULL AND area_name IS NOT NULL AND year <= 2021
        QUALIFY row_number() OVER (PARTITION BY area_code
          ORDER BY area_name, province_code NULLS LAST, province_name NULLS LAST) = 1)
),
fresh AS (
  SELECT (SELECT coalesce(max(area_id), 0) FROM stored) + row_number() OVER (ORDER BY area_code) AS area_id,
    province_code, province_name, area_code, area_name
  FROM dim_area WHERE area_code NOT IN (SELECT area_code FROM stored)
)
SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true AS is_new FROM fresh
