SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'tb_cases' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_cases) - (SELECT count(DISTINCT id) FROM tb_cases) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_cases) WHERE area_code IS NULL OR year IS NULL OR sex IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year, sex)) FROM (SELECT DISTINCT * FROM tb_cases) WHERE NOT (area_code IS NULL OR year IS NULL OR sex IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_cases) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_cases)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'tb_treated' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_treated) - (SELECT count(DISTINCT id) FROM tb_treated) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_treated) WHERE area_code IS NULL OR year IS NULL OR sex IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year, sex)) FROM (SELECT DISTINCT * FROM tb_treated) WHERE NOT (area_code IS NULL OR year IS NULL OR sex IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_treated) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_treated)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'tb_cured' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_cured) - (SELECT count(DISTINCT id) FROM tb_cured) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_cured) WHERE area_code IS NULL OR year IS NULL OR sex IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year, sex)) FROM (SELECT DISTINCT * FROM tb_cured) WHERE NOT (area_code IS NULL OR year IS NULL OR sex IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_cured) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_cured)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'tb_succeeded' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_succeeded) - (SELECT count(DISTINCT id) FROM tb_succeeded) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_succeeded) WHERE area_code IS NULL OR year IS NULL OR sex IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year, sex)) FROM (SELECT DISTINCT * FROM tb_succeeded) WHERE NOT (area_code IS NULL OR year IS NULL OR sex IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_succeeded) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_succeeded)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'tb_suspects' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_suspects) - (SELECT count(DISTINCT id) FROM tb_suspects) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_suspects) WHERE area_code IS NULL OR year IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year)) FROM (SELECT DISTINCT * FROM tb_suspects) WHERE NOT (area_code IS NULL OR year IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_suspects) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_suspects)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'tb_deaths' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_deaths) - (SELECT count(DISTINCT id) FROM tb_deaths) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_deaths) WHERE area_code IS NULL OR year IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year)) FROM (SELECT DISTINCT * FROM tb_deaths) WHERE NOT (area_code IS NULL OR year IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_deaths) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_deaths)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'tb_children' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_children) - (SELECT count(DISTINCT id) FROM tb_children) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_children) WHERE area_code IS NULL OR year IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year)) FROM (SELECT DISTINCT * FROM tb_children) WHERE NOT (area_code IS NULL OR year IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_children) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_children)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'tb_case_totals' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM tb_case_totals) - (SELECT count(DISTINCT id) FROM tb_case_totals) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_case_totals) WHERE area_code IS NULL OR year IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year)) FROM (SELECT DISTINCT * FROM tb_case_totals) WHERE NOT (area_code IS NULL OR year IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_case_totals) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_case_totals)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
UNION ALL
SELECT 'disease_cases' AS table_name, rule, violations FROM (
  SELECT
    (SELECT count(*) FROM disease_cases) - (SELECT count(DISTINCT id) FROM disease_cases) AS repeated_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM disease_cases) WHERE area_code IS NULL OR year IS NULL OR disease IS NULL) AS null_key,
    (SELECT count(*) - count(DISTINCT (area_code, year, disease)) FROM (SELECT DISTINCT * FROM disease_cases) WHERE NOT (area_code IS NULL OR year IS NULL OR disease IS NULL)) AS repeated_key,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM disease_cases) WHERE area_code IS NOT NULL
       AND area_code NOT IN (SELECT area_code FROM dim_area)) AS orphan_area,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM disease_cases)
       WHERE length(province_code) > 10 OR length(area_code) > 10) AS code_too_long
) UNPIVOT (violations FOR rule IN (repeated_id, null_key, repeated_key, orphan_area, code_too_long))
)
