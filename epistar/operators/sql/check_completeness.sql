SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_cases' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE cases IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_cases
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_treated' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE treated IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_treated
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_cured' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE cured IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_cured
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_succeeded' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE succeeded IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_succeeded
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_suspects' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE suspects IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_suspects
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_deaths' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE deaths IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_deaths
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_children' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE children IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_children
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'tb_case_totals' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE cases IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM tb_case_totals
UNION ALL
SELECT 'Raw Tables Completeness Check' AS check_type, 'disease_cases' AS table_name, count(*) AS total_records,
  count(*) FILTER (WHERE cases IS NULL) AS null_cases, count(*) FILTER (WHERE area_code IS NULL) AS null_regions
FROM disease_cases
