SELECT 'tb_cases' AS table_name, count(*) AS rows_written FROM tb_cases
UNION ALL
SELECT 'tb_treated' AS table_name, count(*) AS rows_written FROM tb_treated
UNION ALL
SELECT 'tb_cured' AS table_name, count(*) AS rows_written FROM tb_cured
UNION ALL
SELECT 'tb_succeeded' AS table_name, count(*) AS rows_written FROM tb_succeeded
UNION ALL
SELECT 'tb_suspects' AS table_name, count(*) AS rows_written FROM tb_suspects
UNION ALL
SELECT 'tb_deaths' AS table_name, count(*) AS rows_written FROM tb_deaths
UNION ALL
SELECT 'tb_children' AS table_name, count(*) AS rows_written FROM tb_children
UNION ALL
SELECT 'tb_case_totals' AS table_name, count(*) AS rows_written FROM tb_case_totals
UNION ALL
SELECT 'disease_cases' AS table_name, count(*) AS rows_written FROM disease_cases
