SELECT 'tb_cases' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_cases)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_cases)) AS rows_out
  FROM tb_cases
UNION ALL
SELECT 'tb_treated' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_treated)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_treated)) AS rows_out
  FROM tb_treated
UNION ALL
SELECT 'tb_cured' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_cured)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_cured)) AS rows_out
  FROM tb_cured
UNION ALL
SELECT 'tb_succeeded' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_succeeded)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year, sex FROM tb_succeeded)) AS rows_out
  FROM tb_succeeded
UNION ALL
SELECT 'tb_suspects' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_suspects)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_suspects)) AS rows_out
  FROM tb_suspects
UNION ALL
SELECT 'tb_deaths' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_deaths)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_deaths)) AS rows_out
  FROM tb_deaths
UNION ALL
SELECT 'tb_children' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_children)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_children)) AS rows_out
  FROM tb_children
UNION ALL
SELECT 'tb_case_totals' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_case_totals)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year FROM tb_case_totals)) AS rows_out
  FROM tb_case_totals
UNION ALL
SELECT 'disease_cases' AS feed, count(*) AS rows_in, count(*) - count(DISTINCT id) AS resent,
    count(DISTINCT id) - (SELECT count(*) FROM (SELECT DISTINCT area_code, year, disease FROM disease_cases)) AS superseded,
    (SELECT count(*) FROM (SELECT DISTINCT area_code, year, disease FROM disease_cases)) AS rows_out
  FROM disease_cases
