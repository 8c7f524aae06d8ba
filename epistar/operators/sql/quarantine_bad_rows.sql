WITH d AS (SELECT DISTINCT id, area_code, year, sex, cases FROM tb_cases),
l AS (SELECT area_code, year, sex, max(id) AS latest FROM d GROUP BY area_code, year, sex),
r AS (
  SELECT d.*, CASE WHEN d.area_code IS NULL THEN 'null_area'
    WHEN d.year IS NULL THEN 'null_year'
    WHEN d.year NOT BETWEEN 2010 AND 2025 THEN 'year_out_of_range'
    WHEN d.sex IS NULL OR d.sex NOT IN ('LAKI-LAKI', 'PEREMPUAN') THEN 'bad_sex'
    WHEN d.cases IS NULL THEN 'null_count'
    WHEN d.cases <= 0 THEN 'non_positive'
    WHEN d.id < l.latest THEN 'superseded' END AS reason
  FROM d LEFT JOIN l ON l.area_code = d.area_code AND l.year = d.year AND l.sex = d.sex
)
SELECT * FROM r WHERE reason IS NOT NULL
