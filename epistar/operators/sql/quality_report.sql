-- One line per data-quality check: its number of findings and whether it passed.
SELECT "check", findings, findings = 0 AS passed FROM (
SELECT 'check_completeness' AS "check", CAST((SELECT CAST(coalesce(sum(null_cases + null_regions), 0) AS BIGINT) FROM (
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
)) AS BIGINT) AS findings
UNION ALL
SELECT 'check_consistency' AS "check", CAST((SELECT count(*) FROM (
SELECT 'Data Consistency Check' AS check_type, area_name, total_cases, total_recovered,
  total_deceased, total_outcomes,
  CASE WHEN total_outcomes > total_cases THEN 'INCONSISTENT: Outcomes > Cases'
       ELSE 'WARNING: No outcomes recorded' END AS validation_result
FROM (
  SELECT a.area_name, CAST(sum(f.cases) AS BIGINT) AS total_cases,
    CAST(sum(f.cured) AS BIGINT) AS total_recovered, CAST(sum(f.deaths) AS BIGINT) AS total_deceased,
    CAST(sum(f.cured) + sum(f.deaths) AS BIGINT) AS total_outcomes
  FROM fact_cases f JOIN dim_area a ON a.area_code = f.area_code
  GROUP BY a.area_name
)
WHERE total_outcomes > total_cases OR (total_cases > 0 AND total_outcomes = 0)
)) AS BIGINT) AS findings
UNION ALL
SELECT 'check_outliers' AS "check", CAST((SELECT count(*) FROM (
WITH m AS (SELECT * FROM area_summary WHERE year = 2019),
s AS (SELECT quantile_cont(cases, 0.25) AS q1, quantile_cont(cases, 0.75) AS q3, avg(cases) AS mean, stddev_samp(cases) AS sd,
             sum(cases) AS tot, count(*) AS n FROM m),
j AS (
  SELECT m.*, CAST((2 * tot + n) // (2 * n) AS BIGINT) AS avg_cases,
    CAST(round(sd) AS BIGINT) AS stddev_cases,
    CASE WHEN cases > q3 + 1.5 * (q3 - q1) THEN 'HIGH OUTLIER (IQR Method)'
         WHEN cases < q1 - 1.5 * (q3 - q1) THEN 'LOW OUTLIER (IQR Method)'
         WHEN cases > mean + 2 * sd THEN 'HIGH OUTLIER (2-Sigma Method)'
         WHEN cases < mean - 2 * sd THEN 'LOW OUTLIER (2-Sigma Method)' END AS outlier_status
  FROM m, s
)
SELECT 'Outlier Detection' AS check_type, area_code, area_name, cases, avg_cases, stddev_cases,
  outlier_status FROM j WHERE outlier_status IS NOT NULL
)) AS BIGINT) AS findings
UNION ALL
SELECT 'check_dimension_key' AS "check", CAST((SELECT max(CASE WHEN integrity_status = 'UNIQUE CONSTRAINT OK' THEN 0 ELSE 1 END) FROM (
SELECT 'Dimension Integrity' AS check_type, 'dim_area' AS table_name,
  count(*) AS total_records, count(DISTINCT area_code) AS unique_regions,
  CASE WHEN count(*) = count(DISTINCT area_code) THEN 'UNIQUE CONSTRAINT OK'
       ELSE 'DUPLICATE REGIONS FOUND' END AS integrity_status
FROM dim_area
)) AS BIGINT) AS findings
UNION ALL
SELECT 'check_rate_bounds' AS "check", CAST((SELECT CAST(coalesce(sum(invalid_recovery_rate + invalid_mortality_rate + negative_recovery_rate + negative_mortality_rate), 0) AS BIGINT) FROM (
SELECT 'Business Rule Validation' AS check_type, count(*) AS total_regions,
  count(*) FILTER (WHERE cure_rate > 100) AS invalid_recovery_rate,
  count(*) FILTER (WHERE death_rate > 100) AS invalid_mortality_rate,
  count(*) FILTER (WHERE cure_rate < 0) AS negative_recovery_rate,
  count(*) FILTER (WHERE death_rate < 0) AS negative_mortality_rate
FROM area_summary
)) AS BIGINT) AS findings
UNION ALL
SELECT 'check_layer_counts' AS "check", CAST((SELECT max(CASE WHEN pipeline_status = 'DATA LOSS DETECTED' THEN 1 ELSE 0 END) FROM (
SELECT 'ETL Pipeline Validation' AS check_type, 'Record Count Comparison' AS validation_aspect,
  r AS raw_regions, s AS staging_regions, a AS analytics_regions,
  CASE WHEN r = s THEN 'PIPELINE CONSISTENT' ELSE 'DATA LOSS DETECTED' END AS pipeline_status
FROM (SELECT (SELECT count(DISTINCT area_code) FROM tb_cases) AS r,
             (SELECT count(*) FROM dim_area) AS s,
             (SELECT count(DISTINCT area_code) FROM area_summary) AS a)
)) AS BIGINT) AS findings
UNION ALL
SELECT 'constraint_violations' AS "check", CAST((SELECT CAST(coalesce(sum(violations), 0) AS BIGINT) FROM (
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
)) AS BIGINT) AS findings
)
