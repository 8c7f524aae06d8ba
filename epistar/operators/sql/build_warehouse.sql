SELECT 'dim_area' AS table_name, (SELECT count(*) FROM dim_area) AS rows
UNION ALL SELECT 'dim_period', (SELECT count(*) FROM dim_period)
UNION ALL SELECT 'dim_demographic', (SELECT count(*) FROM dim_demographic)
UNION ALL SELECT 'fact_cases', (SELECT count(*) FROM fact_cases)
UNION ALL SELECT 'area_summary', (SELECT count(*) FROM area_summary)
UNION ALL SELECT 'sex_summary', (SELECT count(*) FROM sex_summary)
UNION ALL SELECT 'kpi_dashboard', 4
UNION ALL SELECT 'high_burden_areas', (SELECT count(*) FROM area_summary WHERE year = 2019 AND cases > 3000)
UNION ALL SELECT 'age_summary', (SELECT count(*) FROM (SELECT DISTINCT age_group, year FROM fact_cases WHERE cases > 0))
UNION ALL SELECT 'quality_report', 7
