SELECT 'ETL Pipeline Validation' AS check_type, 'Record Count Comparison' AS validation_aspect,
  r AS raw_regions, s AS staging_regions, a AS analytics_regions,
  CASE WHEN r = s THEN 'PIPELINE CONSISTENT' ELSE 'DATA LOSS DETECTED' END AS pipeline_status
FROM (SELECT (SELECT count(DISTINCT area_code) FROM tb_cases) AS r,
             (SELECT count(*) FROM dim_area) AS s,
             (SELECT count(DISTINCT area_code) FROM area_summary) AS a)
