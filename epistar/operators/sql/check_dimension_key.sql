SELECT 'Dimension Integrity' AS check_type, 'dim_area' AS table_name,
  count(*) AS total_records, count(DISTINCT area_code) AS unique_regions,
  CASE WHEN count(*) = count(DISTINCT area_code) THEN 'UNIQUE CONSTRAINT OK'
       ELSE 'DUPLICATE REGIONS FOUND' END AS integrity_status
FROM dim_area
