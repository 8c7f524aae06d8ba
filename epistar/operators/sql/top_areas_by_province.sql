SELECT province_code, year, CAST(position AS INTEGER) AS position, area_code, area_name,
  cases, cure_rate
FROM (
  SELECT d.province_code, s.*, row_number() OVER (
    PARTITION BY d.province_code, s.year ORDER BY s.cases DESC, s.area_code) AS position
  FROM area_summary s JOIN dim_area d ON d.area_code = s.area_code
)
WHERE position <= 10
