SELECT s.area_code, s.area_name, s.year, s.cases, p.cases AS prev_cases,
  CAST(sign((s.cases - p.cases)) * ((20000 * abs((s.cases - p.cases)) + (p.cases)) // (2 * (p.cases))) / 100.0 AS DECIMAL(9, 2)) AS growth,
  s.rank_by_cases, p.rank_by_cases AS prev_rank, CAST(p.rank_by_cases - s.rank_by_cases AS INTEGER) AS rank_change
FROM area_summary s JOIN area_summary p ON p.area_code = s.area_code AND p.year = s.year - 1
