SELECT sex, CAST(((20 * cases + 1000) // 2000) / 10.0 AS DECIMAL(21, 1)) AS cases_thousands,
  case_share, CAST(((20000 * (cured) + (cases)) // (2 * (cases))) / 100.0 AS DECIMAL(9, 2)) AS recovery_rate,
  CASE WHEN 100 * cured >= 80 * cases THEN 'Target Met' ELSE 'Below Target' END AS status
FROM sex_summary WHERE year = 2019 AND cases > 0
ORDER BY cases DESC, sex
