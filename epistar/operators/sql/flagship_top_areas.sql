SELECT area_code, area_name, cases, cure_rate, rank_by_cases,
  CASE WHEN cure_rate >= 85 THEN 'Excellent' WHEN cure_rate >= 70 THEN 'Good'
       ELSE 'Needs Improvement' END AS performance
FROM area_summary WHERE year = 2019 AND cases > 500 AND cure_rate IS NOT NULL
ORDER BY cases DESC, area_code LIMIT 10
