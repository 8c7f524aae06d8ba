SELECT 'Business Rule Validation' AS check_type, count(*) AS total_regions,
  count(*) FILTER (WHERE cure_rate > 100) AS invalid_recovery_rate,
  count(*) FILTER (WHERE death_rate > 100) AS invalid_mortality_rate,
  count(*) FILTER (WHERE cure_rate < 0) AS negative_recovery_rate,
  count(*) FILTER (WHERE death_rate < 0) AS negative_mortality_rate
FROM area_summary
