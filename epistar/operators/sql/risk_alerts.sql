WITH w AS (SELECT year, max(death_rate) AS md, min(cure_rate) AS mc FROM area_summary GROUP BY year)
SELECT s.area_code, s.area_name, s.year, s.cure_rate, s.death_rate,
  CASE WHEN s.death_rate > 5 AND s.cure_rate < 50 THEN 'danger'
       WHEN s.death_rate > 5 THEN 'high_mortality' ELSE 'low_recovery' END AS alert,
  s.death_rate = w.md AS worst_mortality, s.cure_rate = w.mc AS worst_recovery
FROM area_summary s JOIN w ON w.year = s.year
WHERE s.death_rate > 5 OR s.cure_rate < 50
