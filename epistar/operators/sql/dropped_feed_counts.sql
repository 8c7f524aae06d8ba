SELECT feed, count(*) AS rows, count(*) FILTER (WHERE dropped) AS dropped_rows,
  CAST(coalesce(sum(v) FILTER (WHERE dropped), 0) AS BIGINT) AS dropped_total
FROM (
  SELECT 'tb_treated' AS feed, x.treated AS v,
    NOT EXISTS (SELECT 1 FROM fact_adult f WHERE f.area_code = x.area_code AND f.year = x.year AND f.sex = x.sex) AS dropped
  FROM clean_treated x WHERE x.treated > 0
  UNION ALL
  SELECT 'tb_cured' AS feed, x.cured AS v,
    NOT EXISTS (SELECT 1 FROM fact_adult f WHERE f.area_code = x.area_code AND f.year = x.year AND f.sex = x.sex) AS dropped
  FROM clean_cured x WHERE x.cured > 0
  UNION ALL
  SELECT 'tb_succeeded' AS feed, x.succeeded AS v,
    NOT EXISTS (SELECT 1 FROM fact_adult f WHERE f.area_code = x.area_code AND f.year = x.year AND f.sex = x.sex) AS dropped
  FROM clean_succeeded x WHERE x.succeeded > 0
  UNION ALL
  SELECT 'tb_suspects' AS feed, x.suspects AS v,
    NOT EXISTS (SELECT 1 FROM fact_adult f WHERE f.area_code = x.area_code AND f.year = x.year) AS dropped
  FROM clean_suspects x WHERE x.suspects > 0
  UNION ALL
  SELECT 'tb_deaths' AS feed, x.deaths AS v,
    NOT EXISTS (SELECT 1 FROM fact_adult f WHERE f.area_code = x.area_code AND f.year = x.year) AS dropped
  FROM clean_deaths x WHERE x.deaths > 0
  UNION ALL
  SELECT 'tb_children' AS feed, x.children AS v,
    NOT coalesce(x.year BETWEEN 2010 AND 2025 AND x.area_code IN (SELECT area_code FROM dim_area)
         AND x.year IN (SELECT year FROM dim_period), false) AS dropped
  FROM clean_children x WHERE x.children > 0
) GROUP BY feed
