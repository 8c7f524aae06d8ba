SELECT a.province_code, a.province_name, a.area_code, a.area_name,
  CASE WHEN starts_with(a.area_name, 'KOTA ') THEN 'city'
       WHEN starts_with(a.area_name, 'KABUPATEN ') THEN 'regency' ELSE 'other' END AS area_type,
  p.year, p.quarter, p.semester, d.sex, d.age_group, f.cases, f.suspects, f.treated, f.cured,
  f.succeeded, f.deaths
FROM fact_cases f JOIN dim_area a ON a.area_id = f.area_id JOIN dim_period p ON p.period_id = f.period_id
JOIN dim_demographic d ON d.demographic_id = f.demographic_id
