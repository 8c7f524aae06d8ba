SELECT fact_id, area_code, year, sex, age_group, cases, suspects, treated, cured, succeeded, deaths FROM fact_alloc
