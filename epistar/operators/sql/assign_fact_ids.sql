SELECT fact_id, area_code, year, sex, age_group FROM fact_cases
