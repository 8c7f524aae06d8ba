SELECT area_id, period_id, demographic_id, area_code, year, sex, age_group, cases, suspects, treated, cured, succeeded, deaths FROM fact_adult
