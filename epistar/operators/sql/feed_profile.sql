SELECT 'tb_cases' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'sex' AS column_name, count(sex) AS non_null,
  count(*) - count(sex) AS nulls, count(DISTINCT sex) AS distinct_values,
  CAST(min(sex) AS VARCHAR) AS min_value, CAST(max(sex) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'cases' AS column_name, count(cases) AS non_null,
  count(*) - count(cases) AS nulls, count(DISTINCT cases) AS distinct_values,
  CAST(min(cases) AS VARCHAR) AS min_value, CAST(max(cases) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_cases' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_cases
UNION ALL
SELECT 'tb_treated' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'sex' AS column_name, count(sex) AS non_null,
  count(*) - count(sex) AS nulls, count(DISTINCT sex) AS distinct_values,
  CAST(min(sex) AS VARCHAR) AS min_value, CAST(max(sex) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'treated' AS column_name, count(treated) AS non_null,
  count(*) - count(treated) AS nulls, count(DISTINCT treated) AS distinct_values,
  CAST(min(treated) AS VARCHAR) AS min_value, CAST(max(treated) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_treated' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_treated
UNION ALL
SELECT 'tb_cured' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'sex' AS column_name, count(sex) AS non_null,
  count(*) - count(sex) AS nulls, count(DISTINCT sex) AS distinct_values,
  CAST(min(sex) AS VARCHAR) AS min_value, CAST(max(sex) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'cured' AS column_name, count(cured) AS non_null,
  count(*) - count(cured) AS nulls, count(DISTINCT cured) AS distinct_values,
  CAST(min(cured) AS VARCHAR) AS min_value, CAST(max(cured) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_cured' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_cured
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'sex' AS column_name, count(sex) AS non_null,
  count(*) - count(sex) AS nulls, count(DISTINCT sex) AS distinct_values,
  CAST(min(sex) AS VARCHAR) AS min_value, CAST(max(sex) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'succeeded' AS column_name, count(succeeded) AS non_null,
  count(*) - count(succeeded) AS nulls, count(DISTINCT succeeded) AS distinct_values,
  CAST(min(succeeded) AS VARCHAR) AS min_value, CAST(max(succeeded) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_succeeded' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_succeeded
UNION ALL
SELECT 'tb_suspects' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_suspects' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_suspects' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_suspects' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_suspects' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_suspects' AS table_name, 'suspects' AS column_name, count(suspects) AS non_null,
  count(*) - count(suspects) AS nulls, count(DISTINCT suspects) AS distinct_values,
  CAST(min(suspects) AS VARCHAR) AS min_value, CAST(max(suspects) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_suspects' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_suspects' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_suspects
UNION ALL
SELECT 'tb_deaths' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_deaths' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_deaths' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_deaths' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_deaths' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_deaths' AS table_name, 'deaths' AS column_name, count(deaths) AS non_null,
  count(*) - count(deaths) AS nulls, count(DISTINCT deaths) AS distinct_values,
  CAST(min(deaths) AS VARCHAR) AS min_value, CAST(max(deaths) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_deaths' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_deaths' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_deaths
UNION ALL
SELECT 'tb_children' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_children' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_children' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_children' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_children' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_children' AS table_name, 'children' AS column_name, count(children) AS non_null,
  count(*) - count(children) AS nulls, count(DISTINCT children) AS distinct_values,
  CAST(min(children) AS VARCHAR) AS min_value, CAST(max(children) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_children' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_children' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_children
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'cases' AS column_name, count(cases) AS non_null,
  count(*) - count(cases) AS nulls, count(DISTINCT cases) AS distinct_values,
  CAST(min(cases) AS VARCHAR) AS min_value, CAST(max(cases) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'tb_case_totals' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM tb_case_totals
UNION ALL
SELECT 'disease_cases' AS table_name, 'id' AS column_name, count(id) AS non_null,
  count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values,
  CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'province_code' AS column_name, count(province_code) AS non_null,
  count(*) - count(province_code) AS nulls, count(DISTINCT province_code) AS distinct_values,
  CAST(min(province_code) AS VARCHAR) AS min_value, CAST(max(province_code) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'province_name' AS column_name, count(province_name) AS non_null,
  count(*) - count(province_name) AS nulls, count(DISTINCT province_name) AS distinct_values,
  CAST(min(province_name) AS VARCHAR) AS min_value, CAST(max(province_name) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'area_code' AS column_name, count(area_code) AS non_null,
  count(*) - count(area_code) AS nulls, count(DISTINCT area_code) AS distinct_values,
  CAST(min(area_code) AS VARCHAR) AS min_value, CAST(max(area_code) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'area_name' AS column_name, count(area_name) AS non_null,
  count(*) - count(area_name) AS nulls, count(DISTINCT area_name) AS distinct_values,
  CAST(min(area_name) AS VARCHAR) AS min_value, CAST(max(area_name) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'disease' AS column_name, count(disease) AS non_null,
  count(*) - count(disease) AS nulls, count(DISTINCT disease) AS distinct_values,
  CAST(min(disease) AS VARCHAR) AS min_value, CAST(max(disease) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'cases' AS column_name, count(cases) AS non_null,
  count(*) - count(cases) AS nulls, count(DISTINCT cases) AS distinct_values,
  CAST(min(cases) AS VARCHAR) AS min_value, CAST(max(cases) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'unit' AS column_name, count(unit) AS non_null,
  count(*) - count(unit) AS nulls, count(DISTINCT unit) AS distinct_values,
  CAST(min(unit) AS VARCHAR) AS min_value, CAST(max(unit) AS VARCHAR) AS max_value FROM disease_cases
UNION ALL
SELECT 'disease_cases' AS table_name, 'year' AS column_name, count(year) AS non_null,
  count(*) - count(year) AS nulls, count(DISTINCT year) AS distinct_values,
  CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM disease_cases
