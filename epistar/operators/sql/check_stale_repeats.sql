WITH c AS (
  SELECT area_code, sex, year, cases FROM clean_cases
  WHERE area_code IS NOT NULL AND sex IS NOT NULL AND year IS NOT NULL AND cases > 0
)
SELECT c.area_code, c.sex, c.year, c.cases
FROM c JOIN c AS p ON p.area_code = c.area_code AND p.sex = c.sex AND p.year = c.year - 1
WHERE p.cases = c.cases
