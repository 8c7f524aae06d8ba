-- Reference definitions of the warehouse in DuckDB SQL, used by the tests
-- to check the Spark jobs. Feeds are views named after their tables.
-- Cleaning: one row per business key, the one with the largest id.
clean_cases AS (
  SELECT * FROM tb_cases
  QUALIFY row_number() OVER (PARTITION BY area_code, year, sex ORDER BY id DESC) = 1
),
clean_treated AS (
  SELECT * FROM tb_treated
  QUALIFY row_number() OVER (PARTITION BY area_code, year, sex ORDER BY id DESC) = 1
),
clean_cured AS (
  SELECT * FROM tb_cured
  QUALIFY row_number() OVER (PARTITION BY area_code, year, sex ORDER BY id DESC) = 1
),
clean_succeeded AS (
  SELECT * FROM tb_succeeded
  QUALIFY row_number() OVER (PARTITION BY area_code, year, sex ORDER BY id DESC) = 1
),
clean_suspects AS (
  SELECT * FROM tb_suspects
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY id DESC) = 1
),
clean_deaths AS (
  SELECT * FROM tb_deaths
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY id DESC) = 1
),
clean_children AS (
  SELECT * FROM tb_children
  QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY id DESC) = 1
),
dim_area AS (
  SELECT row_number() OVER (ORDER BY area_code) AS area_id,
         province_code, province_name, area_code, area_name
  FROM (
    SELECT * FROM tb_cases
    WHERE area_code IS NOT NULL AND area_name IS NOT NULL
    QUALIFY row_number() OVER (
      PARTITION BY area_code
      ORDER BY area_name, province_code NULLS LAST, province_name NULLS LAST) = 1
  )
),
dim_period AS (
  SELECT row_number() OVER (ORDER BY year) AS period_id, year,
         CASE WHEN year % 4 = 0 THEN 4 ELSE year % 4 END AS quarter,
         CASE WHEN year % 2 = 1 THEN 1 ELSE 2 END AS semester
  FROM (SELECT DISTINCT year FROM tb_cases WHERE year >= 2010)
),
dim_demographic AS (
  SELECT * FROM (VALUES (1, 'LAKI-LAKI', 'DEWASA'), (2, 'PEREMPUAN', 'DEWASA'),
                        (3, 'LAKI-LAKI', 'ANAK'), (4, 'PEREMPUAN', 'ANAK'))
    AS t(demographic_id, sex, age_group)
),
fact_adult AS (
  SELECT a.area_id, p.period_id, d.demographic_id, c.area_code, c.year, c.sex,
         'DEWASA' AS age_group, c.cases,
         coalesce(s.suspects, 0) AS suspects, coalesce(t.treated, 0) AS treated,
         coalesce(r.cured, 0) AS cured, coalesce(g.succeeded, 0) AS succeeded,
         coalesce(m.deaths, 0) AS deaths,
         a.area_name, a.province_code
  FROM clean_cases c
  JOIN dim_area a ON a.area_code = c.area_code
  JOIN dim_period p ON p.year = c.year
  JOIN dim_demographic d ON d.sex = c.sex AND d.age_group = 'DEWASA'
  LEFT JOIN (SELECT area_code, year, suspects FROM clean_suspects WHERE suspects > 0) s
    ON s.area_code = c.area_code AND s.year = c.year
  LEFT JOIN (SELECT area_code, year, sex, treated FROM clean_treated WHERE treated > 0) t
    ON t.area_code = c.area_code AND t.year = c.year AND t.sex = c.sex
  LEFT JOIN (SELECT area_code, year, sex, cured FROM clean_cured WHERE cured > 0) r
    ON r.area_code = c.area_code AND r.year = c.year AND r.sex = c.sex
  LEFT JOIN (SELECT area_code, year, sex, succeeded FROM clean_succeeded WHERE succeeded > 0) g
    ON g.area_code = c.area_code AND g.year = c.year AND g.sex = c.sex
  LEFT JOIN (SELECT area_code, year, deaths FROM clean_deaths WHERE deaths > 0) m
    ON m.area_code = c.area_code AND m.year = c.year
  WHERE c.cases > 0 AND c.area_code IS NOT NULL AND c.year BETWEEN 2010 AND 2025
    AND c.sex IN ('LAKI-LAKI', 'PEREMPUAN')
),
fact_child AS (
  SELECT a.area_id, p.period_id, d.demographic_id, k.area_code, k.year, d.sex,
         'ANAK' AS age_group, k.children AS cases, 0 AS suspects, 0 AS treated,
         0 AS cured, 0 AS succeeded, 0 AS deaths, a.area_name, a.province_code,
         k.children AS child_total
  FROM clean_children k
  JOIN dim_area a ON a.area_code = k.area_code
  JOIN dim_period p ON p.year = k.year
  JOIN dim_demographic d ON d.age_group = 'ANAK'
  WHERE k.children > 0 AND k.year BETWEEN 2010 AND 2025
),
fact_cases AS (
  SELECT row_number() OVER (ORDER BY area_code, year, age_group, sex) AS fact_id, *
  FROM (
    SELECT area_id, period_id, demographic_id, area_code, year, sex, age_group, cases,
           suspects, treated, cured, succeeded, deaths, area_name, province_code
    FROM fact_adult
    UNION ALL
    SELECT area_id, period_id, demographic_id, area_code, year, sex, age_group, cases,
           suspects, treated, cured, succeeded, deaths, area_name, province_code
    FROM fact_child
  )
),
fact_alloc AS (
  SELECT fact_id, area_id, period_id, demographic_id, area_code, year, sex, age_group,
    CASE WHEN age_group = 'ANAK'
         THEN cases // 2 + CASE WHEN sex = 'LAKI-LAKI' THEN cases % 2 ELSE 0 END
         ELSE cases END AS cases,
    suspects // n + CASE WHEN first_row THEN suspects % n ELSE 0 END AS suspects,
    treated, cured, succeeded,
    deaths // n + CASE WHEN first_row THEN deaths % n ELSE 0 END AS deaths,
    area_name, province_code
  FROM (
    SELECT *,
      count(*) OVER (PARTITION BY area_code, year, age_group) AS n,
      row_number() OVER (PARTITION BY area_code, year, age_group ORDER BY sex) = 1 AS first_row
    FROM fact_cases
  )
),
area_base AS (
  SELECT area_code, year, sum(cases) AS cases, sum(cured) AS cured, sum(deaths) AS deaths
  FROM fact_cases WHERE cases > 0 AND year >= 2015
  GROUP BY area_code, year HAVING sum(cases) > 10
),
area_summary AS (
  SELECT b.area_code, a.area_name, b.year, CAST(b.cases AS BIGINT) AS cases,
    CAST(b.cured AS BIGINT) AS cured, CAST(b.deaths AS BIGINT) AS deaths,
    CAST(((b.cured * 20000 + b.cases) // (2 * b.cases)) / 100.0 AS DECIMAL(9, 2)) AS cure_rate,
    CAST(((b.deaths * 20000 + b.cases) // (2 * b.cases)) / 100.0 AS DECIMAL(9, 2)) AS death_rate,
    CAST(rank() OVER (PARTITION BY b.year ORDER BY b.cases DESC) AS INTEGER) AS rank_by_cases
  FROM area_base b JOIN dim_area a ON a.area_code = b.area_code
),
area_base_alloc AS (
  SELECT area_code, year, sum(cases) AS cases, sum(cured) AS cured, sum(deaths) AS deaths
  FROM fact_alloc WHERE cases > 0 AND year >= 2015
  GROUP BY area_code, year HAVING sum(cases) > 10
),
area_summary_alloc AS (
  SELECT b.area_code, a.area_name, b.year, CAST(b.cases AS BIGINT) AS cases,
    CAST(b.cured AS BIGINT) AS cured, CAST(b.deaths AS BIGINT) AS deaths,
    CAST(((b.cured * 20000 + b.cases) // (2 * b.cases)) / 100.0 AS DECIMAL(9, 2)) AS cure_rate,
    CAST(((b.deaths * 20000 + b.cases) // (2 * b.cases)) / 100.0 AS DECIMAL(9, 2)) AS death_rate,
    CAST(rank() OVER (PARTITION BY b.year ORDER BY b.cases DESC) AS INTEGER) AS rank_by_cases
  FROM area_base_alloc b JOIN dim_area a ON a.area_code = b.area_code
),
sex_base AS (
  SELECT sex, year, sum(cases) AS cases, sum(cured) AS cured
  FROM fact_cases WHERE age_group = 'DEWASA' AND cases > 0 GROUP BY sex, year
),
sex_summary AS (
  SELECT sex, year, CAST(cases AS BIGINT) AS cases, CAST(cured AS BIGINT) AS cured,
    CAST(((cases * 20000 + sum(cases) OVER (PARTITION BY year))
          // (2 * sum(cases) OVER (PARTITION BY year))) / 100.0 AS DECIMAL(9, 2)) AS case_share,
    CAST(CASE WHEN cases > 0 THEN ((cured * 20000 + cases) // (2 * cases)) / 100.0 ELSE 0 END
         AS DECIMAL(9, 2)) AS cure_rate
  FROM sex_base
)
