"""DuckDB SQL stating what some jobs return, over the tables registered as views.

Each constant is an independent statement of one report, written in plain SQL
without the Spark code paths; the tests run it in DuckDB and compare.
"""

import itertools

# Vacancies per area over all countries.
AREA_TOTAL = """
SELECT area, count(*) AS vacancies
FROM vacancies WHERE area IS NOT NULL
GROUP BY area
"""

# Top three areas of every state, ties kept.
STATE_TOP_AREAS = """
WITH counts AS (
  SELECT country, state, area, count(*) AS vacancies
  FROM vacancies WHERE country IS NOT NULL AND state IS NOT NULL
  GROUP BY country, state, area
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY country, state ORDER BY vacancies DESC) AS INTEGER) AS rank
  FROM counts
)
SELECT country, state, area, vacancies, rank FROM ranked WHERE rank <= 3
"""

# Top three areas pooled over the default panel: Mexico, Villa Verde.
TOP_AREAS_IN_STATES = """
WITH counts AS (
  SELECT area, count(*) AS vacancies FROM vacancies
  WHERE country = 'Mexico' AND state IN ('Villa Verde')
  GROUP BY area
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY vacancies DESC) AS INTEGER) AS rank FROM counts
)
SELECT area, vacancies, rank FROM ranked WHERE rank <= 3
"""

# Vacancies per mapped state key and area.
STATE_AREA_MATRIX = """
SELECT v.country, k.geo_key, v.area, count(*) AS vacancies
FROM vacancies v JOIN state_keys k ON v.country = k.country AND v.state = k.state
WHERE v.country IN ('Mexico', 'Colombia')
GROUP BY v.country, k.geo_key, v.area
"""

# Area counts joined to the map features.
AREA_DEMAND_MAP = f"""
WITH m AS ({STATE_AREA_MATRIX})
SELECT m.country, m.area, b.feature_id, m.geo_key, m.vacancies
FROM m JOIN boundaries b ON m.country = b.country AND m.geo_key = b.geo_key
WHERE m.area IS NOT NULL
"""

# Every feature of the country for each area present there, zero when absent.
AREA_DEMAND_MAP_ZERO_FILLED = f"""
WITH m AS ({STATE_AREA_MATRIX}),
areas AS (
  SELECT DISTINCT country, area FROM vacancies
  WHERE country IN ('Mexico', 'Colombia') AND area IS NOT NULL
)
SELECT a.country, a.area, b.feature_id, b.geo_key, CAST(coalesce(m.vacancies, 0) AS BIGINT) AS vacancies
FROM areas a JOIN boundaries b ON a.country = b.country
LEFT JOIN m ON m.country = a.country AND m.area = a.area AND m.geo_key = b.geo_key
"""

# Each area's share of its mapped state's rows (null-area rows count in the total).
AREA_DEMAND_BY_STATE_SHARE = f"""
WITH m AS ({STATE_AREA_MATRIX})
SELECT country, geo_key, area, vacancies,
       vacancies / sum(vacancies) OVER (PARTITION BY country, geo_key) AS share
FROM m QUALIFY area IS NOT NULL
"""

# One row per polygon vertex, zero-based positions.
BOUNDARY_VERTICES = """
WITH parts AS (
  SELECT feature_id, country, geo_key, unnest(coordinates) AS polygon,
         generate_subscripts(coordinates, 1) - 1 AS part
  FROM boundaries
), rings AS (
  SELECT feature_id, country, geo_key, part, unnest(polygon) AS ring_xy,
         generate_subscripts(polygon, 1) - 1 AS ring
  FROM parts
), vertices AS (
  SELECT feature_id, country, geo_key, part, ring, unnest(ring_xy) AS xy,
         generate_subscripts(ring_xy, 1) - 1 AS vertex
  FROM rings
)
SELECT feature_id, country, geo_key, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring,
       CAST(vertex AS INTEGER) AS vertex, xy[1] AS lon, xy[2] AS lat
FROM vertices
"""

# Menu values numbered in code-point order.
STATE_MENUS = """
WITH menus AS (
  SELECT DISTINCT 'state' AS menu, country, state AS value FROM vacancies
  WHERE country IS NOT NULL AND state IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'area', CAST(NULL AS VARCHAR), area FROM vacancies WHERE area IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'program', CAST(NULL AS VARCHAR), program FROM program_catalog
)
SELECT menu, country, value,
       CAST(row_number() OVER (PARTITION BY menu, country ORDER BY value) AS INTEGER) AS position
FROM menus
"""

# Hard and soft skill mentions per country and area.
SKILL_MENTIONS = """
WITH m AS (
  SELECT country, area, 'hard' AS kind, unnest(string_split(hard_skills, ' ')) AS skill
  FROM vacancies WHERE hard_skills IS NOT NULL AND hard_skills <> 'NA'
  UNION ALL
  SELECT country, area, 'soft', unnest(string_split(soft_skills, ' '))
  FROM vacancies WHERE soft_skills IS NOT NULL AND soft_skills <> 'NA'
)
SELECT country, area, kind, skill, count(*) AS mentions
FROM m WHERE country IS NOT NULL AND area IS NOT NULL
GROUP BY country, area, kind, skill
"""

# Numeric texts that are not plain decimals.
SALARY_PARSE_FAILURES = """
WITH f AS (
  SELECT country, 'salary_lo' AS field, salary_lo AS value FROM vacancies
  UNION ALL SELECT country, 'salary_hi', salary_hi FROM vacancies
  UNION ALL SELECT country, 'experience_years', experience_years FROM vacancies
)
SELECT country, field, value, count(*) AS rows
FROM f
WHERE value IS NOT NULL AND NOT regexp_full_match(trim(value, ' '), '-?[0-9]+(\\.[0-9]+)?')
GROUP BY country, field, value
"""

# Monthly vacancies per state and area.
STATE_MONTHLY_TREND = """
SELECT country, state, area, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(*) AS vacancies
FROM vacancies
WHERE country IS NOT NULL AND state IS NOT NULL AND area IS NOT NULL
GROUP BY ALL
"""

# Rows, distinct ids, late rows, undated rows and exact repeats per batch and portal.
DELIVERY_QUALITY_REPORT = """
WITH d AS (SELECT *, count(*) AS c FROM vacancies GROUP BY ALL)
SELECT batch, portal,
       CAST(sum(c) AS BIGINT) AS rows,
       count(DISTINCT vacancy_id) AS distinct_ids,
       CAST(sum(CASE WHEN fetched_at > posted_at + INTERVAL 31 DAY THEN c ELSE 0 END) AS BIGINT) AS late,
       CAST(sum(CASE WHEN posted_at IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_posted,
       CAST(sum(c) - count(*) AS BIGINT) AS exact_repeats
FROM d GROUP BY batch, portal
"""

# Distinct vacancy ids per country and month.
APPROX_DISTINCT_VACANCIES_BY_MONTH = """
SELECT country, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(DISTINCT vacancy_id) AS distinct_vacancies
FROM vacancies WHERE country IS NOT NULL
GROUP BY ALL
"""

# Distinct hard-skill texts per country and area.
APPROX_DISTINCT_SKILLS_BY_AREA = """
WITH m AS (
  SELECT country, area, unnest(string_split(hard_skills, ' ')) AS skill
  FROM vacancies
  WHERE hard_skills IS NOT NULL AND hard_skills <> 'NA' AND country IS NOT NULL AND area IS NOT NULL
)
SELECT country, area, count(DISTINCT skill) AS distinct_skills FROM m GROUP BY country, area
"""

# Hard skills with at least 1% of their country's mentions.
APPROX_TOP_HARD_SKILLS = """
WITH m AS (
  SELECT country, unnest(string_split(hard_skills, ' ')) AS skill
  FROM vacancies WHERE hard_skills IS NOT NULL AND hard_skills <> 'NA' AND country IS NOT NULL
), c AS (
  SELECT country, skill, count(*) AS mentions FROM m GROUP BY country, skill
)
SELECT country, skill, mentions FROM c
QUALIFY mentions >= 0.01 * sum(mentions) OVER (PARTITION BY country)
"""

# Catalog rows selected by each program name read as a regular expression.
RESOLVE_PROGRAM = """
SELECT n.program, c.program_code, c.track_code, c.track
FROM (SELECT DISTINCT program FROM program_catalog) n
JOIN program_catalog c ON regexp_matches(c.program, n.program)
"""

# Program slice: Mexican rows of each program, one per track occurrence.
PROGRAM_SLICE = f"""
WITH r AS ({RESOLVE_PROGRAM}),
p AS (
  SELECT program,
         list(DISTINCT program_code) AS codes,
         string_agg(track_code, '|' ORDER BY length(track_code) DESC, track_code) AS pattern
  FROM r GROUP BY program
),
hits AS (
  SELECT p.program, v.*, unnest(regexp_extract_all(v.track_codes, p.pattern)) AS code
  FROM vacancies v JOIN p ON list_bool_or(list_transform(p.codes, lambda c: contains(v.program_codes, c)))
  WHERE v.country = 'Mexico'
)
SELECT h.*, c.track FROM hits h JOIN program_catalog c ON c.track_code = h.code
"""

# Slice rows per program, track and area.
PROGRAM_TRACK_AREA_COUNTS = f"""
WITH s AS ({PROGRAM_SLICE})
SELECT program, track, area, count(*) AS vacancies FROM s GROUP BY program, track, area
"""

# Monthly slice rows per program and track.
TRACK_MONTHLY_TREND = f"""
WITH s AS ({PROGRAM_SLICE})
SELECT program, track, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(*) AS vacancies
FROM s GROUP BY ALL
"""

# Typed measures per row: plain-decimal salaries rounded half up, experience as a double.
_MEASURES = """
SELECT *,
  CASE WHEN regexp_full_match(trim(salary_lo, ' '), '-?[0-9]+(\\.[0-9]+)?')
       THEN round(CAST(trim(salary_lo, ' ') AS DECIMAL(38, 10)), 2) END AS lo,
  CASE WHEN regexp_full_match(trim(salary_hi, ' '), '-?[0-9]+(\\.[0-9]+)?')
       THEN round(CAST(trim(salary_hi, ' ') AS DECIMAL(38, 10)), 2) END AS hi,
  CASE WHEN regexp_full_match(trim(experience_years, ' '), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(trim(experience_years, ' ') AS DOUBLE) END AS exp
FROM vacancies
"""


def _profile(keys: str, having: str = "") -> str:
    """Count, exact half-even mean salary midpoint and mean experience per ``keys``."""
    return f"""
WITH m AS ({_MEASURES}),
g AS (
  SELECT {keys}, count(*) AS vacancies,
         CAST(sum(lo + hi) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) * 100 AS HUGEINT) AS cents,
         count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) AS salaried,
         round_even(round(avg(exp), 10), 1) AS mean_experience
  FROM m GROUP BY {keys} {having}
), q AS (
  SELECT *, abs(cents) // (2 * salaried) AS fq, abs(cents) % (2 * salaried) AS r FROM g WHERE salaried > 0
)
SELECT g.*, sign(q.cents) * (q.fq + CASE WHEN 2 * q.r > 2 * q.salaried OR (2 * q.r = 2 * q.salaried AND q.fq % 2 = 1)
                                    THEN 1 ELSE 0 END) / 100.0 AS mean_salary
FROM g LEFT JOIN q USING ({keys})
"""


STATE_PROFILE = f"""
WITH p AS ({_profile("country, state")})
SELECT country, state, vacancies, mean_salary, mean_experience FROM p
WHERE country IS NOT NULL AND state IS NOT NULL
"""

AREA_PROFILE_BY_STATE = f"""
WITH p AS ({_profile("country, state, area")})
SELECT country, state, area, vacancies, mean_salary, mean_experience FROM p
WHERE country IS NOT NULL AND state IS NOT NULL AND area IS NOT NULL
"""

SALARY_BY_STATE_AREA = f"""
WITH p AS ({_profile("country, state, area")})
SELECT country, state, area, salaried, mean_salary FROM p
WHERE country IS NOT NULL AND state IS NOT NULL AND area IS NOT NULL AND salaried > 0
"""

# State spellings of the mapped countries with no exact key, and their look-alike keyed state.
UNMATCHED_STATES = """
WITH c AS (
  SELECT country, state, count(*) AS vacancies FROM vacancies
  WHERE country IN ('Mexico', 'Colombia') GROUP BY country, state
), u AS (
  SELECT c.* FROM c ANTI JOIN state_keys k ON c.country = k.country AND c.state = k.state
), v AS (
  SELECT country, lower(strip_accents(trim(state, ' '))) AS loose, min(state) AS keyed_variant
  FROM state_keys GROUP BY ALL
)
SELECT u.country, u.state, u.vacancies, v.keyed_variant
FROM u LEFT JOIN v ON u.country = v.country AND lower(strip_accents(trim(u.state, ' '))) = v.loose
"""

# (vacancy row, program) pairs: rows whose codes contain a selected program code.
_PROGRAM_MEMBERS = f"""
WITH r AS ({RESOLVE_PROGRAM}),
p AS (
  SELECT program, list(DISTINCT program_code) AS codes,
         string_agg(track_code, '|' ORDER BY length(track_code) DESC, track_code) AS pattern
  FROM r GROUP BY program
)
SELECT p.program, v.*, len(regexp_extract_all(v.track_codes, p.pattern)) > 0 AS has_track
FROM vacancies v JOIN p ON list_bool_or(list_transform(p.codes, lambda c: contains(v.program_codes, c)))
"""

PROGRAM_VACANCY_COUNTS = f"""
WITH m AS ({_PROGRAM_MEMBERS})
SELECT program, country, count(*) AS vacancies,
       CASE WHEN country = 'Mexico' THEN count(*) FILTER (WHERE has_track) END AS with_track
FROM m GROUP BY program, country
"""

_PROGRAM_COUNTS = f"""
WITH m AS ({_PROGRAM_MEMBERS})
SELECT m.program, k.geo_key, count(*) AS vacancies
FROM m JOIN state_keys k ON k.country = 'Mexico' AND m.state = k.state
WHERE m.country = 'Mexico'
GROUP BY m.program, k.geo_key
"""

PROGRAM_DEMAND_MAP = f"""
WITH c AS ({_PROGRAM_COUNTS})
SELECT c.program, b.feature_id, c.geo_key, c.vacancies
FROM c JOIN boundaries b ON b.country = 'Mexico' AND b.geo_key = c.geo_key
"""

PROGRAM_DEMAND_MAP_ZERO_FILLED = f"""
WITH c AS ({_PROGRAM_COUNTS})
SELECT p.program, b.feature_id, b.geo_key, CAST(coalesce(c.vacancies, 0) AS BIGINT) AS vacancies
FROM (SELECT DISTINCT program FROM c) p
JOIN boundaries b ON b.country = 'Mexico'
LEFT JOIN c ON c.program = p.program AND c.geo_key = b.geo_key
"""

# Monthly hard-skill mentions and mentioning rows per country.
SKILL_MONTHLY_MENTIONS = """
WITH r AS (
  SELECT row_number() OVER () AS rid, country, CAST(date_trunc('month', posted_at) AS DATE) AS month,
         string_split(hard_skills, ' ') AS skills
  FROM vacancies WHERE country IS NOT NULL AND hard_skills IS NOT NULL AND hard_skills <> 'NA'
), m AS (SELECT rid, country, month, unnest(skills) AS skill FROM r)
SELECT country, month, skill, count(*) AS mentions, count(DISTINCT rid) AS vacancies
FROM m GROUP BY country, month, skill
"""

# Slice-based reports.
PROGRAM_TRACK_AREAS = f"""
WITH c AS ({PROGRAM_TRACK_AREA_COUNTS}),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY program, track ORDER BY vacancies DESC) AS INTEGER) AS rank FROM c)
SELECT program, track, area, vacancies, rank FROM r WHERE rank <= 5
"""

PROGRAM_SKILL_MENUS = f"""
WITH s AS ({PROGRAM_SLICE}),
k AS (
  SELECT DISTINCT program, 'hard' AS kind, unnest(string_split(hard_skills, ' ')) AS skill
  FROM s WHERE hard_skills IS NOT NULL AND hard_skills <> 'NA'
  UNION
  SELECT DISTINCT program, 'soft', unnest(string_split(soft_skills, ' '))
  FROM s WHERE soft_skills IS NOT NULL AND soft_skills <> 'NA'
)
SELECT program, kind, skill,
       CAST(row_number() OVER (PARTITION BY program, kind ORDER BY skill) AS INTEGER) AS position
FROM k
"""

PROGRAM_TRACK_TOP_SKILLS = f"""
WITH s AS ({PROGRAM_SLICE}),
m AS (
  SELECT program, track, 'hard' AS kind, unnest(string_split(hard_skills, ' ')) AS skill
  FROM s WHERE hard_skills IS NOT NULL AND hard_skills <> 'NA'
  UNION ALL
  SELECT program, track, 'soft', unnest(string_split(soft_skills, ' '))
  FROM s WHERE soft_skills IS NOT NULL AND soft_skills <> 'NA'
), c AS (SELECT program, track, kind, skill, count(*) AS mentions FROM m GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY program, track, kind ORDER BY mentions DESC) AS INTEGER) AS rank FROM c)
SELECT program, track, kind, skill, mentions, rank FROM r WHERE rank <= 3
"""

# Normalised education of every distinct raw pair. DuckDB's strip_accents folds
# the accented Latin letters the same way (other scripts may differ); the
# synonym rules are applied in rule order by a recursive step per rule.
EDUCATION_MAP = r"""
WITH RECURSIVE pairs AS (
  SELECT education_a, education_b, count(*) AS vacancies,
         trim(regexp_replace(replace(regexp_replace(strip_accents(
             coalesce(education_a, 'NA') || ' ' || coalesce(education_b, 'NA')),
             '[^\p{L}\p{Nd}]', ' ', 'g'), 'C ', ''), ' +', ' ', 'g'), ' ') AS text
  FROM vacancies GROUP BY education_a, education_b
), rules AS (
  SELECT row_number() OVER (ORDER BY rule_no) AS step, pattern, replacement FROM education_synonyms
), steps AS (
  SELECT education_a, education_b, vacancies, text, 0 AS step FROM pairs
  UNION ALL
  SELECT s.education_a, s.education_b, s.vacancies, replace(s.text, r.pattern, r.replacement), s.step + 1
  FROM steps s JOIN rules r ON r.step = s.step + 1
), done AS (
  SELECT education_a, education_b, vacancies, string_split(text, ' ') AS tokens
  FROM steps WHERE step = (SELECT count(*) FROM rules)
)
SELECT education_a, education_b,
       array_to_string(list_filter(tokens, lambda x, i: list_position(tokens, x) = i), ',') AS education,
       vacancies
FROM done
"""

NORMALIZE_EDUCATION = EDUCATION_MAP

_LEVELS = "['Primaria', 'Secundaria', 'Bachillerato', 'Tecnica', 'Practicas', 'Licenciatura', 'Ingenieria', 'Maestria']"

# Vacancy rows with their education and one row per level they fall in.
_LEVELLED = f"""
WITH e AS ({EDUCATION_MAP}), m AS ({_MEASURES})
SELECT m.*, e.education,
       unnest(list_filter({_LEVELS}, lambda l: contains(e.education, l)) || ['Todos']) AS level
FROM m JOIN e ON m.education_a IS NOT DISTINCT FROM e.education_a
             AND m.education_b IS NOT DISTINCT FROM e.education_b
"""

EDUCATION_TOKEN_COUNTS = f"""
WITH e AS ({EDUCATION_MAP}),
t AS (
  SELECT v.country, unnest(string_split(e.education, ',')) AS token
  FROM vacancies v JOIN e ON v.education_a IS NOT DISTINCT FROM e.education_a
                         AND v.education_b IS NOT DISTINCT FROM e.education_b
)
SELECT country, token, count(*) AS vacancies, token IN (SELECT unnest({_LEVELS})) AS is_level
FROM t GROUP BY country, token
"""

EDUCATION_LEVEL_MIX = f"""
WITH l AS ({_LEVELLED}),
c AS (SELECT country, level, count(*) AS n FROM l WHERE country IS NOT NULL GROUP BY country, level),
grid AS (
  SELECT country, unnest({_LEVELS} || ['Todos']) AS level
  FROM (SELECT DISTINCT country FROM vacancies WHERE country IS NOT NULL)
)
SELECT g.country, g.level, CAST(coalesce(c.n, 0) AS BIGINT) AS vacancies,
       coalesce(c.n, 0) / t.n AS share
FROM grid g LEFT JOIN c USING (country, level)
JOIN c AS t ON t.country = g.country AND t.level = 'Todos'
"""

AREA_PROFILE = f"""
WITH l AS ({_LEVELLED}),
g AS (
  SELECT country, level, area, count(*) AS vacancies,
         CAST(sum(lo + hi) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) * 100 AS HUGEINT) AS cents,
         count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) AS salaried,
         round_even(round(avg(exp), 10), 1) AS mean_experience
  FROM l WHERE country IS NOT NULL AND area IS NOT NULL
  GROUP BY country, level, area
), q AS (
  SELECT country, level, area, cents, salaried,
         abs(cents) // (2 * salaried) AS fq, abs(cents) % (2 * salaried) AS r
  FROM g WHERE salaried > 0
), totals AS (
  SELECT area, count(*) AS area_total FROM vacancies WHERE area IS NOT NULL GROUP BY area
)
SELECT g.country, g.level, g.area, g.vacancies,
       sign(q.cents) * (q.fq + CASE WHEN 2 * q.r > 2 * q.salaried OR (2 * q.r = 2 * q.salaried AND q.fq % 2 = 1)
                                    THEN 1 ELSE 0 END) / 100.0 AS mean_salary,
       g.mean_experience, totals.area_total
FROM g LEFT JOIN q USING (country, level, area) LEFT JOIN totals USING (area)
"""

AREA_MONTHLY_TREND = f"""
WITH l AS ({_LEVELLED})
SELECT country, level, area, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(*) AS vacancies
FROM l WHERE country IS NOT NULL AND area IS NOT NULL
GROUP BY ALL
"""

MEAN_EXPERIENCE_LEVEL_MEANS = f"""
WITH l AS ({_LEVELLED}),
per_value AS (
  SELECT country, level, area, education, avg(exp) AS m
  FROM l WHERE country IS NOT NULL AND area IS NOT NULL
  GROUP BY country, level, area, education
)
SELECT country, level, area, round_even(round(avg(m), 10), 1) AS mean_experience, count(m) AS groups
FROM per_value GROUP BY country, level, area
"""

AREA_TOP_SKILLS = f"""
WITH l AS ({_LEVELLED}),
m AS (
  SELECT country, level, area, 'hard' AS kind, unnest(string_split(hard_skills, ' ')) AS skill
  FROM l WHERE hard_skills IS NOT NULL AND hard_skills <> 'NA'
  UNION ALL
  SELECT country, level, area, 'soft', unnest(string_split(soft_skills, ' '))
  FROM l WHERE soft_skills IS NOT NULL AND soft_skills <> 'NA'
), c AS (
  SELECT country, level, area, kind, skill, count(*) AS mentions
  FROM m WHERE country IS NOT NULL AND area IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY country, level, area, kind ORDER BY mentions DESC) AS INTEGER) AS rank
  FROM c
)
SELECT country, level, area, kind, skill, mentions, rank FROM r WHERE rank <= 3
"""

PROGRAM_LEVEL_MIX = f"""
WITH s AS ({PROGRAM_SLICE}), e AS ({EDUCATION_MAP}),
l AS (
  SELECT s.program, s.track,
         unnest(list_filter({_LEVELS}, lambda x: contains(e.education, x)) || ['Todos']) AS level
  FROM s JOIN e ON s.education_a IS NOT DISTINCT FROM e.education_a
               AND s.education_b IS NOT DISTINCT FROM e.education_b
)
SELECT program, track, level, count(*) AS vacancies FROM l GROUP BY ALL
"""

# Typed vacancy rows: plain-decimal salaries rounded half up to cents, experience
# as a double, the date of publication and the normalised education.
CONFORM_VACANCIES = f"""
WITH e AS ({EDUCATION_MAP})
SELECT v.vacancy_id, v.country, v.state, v.area, v.title, CAST(v.posted_at AS DATE) AS posted_on,
       v.education_a, v.education_b,
       CASE WHEN regexp_full_match(trim(v.salary_lo, ' '), '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(trim(v.salary_lo, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS salary_lo,
       CASE WHEN regexp_full_match(trim(v.salary_hi, ' '), '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(trim(v.salary_hi, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS salary_hi,
       CASE WHEN regexp_full_match(trim(v.experience_years, ' '), '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(v.experience_years, ' ') AS DOUBLE) END AS experience_years,
       v.hard_skills, v.soft_skills, v.program_codes, v.track_codes, e.education,
       v.portal, v.fetched_at, v.batch
FROM vacancies v JOIN e ON v.education_a IS NOT DISTINCT FROM e.education_a
                       AND v.education_b IS NOT DISTINCT FROM e.education_b
"""

LOAD_MONTHLY_BATCH = CONFORM_VACANCIES

# The report view: typed rows plus the map key of an exactly matching state.
PREPARE_VACANCY_VIEW = f"""
WITH c AS ({CONFORM_VACANCIES})
SELECT c.vacancy_id, c.country, c.state, c.area, c.title, c.posted_on, c.education_a, c.education_b,
       c.salary_lo, c.salary_hi, c.experience_years, c.hard_skills, c.soft_skills, c.program_codes,
       c.track_codes, c.education, k.geo_key, c.portal, c.fetched_at, c.batch
FROM c LEFT JOIN state_keys k ON c.country = k.country AND c.state = k.state
"""

PROGRAM_TRACKS = f"""
WITH s AS ({PROGRAM_SLICE})
SELECT program, vacancy_id, state, area, title, track, hard_skills, soft_skills FROM s
"""

# One basket of sorted distinct items per slice row and kind.
SKILL_BASKETS = f"""
WITH s AS ({PROGRAM_SLICE}),
k AS (
  SELECT program, 'hard' AS kind, vacancy_id, track, hard_skills AS field FROM s
  UNION ALL
  SELECT program, 'soft', vacancy_id, track, soft_skills FROM s
), p AS (
  SELECT *, regexp_split_to_array(trim(field, ' '), '[ ,]') AS pieces FROM k
)
SELECT program, kind, vacancy_id, track,
       CASE WHEN field IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list_distinct(CASE WHEN pieces[-1] = '' THEN pieces[1:len(pieces) - 1] ELSE pieces END))
       END AS items
FROM p WHERE field IS NULL OR trim(field, ' ') <> ''
"""

LOAD_FIRST_READABLE_SOURCE = "SELECT * FROM vacancies"
LOAD_PROGRAM_CATALOG = "SELECT program, program_code, track, track_code FROM program_catalog"
LOAD_STATE_KEYS = "SELECT country, state, geo_key FROM state_keys"
LOAD_BOUNDARIES = "SELECT feature_id, country, geo_key, coordinates FROM boundaries"

_VACANCY_COLUMNS = (
    "vacancy_id, country, state, area, title, posted_at, education_a, education_b, salary_lo, salary_hi, "
    "experience_years, hard_skills, soft_skills, program_codes, track_codes, portal, fetched_at, batch"
)
_TIE_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in _VACANCY_COLUMNS.split(", ")
    if c not in ("vacancy_id", "fetched_at")
)

# Latest fetched version of each vacancy; ties go to the least row, nulls first.
LATEST_VACANCY_VERSIONS = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY vacancy_id ORDER BY fetched_at DESC, {_TIE_ORDER}) AS pick,
         count(*) OVER (PARTITION BY vacancy_id) AS copies
  FROM vacancies
)
SELECT {_VACANCY_COLUMNS}, copies FROM r WHERE pick = 1
"""

# Feed messages with their rejection reason (null when valid).
_FEED_CHECKED = """
SELECT *,
  CASE WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'not_json'
       WHEN json_type(payload, '$.ID') IN ('UBIGINT', 'BIGINT')
            AND TRY_CAST(json_extract_string(payload, '$.ID') AS BIGINT) >= 0 THEN NULL
       WHEN json_type(payload, '$.ID') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(payload, '$.ID'), '[0-9]+')
            AND TRY_CAST(json_extract_string(payload, '$.ID') AS BIGINT) IS NOT NULL THEN NULL
       ELSE 'bad_id' END AS reason
FROM feed_records
"""

FEED_QUARANTINE = f"""
WITH c AS ({_FEED_CHECKED})
SELECT record_id, portal, fetched_at, batch, payload, reason FROM c WHERE reason IS NOT NULL
"""


def _feed_number(key: str, decimal: bool) -> str:
    path = f"'$.\"{key}\"'"
    text = f"json_extract_string(payload, {path})"
    if decimal:
        parsed = f"TRY_CAST(round(TRY_CAST(trim({text}, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))"
        number = f"TRY_CAST(round(CAST(json_extract(payload, {path}) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))"
    else:
        parsed = f"CAST(trim({text}, ' ') AS DOUBLE)"
        number = f"CAST(json_extract(payload, {path}) AS DOUBLE)"
    return (
        f"CASE WHEN json_type(payload, {path}) = 'VARCHAR' THEN "
        f"CASE WHEN regexp_full_match(trim({text}, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN {parsed} END "
        f"WHEN json_type(payload, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN {number} END"
    )


def _feed_text(key: str) -> str:
    return f"json_extract_string(payload, '$.\"{key}\"')"


# Newest valid feed version of every vacancy.
INGEST_FEED_TO_VACANCIES = f"""
WITH c AS ({_FEED_CHECKED}),
t AS (
  SELECT CAST(json_extract_string(payload, '$.ID') AS BIGINT) AS vacancy_id,
         {_feed_text("Pais")} AS country, {_feed_text("Estado")} AS state,
         coalesce({_feed_text("Area Amplia")}, {_feed_text("Area.Amplia")}) AS area,
         {_feed_text("Titulo")} AS title,
         coalesce({_feed_text("Fecha de Publicacion")}, {_feed_text("Fecha.de.Publicacion")}) AS date_text,
         {_feed_text("Educacion")} AS education_a, {_feed_text("Educativo")} AS education_b,
         {_feed_number("Salario_lo", True)} AS salary_lo,
         {_feed_number("Salario_up", True)} AS salary_hi,
         {_feed_number("Experiencia_yr", False)} AS experience_years,
         {_feed_text("Competencias_demandadas")} AS hard_skills,
         {_feed_text("SoftSkills_demandadas")} AS soft_skills,
         {_feed_text("Programa")} AS program_codes, {_feed_text("Trayecto")} AS track_codes,
         portal, fetched_at, record_id
  FROM c WHERE reason IS NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vacancy_id ORDER BY fetched_at DESC, record_id DESC) AS pick FROM t
)
SELECT vacancy_id, country, state, area, title,
       CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
            THEN TRY_CAST(substr(date_text, 1, 10) AS DATE) END AS posted_on,
       education_a, education_b, salary_lo, salary_hi, experience_years, hard_skills, soft_skills,
       program_codes, track_codes, portal, fetched_at, record_id
FROM r WHERE pick = 1
"""

# The stream ends in the same table as the batch feed ingestion.
STREAM_FEED_UPSERT = INGEST_FEED_TO_VACANCIES

STREAM_MONTHLY_AREA_COUNTS = f"""
WITH t AS ({INGEST_FEED_TO_VACANCIES})
SELECT country, area, CAST(date_trunc('month', posted_on) AS DATE) AS month, count(*) AS vacancies
FROM t GROUP BY ALL
"""

STREAM_SKILL_MENTIONS = f"""
WITH t AS ({INGEST_FEED_TO_VACANCIES}),
m AS (
  SELECT country, area, 'hard' AS kind, unnest(string_split(hard_skills, ' ')) AS skill
  FROM t WHERE hard_skills IS NOT NULL AND hard_skills <> 'NA'
  UNION ALL
  SELECT country, area, 'soft', unnest(string_split(soft_skills, ' '))
  FROM t WHERE soft_skills IS NOT NULL AND soft_skills <> 'NA'
)
SELECT country, area, kind, skill, count(*) AS mentions
FROM m WHERE country IS NOT NULL AND area IS NOT NULL
GROUP BY country, area, kind, skill
"""

# Newest version per vacancy from the delivered table and the feed; the feed wins ties.
MERGE_FEED_INTO_VACANCIES = f"""
WITH latest AS ({LATEST_VACANCY_VERSIONS}),
typed AS (
  SELECT l.vacancy_id, l.country, l.state, l.area, l.title, CAST(l.posted_at AS DATE) AS posted_on,
         l.education_a, l.education_b,
         CASE WHEN regexp_full_match(trim(l.salary_lo, ' '), '-?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(l.salary_lo, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS salary_lo,
         CASE WHEN regexp_full_match(trim(l.salary_hi, ' '), '-?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(l.salary_hi, ' ') AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS salary_hi,
         CASE WHEN regexp_full_match(trim(l.experience_years, ' '), '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(l.experience_years, ' ') AS DOUBLE) END AS experience_years,
         l.hard_skills, l.soft_skills, l.program_codes, l.track_codes, l.portal, l.fetched_at,
         'delivery' AS source, 0 AS priority
  FROM latest l
), fed AS (
  SELECT vacancy_id, country, state, area, title, posted_on, education_a, education_b, salary_lo, salary_hi,
         experience_years, hard_skills, soft_skills, program_codes, track_codes, portal, fetched_at,
         'feed' AS source, 1 AS priority
  FROM ({INGEST_FEED_TO_VACANCIES})
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vacancy_id ORDER BY fetched_at DESC, priority DESC) AS pick
  FROM (SELECT * FROM typed UNION ALL SELECT * FROM fed)
)
SELECT vacancy_id, country, state, area, title, posted_on, education_a, education_b, salary_lo, salary_hi,
       experience_years, hard_skills, soft_skills, program_codes, track_codes, portal, fetched_at, source
FROM r WHERE pick = 1
"""

# Pair co-occurrence and lift of hard-skill baskets per country.
SKILL_PAIR_LIFT = """
WITH b AS (
  SELECT country, regexp_split_to_array(trim(hard_skills, ' '), '[ ,]') AS pieces, hard_skills
  FROM vacancies WHERE country IS NOT NULL
), items AS (
  SELECT row_number() OVER () AS basket, country,
         CASE WHEN hard_skills IS NULL THEN CAST([] AS VARCHAR[])
              ELSE list_distinct(CASE WHEN pieces[-1] = '' THEN pieces[1:len(pieces) - 1] ELSE pieces END) END AS items
  FROM b WHERE hard_skills IS NULL OR trim(hard_skills, ' ') <> ''
), totals AS (SELECT country, count(*) AS n FROM items GROUP BY country),
one AS (SELECT basket, country, unnest(items) AS item FROM items),
singles AS (SELECT country, item, count(*) AS c FROM one GROUP BY country, item),
pairs AS (
  SELECT a.country, a.item AS skill_a, b.item AS skill_b, count(*) AS together
  FROM one a JOIN one b ON a.basket = b.basket AND a.item < b.item
  GROUP BY a.country, a.item, b.item
)
SELECT p.country, p.skill_a, p.skill_b, p.together, p.together / t.n AS support,
       p.together * t.n / (sa.c * sb.c) AS lift
FROM pairs p JOIN totals t USING (country)
JOIN singles sa ON sa.country = p.country AND sa.item = p.skill_a
JOIN singles sb ON sb.country = p.country AND sb.item = p.skill_b
"""

# Monthly hard-skill mentions beside the previous calendar month's.
SKILL_DEMAND_GROWTH = """
WITH m AS (
  SELECT country, CAST(date_trunc('month', posted_at) AS DATE) AS month,
         unnest(string_split(hard_skills, ' ')) AS skill
  FROM vacancies
  WHERE country IS NOT NULL AND posted_at IS NOT NULL AND hard_skills IS NOT NULL AND hard_skills <> 'NA'
), c AS (SELECT country, skill, month, count(*) AS mentions FROM m GROUP BY ALL)
SELECT c.country, c.skill, c.month, c.mentions,
       CAST(coalesce(p.mentions, 0) AS BIGINT) AS previous_mentions,
       c.mentions - coalesce(p.mentions, 0) AS change
FROM c LEFT JOIN c AS p
  ON p.country = c.country AND p.skill = c.skill AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""


def _baskets_sql(rows_sql: str, field: str) -> str:
    """Baskets (sorted distinct items) of ``field`` for the rows of ``rows_sql``; blank fields give none."""
    return f"""
SELECT CASE WHEN {field} IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_distinct(CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END) END AS items
FROM (SELECT {field}, regexp_split_to_array(trim({field}, ' '), '[ ,]') AS p FROM ({rows_sql}))
WHERE {field} IS NULL OR trim({field}, ' ') <> ''
"""


def _rules_sql(baskets_sql: str, anchors: tuple[str, ...]) -> str:
    """Rules from subsets of ``anchors`` (at most nine items) to items outside them."""
    names = sorted(set(anchors))
    subsets = [c for size in range(0, min(9, len(names)) + 1) for c in itertools.combinations(names, size)]
    values = ", ".join("([" + ", ".join("'" + a.replace("'", "''") + "'" for a in s) + "]::VARCHAR[])" for s in subsets)
    anchor_list = "[" + ", ".join("'" + a.replace("'", "''") + "'" for a in names) + "]::VARCHAR[]"
    return f"""
WITH b AS ({baskets_sql}),
a AS (SELECT antecedent FROM (VALUES {values}) v(antecedent)),
na AS (
  SELECT a.antecedent, count(*) AS n_a FROM a JOIN b ON list_has_all(b.items, a.antecedent)
  GROUP BY a.antecedent
),
y AS (
  SELECT DISTINCT unnest(items) AS consequent FROM b
), y_out AS (SELECT consequent FROM y WHERE NOT list_contains({anchor_list}, consequent)),
ny AS (
  SELECT y_out.consequent, count(*) AS n_y FROM y_out JOIN b ON list_contains(b.items, y_out.consequent)
  GROUP BY y_out.consequent
),
c AS (
  SELECT a.antecedent, y_out.consequent, count(*) AS count
  FROM a JOIN b ON list_has_all(b.items, a.antecedent)
  JOIN y_out ON list_contains(b.items, y_out.consequent)
  GROUP BY a.antecedent, y_out.consequent
)
SELECT c.antecedent, c.consequent, c.count, c.count / (SELECT count(*) FROM b) AS support,
       na.n_a / (SELECT count(*) FROM b) AS coverage, c.count / na.n_a AS confidence,
       (c.count / na.n_a) / (ny.n_y / (SELECT count(*) FROM b)) AS lift
FROM c JOIN na USING (antecedent) JOIN ny USING (consequent)
WHERE c.count >= 1 AND c.count / (SELECT count(*) FROM b) >= 0.0001 AND c.count / na.n_a >= 0.0005
"""


_DIGITAL_SLICE = f"SELECT * FROM ({PROGRAM_SLICE}) WHERE program = 'Jóvenes Digitales'"

# Rules of the default program and anchors of the registered rule jobs.
HARD_SKILL_RULES = _rules_sql(_baskets_sql(_DIGITAL_SLICE, "hard_skills"), ("sql", "excel"))
SOFT_SKILL_RULES = _rules_sql(_baskets_sql(_DIGITAL_SLICE, "soft_skills"), ("comunicacion", "liderazgo"))
AREA_SKILL_RULES = _rules_sql(
    _baskets_sql("SELECT * FROM vacancies WHERE country = 'Mexico' AND area = 'TI'", "hard_skills"), ("sql", "python")
)

TOP_SKILL_RULES = f"""
WITH r AS (
  SELECT 'hard' AS kind, * FROM ({HARD_SKILL_RULES})
  UNION ALL
  SELECT 'soft', * FROM ({SOFT_SKILL_RULES})
), ranked AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY kind ORDER BY confidence DESC, count DESC, array_to_string(antecedent, ',') ASC, consequent ASC
         ) AS INTEGER) AS rank
  FROM r
)
SELECT kind, rank, antecedent, consequent, count, support, confidence, lift FROM ranked WHERE rank <= 3
"""


# Frequent hard-skill sets per country (support at least 0.005), grown one item
# at a time in item order; a candidate is counted over the baskets holding its
# last item.
FREQUENT_SKILL_ITEMSETS = """
WITH RECURSIVE b AS (
  SELECT row_number() OVER () AS bid, country,
         CASE WHEN hard_skills IS NULL THEN CAST([] AS VARCHAR[])
              ELSE list_distinct(CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END) END AS items
  FROM (SELECT country, hard_skills, regexp_split_to_array(trim(hard_skills, ' '), '[ ,]') AS p
        FROM vacancies WHERE country IS NOT NULL)
  WHERE hard_skills IS NULL OR trim(hard_skills, ' ') <> ''
), n AS (SELECT country, count(*) AS n FROM b GROUP BY country),
one AS (
  SELECT b.bid, b.country, unnest(b.items) AS item FROM b
), f1 AS (
  SELECT one.country, one.item, count(*) AS c FROM one GROUP BY one.country, one.item
  HAVING count(*) / (SELECT n.n FROM n WHERE n.country = one.country) >= 0.005
), sets AS (
  SELECT country, [item] AS itemset, c AS baskets FROM f1
  UNION ALL
  SELECT cand.country, cand.itemset, count(*) AS baskets
  FROM (
    SELECT s.country, list_append(s.itemset, f1.item) AS itemset
    FROM sets s JOIN f1 ON f1.country = s.country AND f1.item > s.itemset[-1]
  ) cand
  JOIN one ON one.country = cand.country AND one.item = cand.itemset[-1]
  JOIN b ON b.bid = one.bid AND list_has_all(b.items, cand.itemset)
  GROUP BY cand.country, cand.itemset
  HAVING count(*) / (SELECT n.n FROM n WHERE n.country = cand.country) >= 0.005
)
SELECT s.country, s.itemset, CAST(len(s.itemset) AS INTEGER) AS size, s.baskets, s.baskets / n.n AS support
FROM sets s JOIN n USING (country)
"""

# Location quotient of every hard skill per state against its country.
STATE_SKILL_SPECIALISATION = """
WITH m AS (
  SELECT country, state, unnest(string_split(hard_skills, ' ')) AS skill
  FROM vacancies
  WHERE country IS NOT NULL AND state IS NOT NULL AND hard_skills IS NOT NULL AND hard_skills <> 'NA'
), p AS (SELECT country, state, skill, count(*) AS mentions FROM m GROUP BY ALL)
SELECT country, state, skill, mentions,
       (mentions / sum(mentions) OVER (PARTITION BY country, state))
       / (sum(mentions) OVER (PARTITION BY country, skill) / sum(mentions) OVER (PARTITION BY country)) AS quotient
FROM p
"""
