"""Reference SQL (DuckDB dialect) for the exact parts of the sketch and graph jobs."""

from __future__ import annotations

from learnledger.plans.programme_sql import DISTINCT_PROGRESS_CTE

APPROX_TOP_COURSES_SQL = f"""WITH {DISTINCT_PROGRESS_CTE}
SELECT course_serial, CAST(COUNT(*) AS BIGINT) AS rows_estimate FROM distinct_progress
GROUP BY course_serial ORDER BY rows_estimate DESC, course_serial LIMIT 20"""

COURSE_CO_ENROLLMENT_SQL = """WITH taken AS (SELECT DISTINCT user_serial, course_serial FROM course_users),
per_course AS (SELECT course_serial, COUNT(*) AS n FROM taken GROUP BY 1),
everyone AS (SELECT COUNT(DISTINCT user_serial) AS all_users FROM taken),
pairs AS (
    SELECT a.course_serial AS course_a, b.course_serial AS course_b, COUNT(*) AS users_both
    FROM taken a JOIN taken b ON a.user_serial = b.user_serial AND a.course_serial <> b.course_serial
    GROUP BY 1, 2 HAVING COUNT(*) >= 5
)
SELECT p.course_a, p.course_b, CAST(p.users_both AS BIGINT) AS users_both, CAST(ca.n AS BIGINT) AS users_a,
       CAST(p.users_both AS DOUBLE) / CAST(ca.n AS DOUBLE) AS confidence,
       (CAST(p.users_both AS DOUBLE) / CAST(ca.n AS DOUBLE)) / (CAST(cb.n AS DOUBLE) / CAST(e.all_users AS DOUBLE))
           AS lift
FROM pairs p JOIN per_course ca ON ca.course_serial = p.course_a
JOIN per_course cb ON cb.course_serial = p.course_b, everyone e"""
