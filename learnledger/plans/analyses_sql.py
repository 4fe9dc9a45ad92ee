"""Reference SQL (DuckDB dialect) for the source analyses, used to test the Spark jobs."""

from __future__ import annotations

from learnledger.plans.programme_sql import (
    DISTINCT_PROGRESS_CTE, LEDGER_CTE, SPONSORED_CODES_SQL, STAFF_SUFFIX, clean_email_sql,
)

_RATIO = "CASE WHEN {d} > 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"

QUIZ_TOTALS_SQL = """SELECT user_serial, course_serial, CAST(COUNT(*) AS BIGINT) AS answers,
       CAST(COUNT(is_correct) AS BIGINT) AS answered, CAST(SUM(is_correct) AS BIGINT) AS total_correct
FROM course_user_quiz_answers GROUP BY user_serial, course_serial"""

ACTIVITY_SPAN_SQL = f"""WITH {DISTINCT_PROGRESS_CTE}
SELECT user_serial, course_serial, MIN(created_at) AS first_activity, MAX(updated_at) AS last_activity,
       CAST(COUNT(DISTINCT serial) AS BIGINT) AS content_rows
FROM distinct_progress GROUP BY user_serial, course_serial"""

_PROGRESS_1DP = ("CAST((20 * SUM(progress_percentage) + COUNT(progress_percentage)) "
                 "// (2 * COUNT(progress_percentage)) AS BIGINT) / 10.0")

ENROLLMENT_PROGRESS_CTE = f"""{DISTINCT_PROGRESS_CTE},
enrollment_progress AS (
    SELECT user_serial, course_serial, {_PROGRESS_1DP} AS progress
    FROM distinct_progress GROUP BY user_serial, course_serial
)"""

ENROLLMENT_PROGRESS_SQL = f"""WITH {ENROLLMENT_PROGRESS_CTE}
SELECT user_serial, course_serial, progress, coalesce(progress = 100.0, false) AS complete FROM enrollment_progress"""

TRUE_LEARNING_DURATION_SQL = f"""WITH {DISTINCT_PROGRESS_CTE}
SELECT user_serial, course_serial, CAST(SUM(progress_duration) AS BIGINT) AS seconds,
       CAST(SUM(progress_duration) AS DOUBLE) / 3600.0 AS hours
FROM distinct_progress GROUP BY user_serial, course_serial"""

ASSESSMENT_SCORES_SQL = f"""WITH {DISTINCT_PROGRESS_CTE},
best AS (SELECT user_serial, course_serial, MAX(score) AS best FROM distinct_progress GROUP BY ALL),
flags AS (
    SELECT course_serial, bool_or(contains(lower(title), 'pre')) AS has_pre,
           bool_or(contains(lower(title), 'post')) AS has_post
    FROM course_contents GROUP BY course_serial
)
SELECT b.user_serial, b.course_serial,
       CASE WHEN coalesce(f.has_pre, false) THEN b.best END AS pre_test,
       CASE WHEN coalesce(f.has_post, false) THEN b.best END AS post_test
FROM best b LEFT JOIN flags f ON b.course_serial = f.course_serial"""

LATEST_PROGRESS_SQL = """SELECT serial, user_serial, course_serial, course_content_serial, created_at, updated_at,
       progress_percentage, progress_duration, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_serial, course_serial, course_content_serial
                                 ORDER BY updated_at DESC, serial DESC) AS rn
    FROM course_user_progress
) WHERE rn = 1"""

WEEKLY_ACTIVE_LEARNERS_SQL = f"""WITH {DISTINCT_PROGRESS_CTE}
SELECT CAST(date_trunc('week', updated_at) AS DATE) AS week_start,
       CAST(COUNT(DISTINCT user_serial) AS BIGINT) AS active_learners,
       CAST(COUNT(DISTINCT course_serial) AS BIGINT) AS active_courses,
       CAST(coalesce(SUM(progress_duration), 0) AS BIGINT) AS seconds
FROM distinct_progress GROUP BY 1"""

LEARNER_ACTIVITY_STREAKS_SQL = """WITH weeks AS (
    SELECT DISTINCT user_serial, CAST(date_trunc('week', updated_at) AS DATE) AS week FROM course_user_progress
),
islands AS (
    SELECT user_serial, week,
           (week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY user_serial ORDER BY week) AS island
    FROM weeks
),
runs AS (SELECT user_serial, island, COUNT(*) AS length, MIN(week) AS start FROM islands GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_serial ORDER BY length DESC, start) AS rn,
           SUM(length) OVER (PARTITION BY user_serial) AS active_weeks
    FROM runs
)
SELECT user_serial, CAST(length AS INTEGER) AS longest_streak, start AS streak_start,
       CAST(active_weeks AS BIGINT) AS active_weeks
FROM ranked WHERE rn = 1"""

ENROLLMENT_COHORT_RETENTION_SQL = """WITH cohorts AS (
    SELECT user_serial, CAST(date_trunc('month', MIN(created_at)) AS DATE) AS cohort FROM course_users GROUP BY 1
),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
last AS (SELECT CAST(date_trunc('month', MAX(updated_at)) AS DATE) AS last_month FROM course_user_progress),
grid AS (
    SELECT s.cohort, s.cohort_size, k.offset_months
    FROM sizes s, last l,
         LATERAL (SELECT unnest(range(0, date_diff('month', s.cohort, l.last_month) + 1)) AS offset_months) k
),
active AS (
    SELECT DISTINCT user_serial, CAST(date_trunc('month', updated_at) AS DATE) AS month FROM course_user_progress
),
hits AS (
    SELECT c.cohort, date_diff('month', c.cohort, a.month) AS offset_months, COUNT(*) AS active
    FROM active a JOIN cohorts c USING (user_serial) GROUP BY ALL
)
SELECT g.cohort, CAST(g.offset_months AS INTEGER) AS offset_months, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(h.active, 0) AS BIGINT) AS active,
       CAST(coalesce(h.active, 0) AS DOUBLE) / CAST(g.cohort_size AS DOUBLE) AS retention
FROM grid g LEFT JOIN hits h ON g.cohort = h.cohort AND g.offset_months = h.offset_months"""

CONTENT_DROPOFF_SQL = f"""WITH {DISTINCT_PROGRESS_CTE},
per_item AS (
    SELECT course_content_serial, COUNT(DISTINCT user_serial) AS reached,
           COUNT(DISTINCT CASE WHEN progress_percentage = 100 THEN user_serial END) AS finished
    FROM distinct_progress WHERE course_content_serial IS NOT NULL GROUP BY 1
)
SELECT c.course_serial, c.serial AS content_serial,
       CAST(row_number() OVER (PARTITION BY c.course_serial ORDER BY c.serial) AS INTEGER) AS item_order, c.title,
       CAST(coalesce(p.reached, 0) AS BIGINT) AS reached, CAST(coalesce(p.finished, 0) AS BIGINT) AS finished
FROM course_contents c LEFT JOIN per_item p ON p.course_content_serial = c.serial"""

QUIZ_ACCURACY_BY_COURSE_SQL = f"""SELECT q.course_serial, any_value(c.title) AS title,
       CAST(COUNT(q.is_correct) AS BIGINT) AS answered,
       CAST(COUNT(*) FILTER (WHERE q.is_correct = 1) AS BIGINT) AS correct,
       {_RATIO.format(n="COUNT(*) FILTER (WHERE q.is_correct = 1)", d="COUNT(q.is_correct)")} AS accuracy,
       CAST(COUNT(DISTINCT q.user_serial) AS BIGINT) AS learners
FROM course_user_quiz_answers q LEFT JOIN courses c ON c.serial = q.course_serial
GROUP BY q.course_serial"""

QUIZ_ACCURACY_BY_LEARNER_SQL = f"""SELECT user_serial, CAST(COUNT(is_correct) AS BIGINT) AS answered,
       CAST(COUNT(*) FILTER (WHERE is_correct = 1) AS BIGINT) AS correct,
       {_RATIO.format(n="COUNT(*) FILTER (WHERE is_correct = 1)", d="COUNT(is_correct)")} AS accuracy,
       CAST(COUNT(DISTINCT course_serial) AS BIGINT) AS courses,
       CAST(COUNT(DISTINCT (course_serial, question_serial)) AS BIGINT) AS questions
FROM course_user_quiz_answers GROUP BY user_serial"""

COURSE_COMPLETION_RATES_SQL = f"""WITH {ENROLLMENT_PROGRESS_CTE},
per_course AS (
    SELECT course_serial, COUNT(DISTINCT user_serial) AS enrolled,
           COUNT(DISTINCT CASE WHEN is_accomplished = 1 THEN user_serial END) AS finished
    FROM course_users GROUP BY 1
),
complete AS (
    SELECT course_serial, COUNT(DISTINCT user_serial) AS progress_complete
    FROM enrollment_progress WHERE progress = 100.0 GROUP BY 1
)
SELECT c.serial AS course_serial, c.title, CAST(coalesce(p.enrolled, 0) AS BIGINT) AS enrolled,
       CAST(coalesce(p.finished, 0) AS BIGINT) AS finished,
       CAST(coalesce(k.progress_complete, 0) AS BIGINT) AS progress_complete,
       {_RATIO.format(n="coalesce(p.finished, 0)", d="coalesce(p.enrolled, 0)")} AS completion_rate
FROM courses c LEFT JOIN per_course p ON p.course_serial = c.serial
LEFT JOIN complete k ON k.course_serial = c.serial"""

_SETTLED = "t.status = 'SUCCEEDED' AND t.invoice_id IS NOT NULL"

VOUCHER_USAGE_SQL = f"""WITH claim_stats AS (
    SELECT voucher_serial, COUNT(*) AS claims, COUNT(DISTINCT user_serial) AS claimants
    FROM voucher_claims GROUP BY 1
),
purchase_stats AS (
    SELECT t.voucher_serial, COUNT(*) AS purchases, COUNT(DISTINCT t.user_serial) AS buyers,
           SUM(c.price_normal) AS spend
    FROM transactions t LEFT JOIN courses c ON c.serial = t.course_serial
    WHERE {_SETTLED} GROUP BY 1
)
SELECT v.serial AS voucher_serial, v.code, CAST(coalesce(cs.claims, 0) AS BIGINT) AS claims,
       CAST(coalesce(cs.claimants, 0) AS BIGINT) AS claimants,
       CAST(coalesce(ps.purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(ps.buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(ps.spend, 0) AS BIGINT) AS spend,
       CASE WHEN v.quota > 0 THEN CAST(coalesce(ps.purchases, 0) AS DOUBLE) / CAST(v.quota AS DOUBLE) * 100 END
           AS quota_used_pct
FROM vouchers v LEFT JOIN claim_stats cs ON cs.voucher_serial = v.serial
LEFT JOIN purchase_stats ps ON ps.voucher_serial = v.serial"""

CLAIMS_WITHOUT_PURCHASE_SQL = f"""SELECT vc.user_serial, vc.voucher_serial, any_value(v.code) AS code,
       CAST(COUNT(*) AS BIGINT) AS claims, MIN(vc.claimed_at) AS first_claimed_at
FROM voucher_claims vc LEFT JOIN vouchers v ON v.serial = vc.voucher_serial
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE {_SETTLED}
                  AND t.user_serial = vc.user_serial AND t.voucher_serial = vc.voucher_serial)
GROUP BY vc.user_serial, vc.voucher_serial"""

PURCHASES_WITHOUT_CLAIM_SQL = f"""SELECT t.serial, t.user_serial, t.voucher_serial, v.code, t.created_at
FROM transactions t JOIN vouchers v ON v.serial = t.voucher_serial
WHERE {_SETTLED} AND v.code IN {SPONSORED_CODES_SQL}
  AND NOT EXISTS (SELECT 1 FROM voucher_claims vc
                  WHERE vc.user_serial = t.user_serial AND vc.voucher_serial = t.voucher_serial)"""

REPEAT_PURCHASES_SQL = f"""SELECT t.user_serial, t.course_serial, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE {_SETTLED}) AS BIGINT) AS succeeded,
       list_sort(list_distinct(list(t.status))) AS statuses, MIN(t.created_at) AS first_at,
       MAX(t.created_at) AS last_at
FROM transactions t WHERE t.user_serial IS NOT NULL
GROUP BY t.user_serial, t.course_serial HAVING COUNT(*) >= 2"""

PAYMENT_OUTCOMES_MONTHLY_SQL = """SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(COUNT(*) FILTER (WHERE status = 'PENDING') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE status = 'EXPIRED') AS BIGINT) AS expired,
       CAST(COUNT(*) FILTER (WHERE status = 'REFUNDED') AS BIGINT) AS refunded,
       CAST(COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN
            ('SUCCEEDED', 'PENDING', 'FAILED', 'EXPIRED', 'REFUNDED')) AS BIGINT) AS other,
       CAST(COUNT(*) FILTER (WHERE status IN ('FAILED', 'EXPIRED')) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)
           AS failure_rate
FROM transactions GROUP BY 1"""

CATEGORY_SPEND_MONTHLY_SQL = f"""WITH {LEDGER_CTE}
SELECT category_name, CAST(date_trunc('month', enroll_date) AS DATE) AS month,
       CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend,
       CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS transactions
FROM ledger WHERE enroll_date IS NOT NULL GROUP BY 1, 2"""

STATUS_DISAGREEMENT_SQL = f"""WITH {LEDGER_CTE}
SELECT transaction_id, is_accomplished, status, progress,
       CASE WHEN status = 'Finished' THEN 'flag_only' ELSE 'progress_only' END AS kind
FROM ledger WHERE (status = 'Finished') <> coalesce(progress = 100.0, false)"""

_TX_ONE = """SELECT transaction_id, any_value(title) AS title, any_value(enroll_date) AS enroll_date,
           any_value(created_at) AS created_at, any_value(updated_at) AS updated_at FROM ledger {where}
    GROUP BY transaction_id"""

TIME_TO_FIRST_ACTIVITY_SQL = f"""WITH {LEDGER_CTE},
tx AS ({_TX_ONE.format(where="")}),
gaps AS (
    SELECT title, epoch_us(created_at) - epoch_us(enroll_date) AS gap FROM tx
    WHERE title IS NOT NULL AND enroll_date IS NOT NULL AND created_at IS NOT NULL
)
SELECT title, CAST(COUNT(*) AS BIGINT) AS starts,
       CAST(SUM(gap) AS DOUBLE) / (COUNT(*) * 86400000000.0) AS avg_days,
       CAST(MAX(gap) AS DOUBLE) / 86400000000.0 AS max_days
FROM gaps GROUP BY title"""

TIME_TO_COMPLETION_SQL = f"""WITH {LEDGER_CTE},
tx AS ({_TX_ONE.format(where="WHERE progress = 100.0")}),
gaps AS (
    SELECT title, epoch_us(updated_at) - epoch_us(enroll_date) AS gap FROM tx
    WHERE title IS NOT NULL AND enroll_date IS NOT NULL AND updated_at IS NOT NULL
)
SELECT title, CAST(COUNT(*) AS BIGINT) AS completions,
       CAST(SUM(gap) AS DOUBLE) / (COUNT(*) * 86400000000.0) AS avg_days,
       CAST(quantile_cont(gap, 0.5) AS DOUBLE) / 86400000000.0 AS median_days
FROM gaps GROUP BY title"""

STALLED_ENROLLMENTS_SQL = f"""WITH {LEDGER_CTE}
SELECT transaction_id, is_accomplished, email, title, progress, updated_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(updated_at)) / 86400000000.0) AS INTEGER)
           AS idle_days_actual
FROM ledger
WHERE status = 'In Progress' AND (progress IS NULL OR progress < 100.0)
  AND (updated_at IS NULL OR updated_at < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY)"""

_CLEAN = clean_email_sql("email")

EMPLOYEES_NOT_ENROLLED_SQL = f"""WITH {LEDGER_CTE}
SELECT {_CLEAN} AS email, employee_no, region, work_unit, position FROM roster r
WHERE {_CLEAN} IS NOT NULL AND {_CLEAN} <> '' AND NOT ends_with({_CLEAN}, '{STAFF_SUFFIX}')
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE {clean_email_sql("l.email")} = {clean_email_sql("r.email")})"""

_REFERENCES = (
    ("transactions", "user_serial", "users", "serial"),
    ("voucher_claims", "user_serial", "users", "serial"),
    ("course_users", "user_serial", "users", "serial"),
    ("course_user_progress", "user_serial", "users", "serial"),
    ("course_user_quiz_answers", "user_serial", "users", "serial"),
    ("transactions", "course_serial", "courses", "serial"),
    ("course_users", "course_serial", "courses", "serial"),
    ("course_user_progress", "course_serial", "courses", "serial"),
    ("course_user_quiz_answers", "course_serial", "courses", "serial"),
    ("transactions", "voucher_serial", "vouchers", "serial"),
    ("voucher_claims", "voucher_serial", "vouchers", "serial"),
    ("courses", "category_serial", "categories", "serial"),
    ("course_user_progress", "course_content_serial", "course_contents", "serial"),
)

DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}.{c}' AS source, '{t}.{k}' AS target, CAST(COUNT(*) AS BIGINT) AS dangling_rows,
       CAST(COUNT(DISTINCT x.{c}) AS BIGINT) AS dangling_values
FROM {s} x WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} y WHERE y.{k} = x.{c})"""
    for s, c, t, k in _REFERENCES
)

DUPLICATE_ROSTER_EMAILS_SQL = f"""WITH r AS (SELECT {_CLEAN} AS email, region FROM roster)
SELECT email, CAST(COUNT(*) AS BIGINT) AS rows,
       coalesce(list_sort(list_distinct(list(region) FILTER (WHERE region IS NOT NULL))), []::VARCHAR[]) AS regions,
       len(coalesce(list_distinct(list(region) FILTER (WHERE region IS NOT NULL)), [])) > 1 AS conflicting
FROM r WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING COUNT(*) >= 2"""

SHARED_EMAIL_ACCOUNTS_SQL = f"""WITH u AS (SELECT {_CLEAN} AS email, serial FROM users)
SELECT email, CAST(COUNT(*) AS BIGINT) AS accounts, list_sort(list(serial)) AS user_serials
FROM u WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING COUNT(*) >= 2"""

DUPLICATE_ENROLLMENTS_SQL = """SELECT user_serial, course_serial, CAST(COUNT(*) AS BIGINT) AS rows,
       list_sort(list(serial)) AS serials,
       CAST(coalesce(list_sort(list_distinct(list(is_accomplished) FILTER (WHERE is_accomplished IS NOT NULL))), [])
            AS INTEGER[]) AS flags,
       bool_or(is_accomplished IS NULL) AS has_null_flag
FROM course_users GROUP BY user_serial, course_serial HAVING COUNT(*) >= 2"""

COURSE_CATALOGUE_HEALTH_SQL = """WITH shared AS (
    SELECT title, COUNT(*) AS same FROM courses WHERE title IS NOT NULL GROUP BY title
),
flags AS (
    SELECT c.serial AS course_serial, c.title,
           list_sort(list_filter([
               CASE WHEN c.category_serial IS NOT NULL AND k.serial IS NULL THEN 'missing_category' END,
               CASE WHEN c.category_serial IS NULL THEN 'no_category' END,
               CASE WHEN c.title IS NULL THEN 'null_title' END,
               CASE WHEN c.title <> trim(c.title) THEN 'padded_title' END,
               CASE WHEN c.price_normal IS NULL THEN 'null_price' END,
               CASE WHEN c.price_normal = 0 THEN 'zero_price' END,
               CASE WHEN s.same > 1 THEN 'shared_title' END
           ], lambda x: x IS NOT NULL)) AS issues
    FROM courses c LEFT JOIN categories k ON k.serial = c.category_serial
    LEFT JOIN shared s ON s.title = c.title
)
SELECT course_serial, title, issues FROM flags WHERE len(issues) > 0"""

CLAIM_TO_PURCHASE_LATENCY_SQL = """WITH first_claim AS (
    SELECT user_serial, voucher_serial, MIN(claimed_at) AS claimed FROM voucher_claims GROUP BY ALL
),
first_buy AS (
    SELECT user_serial, voucher_serial, MIN(created_at) AS bought FROM transactions
    WHERE status = 'SUCCEEDED' AND invoice_id IS NOT NULL AND user_serial IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT c.voucher_serial, epoch_us(b.bought) - epoch_us(c.claimed) AS gap
    FROM first_claim c JOIN first_buy b USING (user_serial, voucher_serial) WHERE c.claimed IS NOT NULL
)
SELECT p.voucher_serial, any_value(v.code) AS code, CAST(COUNT(*) AS BIGINT) AS pairs,
       CAST(SUM(p.gap) AS DOUBLE) / (COUNT(*) * 86400000000.0) AS avg_days,
       CAST(quantile_cont(p.gap, 0.5) AS DOUBLE) / 86400000000.0 AS median_days
FROM pairs p LEFT JOIN vouchers v ON v.serial = p.voucher_serial GROUP BY p.voucher_serial"""

ENROLLMENTS_OUTSIDE_PROGRAMME_SQL = f"""SELECT cu.serial, cu.user_serial, cu.course_serial, cu.is_accomplished, cu.created_at
FROM course_users cu
WHERE NOT EXISTS (
    SELECT 1 FROM transactions t JOIN vouchers v ON v.serial = t.voucher_serial
    WHERE t.status = 'SUCCEEDED' AND t.invoice_id IS NOT NULL AND v.code IN {SPONSORED_CODES_SQL}
      AND t.user_serial = cu.user_serial AND t.course_serial = cu.course_serial
)"""
