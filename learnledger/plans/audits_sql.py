"""Reference SQL (DuckDB dialect) for the audits, stated row by row as their definitions read."""

from __future__ import annotations

from learnledger.plans.analyses_sql import ENROLLMENT_PROGRESS_CTE
from learnledger.plans.programme_sql import (
    COMBINED_CTE, LEDGER_CTE, SPONSORED_TRANSACTIONS_SQL, STAFF_SUFFIX, clean_email_sql,
)

QUIZ_QUESTION_QUALITY_SQL = """
WITH counted AS (
    SELECT user_serial, course_serial, question_serial, CASE WHEN is_correct = 1 THEN 1 ELSE 0 END AS ok
    FROM course_user_quiz_answers WHERE is_correct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_serial, course_serial, question_serial ORDER BY answered_at, serial) = 1
),
others AS (
    SELECT a.user_serial, a.course_serial, a.question_serial, avg(b.ok) AS rest
    FROM counted a JOIN counted b ON a.user_serial = b.user_serial AND a.course_serial = b.course_serial
        AND a.question_serial <> b.question_serial
    GROUP BY ALL
)
SELECT course_serial, question_serial, COUNT(*) AS learners, avg(ok) AS right_share,
       avg(rest) FILTER (WHERE ok = 1) AS rest_right, avg(rest) FILTER (WHERE ok = 0) AS rest_wrong
FROM counted LEFT JOIN others USING (user_serial, course_serial, question_serial)
GROUP BY course_serial, question_serial"""

SPONSORSHIP_AUDIT_SQL = f"""
WITH bought AS ({SPONSORED_TRANSACTIONS_SQL}),
placed AS (SELECT *, row_number() OVER (PARTITION BY voucher_serial ORDER BY created_at, serial) AS place FROM bought),
judged AS (
    SELECT p.serial, p.created_at, p.user_serial, p.course_serial, p.code, c.price_normal AS price,
        {clean_email_sql("u.email")} AS mail, p.place > v.quota AS over_quota,
        p.created_at < v.created_at OR p.created_at > v.valid_until AS outside
    FROM placed p JOIN vouchers v ON v.serial = p.voucher_serial
    LEFT JOIN users u ON u.serial = p.user_serial LEFT JOIN courses c ON c.serial = p.course_serial
)
SELECT serial, created_at, user_serial, course_serial, code, price, list_filter([
    CASE WHEN coalesce(mail, '') = '' OR mail NOT IN (
        SELECT {clean_email_sql("email")} FROM roster WHERE email IS NOT NULL) THEN 'off_roster' END,
    CASE WHEN outside THEN 'outside_validity' END, CASE WHEN over_quota THEN 'over_quota' END,
    CASE WHEN ends_with(mail, '{STAFF_SUFFIX}') THEN 'staff' END], lambda x: x IS NOT NULL) AS breaches
FROM judged WHERE len(breaches) > 0"""

REPORTED_SPEND_BRIDGE_SQL = f"""
WITH {COMBINED_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, is_accomplished) AS copy FROM combined WHERE transaction_id IS NOT NULL
),
labelled AS (
    SELECT price, CASE
        WHEN copy > 1 AND coalesce(email, '') = '' THEN 'blank_emails' WHEN copy > 1 THEN 'roster_repeats'
        WHEN row_number() OVER (PARTITION BY transaction_id, copy) > 1 THEN 'completion_flags' ELSE 'purchases' END AS step
    FROM numbered
),
steps AS (
    SELECT step, price FROM labelled UNION ALL SELECT 'reported', price FROM labelled
)
SELECT step, COUNT(s.step) AS row_count, CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend
FROM (VALUES ('purchases'), ('completion_flags'), ('roster_repeats'), ('blank_emails'), ('reported')) names(step)
LEFT JOIN steps s USING (step) GROUP BY step"""

OUTREACH_SUGGESTIONS_SQL = f"""
WITH {COMBINED_CTE},
people AS (
    SELECT DISTINCT {clean_email_sql("email")} AS mail, region, position FROM roster
    WHERE {clean_email_sql("email")} <> '' AND NOT ends_with({clean_email_sql("email")}, '{STAFF_SUFFIX}')
        AND {clean_email_sql("email")} NOT IN (SELECT {clean_email_sql("email")} FROM ledger WHERE email IS NOT NULL)
),
taken AS (
    SELECT region, position, title, COUNT(DISTINCT email) AS learners FROM combined
    WHERE transaction_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT email) > 0
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY region, position ORDER BY learners DESC, title) AS INTEGER) AS rank FROM taken
)
SELECT mail AS email, p.region, p.position, rank, title, learners
FROM people p JOIN ranked r ON p.region IS NOT DISTINCT FROM r.region AND p.position IS NOT DISTINCT FROM r.position
WHERE rank <= 3"""

LEARNING_GAIN_BY_COURSE_SQL = """
WITH named AS (SELECT *, regexp_replace(lower(title), '[^a-z]', '', 'g') AS letters FROM course_contents),
best AS (
    SELECT n.course_serial, p.user_serial,
        max(score) FILTER (WHERE contains(letters, 'pretest')) AS pre, max(score) FILTER (WHERE contains(letters, 'posttest')) AS post
    FROM course_user_progress p JOIN named n ON n.serial = p.course_content_serial
    WHERE NOT isnan(score) AND contains(letters, 'pretest') <> contains(letters, 'posttest') GROUP BY ALL
)
SELECT b.course_serial, any_value(c.title) AS title, COUNT(*) AS learners, avg(pre) AS mean_pre, avg(post) AS mean_post,
       COUNT(*) FILTER (WHERE post > pre) AS improved, COUNT(*) FILTER (WHERE post < pre) AS declined
FROM best b LEFT JOIN courses c ON c.serial = b.course_serial WHERE pre IS NOT NULL AND post IS NOT NULL GROUP BY b.course_serial"""

MANDATORY_TRAINING_COMPLIANCE_SQL = f"""
WITH staff AS (SELECT *, {clean_email_sql("email")} AS mail FROM roster),
accounts AS (SELECT serial, {clean_email_sql("email")} AS mail FROM users),
seen AS (
    SELECT a.mail, max(p.updated_at) AS last_activity, bool_or(c.is_accomplished = 1) AS done, count(c.serial) AS enrollments
    FROM accounts a LEFT JOIN course_users c ON c.user_serial = a.serial AND c.course_serial = 1001
    LEFT JOIN course_user_progress p ON p.user_serial = a.serial AND p.course_serial = 1001 GROUP BY a.mail
)
SELECT s.mail AS email, CASE WHEN any_value(done) THEN 'finished' WHEN any_value(last_activity) IS NOT NULL THEN 'started'
        WHEN any_value(enrollments) > 0 THEN 'enrolled' WHEN count(seen.mail) > 0 THEN 'not_enrolled' ELSE 'no_account' END AS status,
    any_value(last_activity) AS last_activity,
    coalesce(list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)), []) AS regions,
    coalesce(list_sort(list(DISTINCT work_unit) FILTER (WHERE work_unit IS NOT NULL)), []) AS work_units
FROM staff s LEFT JOIN seen ON seen.mail = s.mail
WHERE s.mail <> '' AND NOT ends_with(s.mail, '{STAFF_SUFFIX}') GROUP BY s.mail"""

COMPLETION_CURVE_SQL = f"""
WITH {ENROLLMENT_PROGRESS_CTE},
ends AS (
    SELECT user_serial, course_serial, max(updated_at) AS finish FROM distinct_progress JOIN enrollment_progress USING (user_serial, course_serial)
    WHERE progress = 100.0 GROUP BY ALL HAVING max(updated_at) <= TIMESTAMP '2026-12-01'
),
observed AS (
    SELECT course_serial, finish IS NOT NULL AS done, CAST(greatest(0, floor(
        (epoch_us(coalesce(finish, TIMESTAMP '2026-12-01')) - epoch_us(start)) / 86400000000.0)) AS INTEGER) AS days
    FROM (SELECT user_serial, course_serial, min(created_at) AS start FROM course_users GROUP BY ALL) LEFT JOIN ends USING (user_serial, course_serial)
    WHERE start <= TIMESTAMP '2026-12-01'
),
steps AS (SELECT course_serial, days, count(*) AS finished FROM observed WHERE done GROUP BY ALL),
risks AS (
    SELECT s.course_serial, s.days, count(*) AS at_risk, any_value(s.finished) AS finished
    FROM steps s JOIN observed o ON o.course_serial = s.course_serial AND o.days >= s.days GROUP BY ALL
)
SELECT r.course_serial, r.days, any_value(r.at_risk) AS at_risk, any_value(r.finished) AS finished,
       1 - product(1 - b.finished / b.at_risk) AS finished_share
FROM risks r JOIN risks b ON b.course_serial = r.course_serial AND b.days <= r.days GROUP BY r.course_serial, r.days"""

COMPLETION_PACE_SQL = f"""
WITH {ENROLLMENT_PROGRESS_CTE},
timed AS (
    SELECT *, median(progress_duration) OVER (PARTITION BY course_content_serial) AS usual FROM distinct_progress
    WHERE progress_percentage = 100 AND course_content_serial IS NOT NULL AND progress_duration IS NOT NULL
)
SELECT e.user_serial, e.course_serial, count(t.serial) AS items, CAST(coalesce(sum(t.progress_duration), 0) AS BIGINT) AS seconds,
       coalesce(sum(t.usual), 0.0) AS usual_seconds, sum(t.progress_duration) / nullif(sum(t.usual), 0) AS pace
FROM enrollment_progress e LEFT JOIN timed t USING (user_serial, course_serial) WHERE progress = 100.0 GROUP BY ALL"""


ROSTER_HISTORY_SQL = f"""
SELECT DISTINCT {clean_email_sql("email")} AS email, employee_no, region, work_unit, position,
       TIMESTAMP '2026-12-01' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM roster WHERE NOT coalesce(ends_with({clean_email_sql("email")}, '{STAFF_SUFFIX}'), false)"""

EXPIRED_ACCOUNT_ERASURE_SQL = """
WITH traces AS (
    SELECT serial AS user_serial, created_at AS t, 'users' AS kind FROM users
    UNION ALL SELECT user_serial, greatest(created_at, updated_at), 'transactions' FROM transactions
    UNION ALL SELECT user_serial, claimed_at, 'claims' FROM voucher_claims
    UNION ALL SELECT user_serial, greatest(created_at, updated_at), 'enrollments' FROM course_users
    UNION ALL SELECT user_serial, greatest(created_at, updated_at), 'progress' FROM course_user_progress
    UNION ALL SELECT user_serial, answered_at, 'answers' FROM course_user_quiz_answers
)
SELECT user_serial, CAST(max(t) AS TIMESTAMP) AS last_used, count(*) FILTER (WHERE kind = 'transactions') AS transactions,
       count(*) FILTER (WHERE kind = 'claims') AS claims, count(*) FILTER (WHERE kind = 'enrollments') AS enrollments,
       count(*) FILTER (WHERE kind = 'progress') AS progress_rows, count(*) FILTER (WHERE kind = 'answers') AS quiz_answers
FROM traces WHERE user_serial IN (SELECT serial FROM users) GROUP BY user_serial HAVING max(t) < TIMESTAMP '2024-12-01'"""
