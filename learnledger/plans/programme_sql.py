"""Reference SQL (DuckDB dialect) for the programme reports, used to test the Spark jobs.

Each statement reads the source tables registered as views under their own names and
states the report as its definition reads: the ledger counts enrollment rows, claims,
sections and contents per key and multiplies the summed learning time by them, and
rounding is spelled out in integer arithmetic where exact decimal rounding is asked for.
"""

from __future__ import annotations

# Unicode white space removed from both ends of an e-mail (the 29 code points of
# Python's str.isspace), as a DuckDB string literal.
_WS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)"
    "||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)"
    "||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)


def clean_email_sql(expr: str) -> str:
    """DuckDB expression for the cleaned e-mail."""
    return f"lower(trim({expr}, {_WS}))"


SPONSORED_CODES_SQL = "('UPSKILL24', 'UPSKILL24BR', 'UPSKILL24X')"
STAFF_SUFFIX = "@learnhub.example"
BUDGET = 94572100

DISTINCT_PROGRESS_CTE = """
distinct_progress AS (
    SELECT serial, any_value(user_serial) AS user_serial, any_value(course_serial) AS course_serial,
           any_value(course_content_serial) AS course_content_serial,
           any_value(created_at) AS created_at, any_value(updated_at) AS updated_at,
           any_value(progress_percentage) AS progress_percentage,
           any_value(progress_duration) AS progress_duration,
           any_value(CASE WHEN isnan(score) THEN NULL ELSE score END) AS score
    FROM course_user_progress GROUP BY serial
)"""

LEDGER_CTE = f"""{DISTINCT_PROGRESS_CTE},
settled AS (
    SELECT tx.serial AS transaction_id, tx.created_at AS enroll_date, tx.user_serial, tx.course_serial,
           tx.voucher_serial, vo.code AS voucher
    FROM transactions tx JOIN vouchers vo ON vo.serial = tx.voucher_serial
    WHERE tx.status = 'SUCCEEDED' AND tx.invoice_id IS NOT NULL AND vo.code IN {SPONSORED_CODES_SQL}
),
flag_counts AS (
    SELECT user_serial, course_serial, is_accomplished, COUNT(*) AS e FROM course_users GROUP BY ALL
),
pair_activity AS (
    SELECT user_serial, course_serial, MIN(created_at) AS first_at, MAX(updated_at) AS last_at,
           SUM(progress_percentage) AS pct_sum, COUNT(progress_percentage) AS pct_n,
           SUM(progress_duration) AS seconds, MAX(score) AS best
    FROM distinct_progress GROUP BY ALL
),
claim_counts AS (SELECT user_serial, voucher_serial, COUNT(*) AS n FROM voucher_claims GROUP BY ALL),
section_counts AS (SELECT course_serial, COUNT(*) AS n FROM course_sections GROUP BY ALL),
content_info AS (
    SELECT course_serial, COUNT(*) AS n, bool_or(contains(lower(title), 'pre')) AS has_pre,
           bool_or(contains(lower(title), 'post')) AS has_post
    FROM course_contents GROUP BY ALL
),
quiz_sums AS (
    SELECT user_serial, course_serial, SUM(is_correct) AS total FROM course_user_quiz_answers GROUP BY ALL
),
ledger AS (
    SELECT CAST(s.transaction_id AS BIGINT) AS transaction_id, CAST(f.is_accomplished AS INTEGER) AS is_accomplished,
           CAST(s.enroll_date AS TIMESTAMP) AS enroll_date, usr.full_name AS name, usr.phone_number, usr.email,
           crs.title, cat.name AS category_name, s.voucher, CAST(crs.price_normal AS BIGINT) AS price,
           CAST(CASE WHEN f.e IS NOT NULL THEN a.first_at END AS TIMESTAMP) AS created_at,
           CAST(CASE WHEN f.e IS NOT NULL THEN a.last_at END AS TIMESTAMP) AS updated_at,
           CASE WHEN f.e IS NOT NULL AND a.pct_n > 0 THEN
               CAST((20 * a.pct_sum + a.pct_n) // (2 * a.pct_n) AS BIGINT) / 10.0 END AS progress,
           CAST(CASE WHEN f.e IS NOT NULL THEN a.seconds * f.e * greatest(1, coalesce(cl.n, 0))
                * greatest(1, coalesce(sc.n, 0)) * greatest(1, coalesce(ci.n, 0)) END AS DOUBLE) AS duration,
           CAST(CASE WHEN usr.serial IS NOT NULL AND crs.serial IS NOT NULL THEN q.total END AS BIGINT)
               AS total_correct_answers,
           CASE WHEN f.is_accomplished = 1 THEN 'Finished' ELSE 'In Progress' END AS status,
           CAST(CASE WHEN f.e IS NOT NULL AND ci.has_pre THEN a.best END AS DOUBLE) AS pre_test,
           CAST(CASE WHEN f.e IS NOT NULL AND ci.has_post THEN a.best END AS DOUBLE) AS post_test
    FROM settled s
    LEFT JOIN users usr ON usr.serial = s.user_serial
    LEFT JOIN courses crs ON crs.serial = s.course_serial
    LEFT JOIN categories cat ON cat.serial = crs.category_serial
    LEFT JOIN flag_counts f ON f.user_serial = s.user_serial AND f.course_serial = s.course_serial
    LEFT JOIN pair_activity a ON a.user_serial = s.user_serial AND a.course_serial = s.course_serial
    LEFT JOIN claim_counts cl ON cl.user_serial = usr.serial AND cl.voucher_serial = s.voucher_serial
    LEFT JOIN section_counts sc ON sc.course_serial = crs.serial
    LEFT JOIN content_info ci ON ci.course_serial = crs.serial
    LEFT JOIN quiz_sums q ON q.user_serial = usr.serial AND q.course_serial = crs.serial
)"""

_LEDGER_CLEAN = clean_email_sql("email")
_ROSTER_CLEAN = clean_email_sql("email")

COMBINED_CTE = f"""{LEDGER_CTE},
ledger_side AS (
    SELECT * REPLACE ({_LEDGER_CLEAN} AS email) FROM ledger
    WHERE NOT coalesce(ends_with({_LEDGER_CLEAN}, '{STAFF_SUFFIX}'), false)
),
roster_side AS (
    SELECT {_ROSTER_CLEAN} AS email, region, work_unit, employee_no, position FROM roster
    WHERE NOT coalesce(ends_with({_ROSTER_CLEAN}, '{STAFF_SUFFIX}'), false)
),
combined AS (
    SELECT l.transaction_id, l.is_accomplished, l.enroll_date, l.name, l.phone_number,
           coalesce(l.email, r.email) AS email, l.title, l.category_name, l.voucher, l.price,
           l.created_at, l.updated_at, l.progress, l.duration, l.total_correct_answers, l.status,
           l.pre_test, l.post_test, r.region, r.work_unit, r.employee_no, r.position
    FROM ledger_side l FULL OUTER JOIN roster_side r ON l.email IS NOT DISTINCT FROM r.email
)"""

FILTERED_CTE = f"""{COMBINED_CTE},
filtered AS (
    SELECT * FROM combined
    WHERE enroll_date IS NULL
       OR enroll_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-12-31 00:00:00'
)"""

ENROLLMENT_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

COMBINED_TABLE_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined"

FILTERED_LISTING_SQL = f"WITH {FILTERED_CTE} SELECT * FROM filtered"

NAME_SEARCH_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined WHERE regexp_matches(name, 'ka', 'i')"

PROGRESS_DETAIL_SQL = f"""WITH {FILTERED_CTE}
SELECT name, email, work_unit, title, updated_at, status, enroll_date, voucher
FROM filtered WHERE title IS NOT NULL"""

FILTER_OPTIONS_SQL = f"""WITH {COMBINED_CTE}
SELECT * FROM (
    SELECT DISTINCT 'region' AS field, region AS value FROM combined WHERE region IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'category' AS field, category_name AS value FROM combined WHERE category_name IS NOT NULL
) ORDER BY field, value"""

KPI_SUMMARY_CTE = f"""{FILTERED_CTE},
figures AS (
    SELECT
        (SELECT COUNT(DISTINCT email) FROM filtered) AS headcount,
        (SELECT COUNT(DISTINCT email) FROM filtered WHERE transaction_id IS NOT NULL) AS enrolled,
        (SELECT SUM(CAST(round(progress * 10) AS BIGINT)) FROM filtered) AS progress_tenths,
        (SELECT COUNT(progress) FROM filtered) AS progress_rows,
        (SELECT SUM(CAST(round(duration * 10) AS BIGINT)) FROM filtered) AS duration_tenths,
        (SELECT COUNT(voucher) FROM filtered) AS vouchers,
        (SELECT SUM(price) FROM combined) AS spend
),
kpi AS (
    SELECT CAST(headcount AS BIGINT) AS headcount, CAST(enrolled AS BIGINT) AS enrolled,
           CASE WHEN headcount > 0 THEN CAST(enrolled AS DOUBLE) / headcount * 100 ELSE 0.0 END AS enrollment_pct,
           CASE WHEN progress_rows > 0 THEN CAST(progress_tenths AS DOUBLE) / CAST(progress_rows * 10 AS DOUBLE) END
               AS average_progress,
           CAST(coalesce(duration_tenths, 0) AS DOUBLE) / 36000.0 AS learning_hours,
           CAST(vouchers AS BIGINT) AS vouchers_redeemed,
           CAST(coalesce(spend, 0) AS BIGINT) AS spend,
           CAST({BUDGET} - coalesce(spend, 0) AS BIGINT) AS remaining_budget
    FROM figures
)"""

KPI_SUMMARY_SQL = f"WITH {KPI_SUMMARY_CTE} SELECT * FROM kpi"

KPI_LABELS_SQL = f"""WITH {KPI_SUMMARY_CTE}
SELECT format('{{:,}}', headcount) AS headcount_label,
       format('{{:,}}', enrolled) AS enrolled_label,
       printf('%.2f', enrollment_pct) || '%' AS enrollment_label,
       printf('%.2f', average_progress) || '%' AS progress_label,
       format('{{:,.2f}}', learning_hours) AS hours_label,
       format('{{:,}}', vouchers_redeemed) AS vouchers_label,
       'Rp ' || format('{{:,}}', spend) AS spend_label,
       'Rp ' || format('{{:,}}', remaining_budget) AS remaining_label
FROM kpi"""


def _compact_label_sql(amount: str) -> str:
    return (
        f"CASE WHEN {amount} >= 1000000 THEN printf('%.1f', {amount} / 1000000.0) || ' juta' "
        f"WHEN {amount} >= 1000 THEN printf('%.1f', {amount} / 1000.0) || ' ribu' "
        f"ELSE CAST({amount} AS VARCHAR) END"
    )


SPEND_TREND_WEEKLY_SQL = f"""WITH {FILTERED_CTE},
weeks AS (
    SELECT CAST(date_trunc('week', enroll_date) AS DATE) AS period_start,
           CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend
    FROM filtered WHERE enroll_date IS NOT NULL GROUP BY 1
)
SELECT period_start, strftime(period_start, '%Y-%m-%d') || '/' || strftime(period_start + 6, '%Y-%m-%d') AS period,
       spend, {_compact_label_sql('spend')} AS label
FROM weeks ORDER BY period_start"""

SPEND_TREND_MONTHLY_SQL = f"""WITH {FILTERED_CTE},
months AS (
    SELECT CAST(date_trunc('month', enroll_date) AS DATE) AS period_start,
           CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend
    FROM filtered WHERE enroll_date IS NOT NULL GROUP BY 1
)
SELECT period_start, strftime(period_start, '%Y-%m') AS period, spend, {_compact_label_sql('spend')} AS label
FROM months ORDER BY period_start"""

REGION_ADOPTION_SQL = f"""WITH {FILTERED_CTE},
per_region AS (
    SELECT region, COUNT(DISTINCT email) AS headcount,
           COUNT(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN email END) AS enrolled,
           COUNT(DISTINCT CASE WHEN progress = 100.0 THEN email END) AS completed
    FROM filtered WHERE region IS NOT NULL GROUP BY region
)
SELECT CAST(row_number() OVER (ORDER BY headcount DESC, region) AS INTEGER) AS rank, region,
       CAST(headcount AS BIGINT) AS headcount, CAST(enrolled AS BIGINT) AS enrolled,
       CAST(completed AS BIGINT) AS completed,
       CASE WHEN headcount > 0 THEN round_even(CAST(enrolled AS DOUBLE) / headcount * 100, 0) / 100 END AS adoption
FROM per_region ORDER BY headcount DESC, region LIMIT 20"""

TOP_TITLES_SQL = f"""WITH {FILTERED_CTE},
per_title AS (SELECT title, COUNT(DISTINCT email) AS learners FROM filtered WHERE title IS NOT NULL GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY learners DESC, title) AS INTEGER) AS rank, title,
       CAST(learners AS BIGINT) AS learners
FROM per_title ORDER BY learners DESC, title LIMIT 10"""

TOP_CATEGORIES_SQL = f"""WITH {FILTERED_CTE},
per_category AS (
    SELECT category_name, COUNT(DISTINCT email) AS learners FROM filtered
    WHERE category_name IS NOT NULL GROUP BY category_name
)
SELECT CAST(row_number() OVER (ORDER BY learners DESC, category_name) AS INTEGER) AS rank, category_name,
       CAST(learners AS BIGINT) AS learners
FROM per_category ORDER BY learners DESC, category_name LIMIT 10"""

TITLES_BY_SPEND_SQL = f"""WITH {FILTERED_CTE},
per_title AS (
    SELECT title, COUNT(DISTINCT email) AS learners,
           CASE WHEN COUNT(price) > 0 THEN CAST(SUM(price) AS DOUBLE) / COUNT(price) END AS mean_price,
           CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend
    FROM filtered WHERE title IS NOT NULL GROUP BY title
)
SELECT CAST(row_number() OVER (ORDER BY title) AS INTEGER) AS ordinal, title,
       CAST(learners AS BIGINT) AS learners, mean_price, spend
FROM per_title ORDER BY spend DESC, title"""

TOP_LEARNERS_SQL = f"""WITH {FILTERED_CTE},
per_learner AS (
    SELECT name, region, COUNT(title) AS titles, COUNT(*) FILTER (WHERE progress = 100.0) AS completed
    FROM filtered WHERE name IS NOT NULL AND region IS NOT NULL GROUP BY name, region
)
SELECT CAST(row_number() OVER (ORDER BY completed DESC, name, region) AS INTEGER) AS rank, name, region,
       CAST(titles AS BIGINT) AS titles, CAST(completed AS BIGINT) AS completed
FROM per_learner ORDER BY completed DESC, name, region LIMIT 10"""

LEARNERS_BY_KEY_SQL = f"""WITH {FILTERED_CTE}
SELECT 'title' AS dimension, title AS value, CAST(COUNT(DISTINCT email) AS BIGINT) AS learners
FROM filtered WHERE title IS NOT NULL GROUP BY title
UNION ALL
SELECT 'category', category_name, CAST(COUNT(DISTINCT email) AS BIGINT)
FROM filtered WHERE category_name IS NOT NULL GROUP BY category_name
UNION ALL
SELECT 'region', region, CAST(COUNT(DISTINCT email) AS BIGINT)
FROM filtered WHERE region IS NOT NULL GROUP BY region"""

LEARNER_SCORECARD_SQL = f"""WITH {COMBINED_CTE}
SELECT email, CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS transactions,
       CAST(COUNT(DISTINCT CASE WHEN progress = 100.0 THEN transaction_id END) AS BIGINT) AS completed,
       CASE WHEN COUNT(progress) > 0 THEN
           CAST(SUM(CAST(round(progress * 10) AS BIGINT)) AS DOUBLE) / CAST(COUNT(progress) * 10 AS DOUBLE) END
           AS avg_progress,
       CAST(coalesce(SUM(CAST(round(duration * 10) AS BIGINT)), 0) AS DOUBLE) / 36000.0 AS learning_hours,
       CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend,
       MAX(updated_at) AS last_activity
FROM combined
WHERE email IS NOT NULL AND email <> '' AND transaction_id IS NOT NULL
GROUP BY email"""

WORK_UNIT_ADOPTION_SQL = f"""WITH {COMBINED_CTE},
per_unit AS (
    SELECT work_unit, COUNT(DISTINCT email) AS headcount,
           COUNT(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN email END) AS enrolled,
           COUNT(DISTINCT CASE WHEN progress = 100.0 THEN email END) AS completed
    FROM combined WHERE work_unit IS NOT NULL GROUP BY work_unit
)
SELECT work_unit, CAST(headcount AS BIGINT) AS headcount, CAST(enrolled AS BIGINT) AS enrolled,
       CAST(completed AS BIGINT) AS completed,
       CASE WHEN headcount > 0 THEN round_even(CAST(enrolled AS DOUBLE) / headcount * 100, 0) / 100 END AS adoption
FROM per_unit"""

REGION_CATEGORY_MATRIX_SQL = f"""WITH {COMBINED_CTE}
SELECT region, category_name, CAST(COUNT(DISTINCT email) AS BIGINT) AS learners,
       CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS transactions,
       CAST(COUNT(DISTINCT CASE WHEN progress = 100.0 THEN email END) AS BIGINT) AS completed
FROM combined WHERE region IS NOT NULL AND category_name IS NOT NULL
GROUP BY region, category_name"""

REGION_MONTHLY_FUNNEL_SQL = f"""WITH {COMBINED_CTE}
SELECT region, CAST(date_trunc('month', enroll_date) AS DATE) AS month,
       CAST(COUNT(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN email END) AS BIGINT) AS enrolled,
       CAST(COUNT(DISTINCT CASE WHEN progress = 100.0 THEN email END) AS BIGINT) AS completed,
       CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend
FROM combined WHERE region IS NOT NULL AND enroll_date IS NOT NULL
GROUP BY region, month"""

LEARNERS_OFF_ROSTER_SQL = f"""WITH {COMBINED_CTE}
SELECT email, CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS transactions,
       CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend
FROM ledger_side l
WHERE email IS NOT NULL AND transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster_side r WHERE r.email = l.email)
GROUP BY email"""

CUMULATIVE_BUDGET_BURN_CTE = f"""{COMBINED_CTE},
daily AS (
    SELECT CAST(enroll_date AS DATE) AS day, CAST(SUM(price) AS BIGINT) AS spend
    FROM combined WHERE enroll_date IS NOT NULL AND price IS NOT NULL GROUP BY 1
),
burn AS (
    SELECT day, spend,
           CAST(SUM(spend) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
               AS cumulative_spend
    FROM daily
)"""

CUMULATIVE_BUDGET_BURN_SQL = f"""WITH {CUMULATIVE_BUDGET_BURN_CTE}
SELECT day, spend, cumulative_spend, CAST({BUDGET} - cumulative_spend AS BIGINT) AS remaining_budget FROM burn"""

BUDGET_EXHAUSTION_DATE_SQL = f"""WITH {CUMULATIVE_BUDGET_BURN_CTE}
SELECT (SELECT MIN(day) FROM burn WHERE cumulative_spend >= {BUDGET}) AS exhausted_on,
       (SELECT arg_min(cumulative_spend, day) FROM burn WHERE cumulative_spend >= {BUDGET}) AS cumulative_spend,
       CAST(coalesce((SELECT arg_max(cumulative_spend, day) FROM burn), 0) AS BIGINT) AS total_spend"""

ROSTER_RECONCILIATION_COUNTS_SQL = f"""WITH {COMBINED_CTE}
SELECT
    CAST((SELECT COUNT(*) FROM ledger_side l JOIN roster_side r ON l.email IS NOT DISTINCT FROM r.email) AS BIGINT)
        AS matched_rows,
    CAST((SELECT COUNT(*) FROM ledger_side l
          WHERE NOT EXISTS (SELECT 1 FROM roster_side r WHERE l.email IS NOT DISTINCT FROM r.email)) AS BIGINT)
        AS ledger_only_rows,
    CAST((SELECT COUNT(*) FROM roster_side r
          WHERE NOT EXISTS (SELECT 1 FROM ledger_side l WHERE l.email IS NOT DISTINCT FROM r.email)) AS BIGINT)
        AS roster_only_rows,
    CAST((SELECT COUNT(*) FROM combined WHERE email IS NULL) AS BIGINT) AS null_email_rows,
    CAST((SELECT COUNT(*) FROM combined WHERE email = '') AS BIGINT) AS blank_email_rows"""

SETTLED_TRANSACTIONS_SQL = """SELECT * FROM transactions WHERE status = 'SUCCEEDED' AND invoice_id IS NOT NULL"""

SPONSORED_TRANSACTIONS_SQL = f"""SELECT t.serial, t.created_at, t.user_serial, t.course_serial, t.voucher_serial, v.code
FROM transactions t JOIN vouchers v ON t.voucher_serial = v.serial
WHERE t.status = 'SUCCEEDED' AND t.invoice_id IS NOT NULL AND v.code IN {SPONSORED_CODES_SQL}"""

ROSTER_CLEAN_SQL = f"""SELECT {_ROSTER_CLEAN} AS email, employee_no, region, work_unit, position FROM roster
WHERE NOT coalesce(ends_with({_ROSTER_CLEAN}, '{STAFF_SUFFIX}'), false)"""

DURATION_FANOUT_AUDIT_SQL = f"""WITH {LEDGER_CTE},
factors AS (
    SELECT s.transaction_id, f.is_accomplished,
           CASE WHEN f.e IS NOT NULL THEN a.seconds END AS true_seconds,
           f.e * greatest(1, coalesce(cl.n, 0)) * greatest(1, coalesce(sc.n, 0)) * greatest(1, coalesce(ci.n, 0))
               AS factor
    FROM settled s
    LEFT JOIN users usr ON usr.serial = s.user_serial
    LEFT JOIN courses crs ON crs.serial = s.course_serial
    LEFT JOIN flag_counts f ON f.user_serial = s.user_serial AND f.course_serial = s.course_serial
    LEFT JOIN pair_activity a ON a.user_serial = s.user_serial AND a.course_serial = s.course_serial
    LEFT JOIN claim_counts cl ON cl.user_serial = usr.serial AND cl.voucher_serial = s.voucher_serial
    LEFT JOIN section_counts sc ON sc.course_serial = crs.serial
    LEFT JOIN content_info ci ON ci.course_serial = crs.serial
)
SELECT CAST(transaction_id AS BIGINT) AS transaction_id, CAST(is_accomplished AS INTEGER) AS is_accomplished,
       CAST(true_seconds AS BIGINT) AS true_seconds, CAST(factor AS BIGINT) AS factor,
       CAST(true_seconds * factor AS DOUBLE) AS ledger_duration
FROM factors"""

BUDGET_BY_REGION_SQL = f"""WITH {COMBINED_CTE},
sums AS (
    SELECT region, amount AS allocated, 0 AS spend FROM region_budgets
    UNION ALL SELECT region, 0, price FROM combined
),
regions AS (
    SELECT region, CAST(coalesce(SUM(allocated), 0) AS BIGINT) AS allocated, CAST(coalesce(SUM(spend), 0) AS BIGINT) AS spend
    FROM sums WHERE region IS NOT NULL GROUP BY region
)
SELECT *, allocated - spend AS remaining, CASE WHEN allocated > 0 THEN spend / allocated * 100 END AS used_pct FROM regions"""

ROSTER_REGION_TRANSFERS_SQL = f"""WITH listed AS ({ROSTER_CLEAN_SQL})
SELECT * FROM listed JOIN (SELECT email, COUNT(DISTINCT region) AS region_count FROM listed GROUP BY email) USING (email)
WHERE email <> '' AND region_count > 1"""

EXACT_LEARNERS_BY_REGION_SQL = f"""WITH {COMBINED_CTE}
SELECT region, COUNT(DISTINCT email) AS learners FROM combined
WHERE region IS NOT NULL AND email IS NOT NULL AND transaction_id IS NOT NULL GROUP BY region"""
