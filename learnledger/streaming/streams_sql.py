"""Reference SQL (DuckDB dialect) for the final results of the streams."""

from __future__ import annotations

from learnledger.plans.analyses_sql import LATEST_PROGRESS_SQL
from learnledger.plans.programme_sql import BUDGET, DISTINCT_PROGRESS_CTE, SPONSORED_CODES_SQL, SPONSORED_TRANSACTIONS_SQL

_PURCHASES = f"""purchases AS (
    SELECT CAST(t.created_at AS DATE) AS day, t.serial, t.created_at, t.user_serial, c.price_normal AS price
    FROM transactions t JOIN vouchers v ON v.serial = t.voucher_serial
    LEFT JOIN courses c ON c.serial = t.course_serial
    WHERE t.status = 'SUCCEEDED' AND t.invoice_id IS NOT NULL AND v.code IN {SPONSORED_CODES_SQL}
)"""

STREAM_DAILY_SPONSORED_SQL = f"""WITH {_PURCHASES}
SELECT day, CAST(COUNT(*) AS BIGINT) AS purchases, CAST(COUNT(DISTINCT user_serial) AS BIGINT) AS buyers,
       CAST(coalesce(SUM(price), 0) AS BIGINT) AS spend
FROM purchases GROUP BY day"""

STREAM_BUDGET_ALERTS_SQL = f"""WITH {_PURCHASES},
running AS (
    SELECT created_at, serial,
           SUM(coalesce(price, 0)) OVER (ORDER BY created_at, serial ROWS UNBOUNDED PRECEDING) AS cumulative_spend
    FROM purchases
),
thresholds AS (SELECT unnest([0.5, 0.75, 0.9, 1.0]) AS threshold)
SELECT CAST(th.threshold AS DOUBLE) AS threshold,
       arg_min(r.created_at, (r.created_at, r.serial)) AS crossed_at,
       CAST(arg_min(r.serial, (r.created_at, r.serial)) AS BIGINT) AS transaction_id,
       CAST(arg_min(r.cumulative_spend, (r.created_at, r.serial)) AS BIGINT) AS cumulative_spend
FROM thresholds th JOIN running r ON r.cumulative_spend >= th.threshold * {BUDGET}
GROUP BY th.threshold"""

STREAM_PROGRESS_LATEST_SQL = LATEST_PROGRESS_SQL

STREAM_WEEKLY_ACTIVE_SQL = f"""WITH {DISTINCT_PROGRESS_CTE}
SELECT CAST(date_trunc('week', updated_at) AS DATE) AS week_start,
       CAST(COUNT(DISTINCT user_serial) AS BIGINT) AS active_learners,
       CAST(coalesce(SUM(progress_duration), 0) AS BIGINT) AS seconds
FROM distinct_progress GROUP BY 1"""

STREAM_START_REMINDERS_SQL = f"""
WITH bought AS ({SPONSORED_TRANSACTIONS_SQL})
SELECT b.serial, b.user_serial, b.course_serial, u.email, c.title, CAST(b.created_at + INTERVAL 14 DAY AS TIMESTAMP) AS due_at
FROM bought b LEFT JOIN users u ON u.serial = b.user_serial LEFT JOIN courses c ON c.serial = b.course_serial
WHERE b.user_serial IS NOT NULL AND b.created_at + INTERVAL 14 DAY <= (SELECT max(created_at) FROM transactions)
    AND NOT EXISTS (SELECT 1 FROM course_user_progress p WHERE p.user_serial = b.user_serial AND p.course_serial = b.course_serial
        AND p.created_at <= b.created_at + INTERVAL 14 DAY)"""
