"""DuckDB statements of what the customer jobs return, used to test them."""

from sluice.plans.ingest_sql import OP_LOG_SQL

_OPERATIONS = f"""
ops AS (SELECT *, trim(op_source, ' ') AS customer FROM ({OP_LOG_SQL}) WHERE trim(op_source, ' ') != ''),
lines AS (SELECT DISTINCT ON (partition, "offset") * FROM messages WHERE topic = 'app_log'),
logins AS (SELECT regexp_extract(value, 'user ([^ ]+) login ok', 1) AS customer FROM lines),
failed AS (SELECT *, regexp_extract(value, 'payment_failed for ([^ ]+) code=', 1) AS customer FROM lines)"""

CUSTOMER_PROFILE_SQL = f"""
WITH {_OPERATIONS},
names AS (SELECT customer FROM ops UNION SELECT customer FROM logins WHERE customer != ''
          UNION SELECT customer FROM failed WHERE customer != '')
SELECT customer, (SELECT count(*) FROM ops o WHERE o.customer = n.customer),
       (SELECT min(op_time) FROM ops o WHERE o.customer = n.customer), (SELECT max(op_time) FROM ops o WHERE o.customer = n.customer),
       (SELECT count(DISTINCT op_time::DATE) FROM ops o WHERE o.customer = n.customer), t.op_type,
       (SELECT count(*) FROM logins o WHERE o.customer = n.customer), (SELECT count(*) FROM failed o WHERE o.customer = n.customer)
FROM names n LEFT JOIN (
  SELECT customer, op_type FROM ops WHERE op_type != '' GROUP BY customer, op_type
  QUALIFY row_number() OVER (PARTITION BY customer ORDER BY count(*) DESC, op_type) = 1) t USING (customer)
"""

CUSTOMER_SESSIONS_SQL = f"""
WITH {_OPERATIONS},
marked AS (SELECT *, coalesce(op_time - lag(op_time) OVER w > INTERVAL 30 MINUTE, true) AS opens
           FROM ops WHERE op_time IS NOT NULL WINDOW w AS (PARTITION BY customer ORDER BY op_time)),
placed AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer ORDER BY op_time) AS visit FROM marked)
SELECT customer, min(op_time), max(op_time), count(*), coalesce(list_sort(list(DISTINCT op_type) FILTER (op_type IS NOT NULL)), [])
FROM placed GROUP BY customer, visit
"""

PAYMENT_FOLLOWUP_SQL = f"""
WITH {_OPERATIONS},
next AS (SELECT f.partition, f."offset", f.customer, f.ts, min(o.op_time) AS at
         FROM failed f LEFT JOIN ops o ON o.customer = f.customer AND o.op_time > f.ts WHERE f.customer != '' GROUP BY ALL)
SELECT n.*, (SELECT min(op_type) FROM ops o WHERE o.customer = n.customer AND o.op_time = n.at) FROM next n
"""

ACCOUNT_HISTORY_SQL = """
WITH latest AS (
  SELECT * FROM account_changes WHERE op IN ('insert', 'update', 'replace', 'delete')
  QUALIFY row_number() OVER (PARTITION BY acct_no, ts ORDER BY seq DESC, change_id DESC) = 1),
states AS (SELECT acct_no, ts, op = 'delete' AS gone, CASE WHEN op != 'delete' THEN (branch, holder, level, city) END AS s,
                  branch, holder, level, city FROM latest),
turns AS (SELECT * FROM states WINDOW w AS (PARTITION BY acct_no ORDER BY ts)
          QUALIFY lag(ts) OVER w IS NULL OR gone IS DISTINCT FROM lag(gone) OVER w OR s IS DISTINCT FROM lag(s) OVER w),
ends AS (SELECT *, lead(ts) OVER (PARTITION BY acct_no ORDER BY ts) AS until FROM turns)
SELECT acct_no, branch, holder, level, city, ts, until FROM ends WHERE NOT gone
"""
