"""DuckDB statements of what the keyed-change jobs return, used to test them."""

# Update changes: latest per null-safe key sets level and city; new keys inserted.
UPSERT_SET_SQL = """
WITH c AS (
  SELECT acct_no, branch, arg_max_null(level, (seq, change_id)) AS level, arg_max_null(city, (seq, change_id)) AS city
  FROM (SELECT DISTINCT * FROM account_changes WHERE op = 'update') GROUP BY acct_no, branch)
SELECT a.row_id, a.acct_no, a.branch, a.holder,
       CASE WHEN c.acct_no IS NOT NULL THEN c.level ELSE a.level END AS level,
       CASE WHEN c.acct_no IS NOT NULL THEN c.city ELSE a.city END AS city
FROM accounts a LEFT JOIN c ON a.acct_no = c.acct_no AND a.branch IS NOT DISTINCT FROM c.branch
UNION ALL
SELECT NULL::BIGINT, c.acct_no, c.branch, NULL, c.level, c.city FROM c
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.acct_no = c.acct_no
                  AND a.branch IS NOT DISTINCT FROM c.branch)
"""

# Accounts whose composite key occurs among the changes.
KEY_LOOKUP_SQL = """
SELECT row_id, acct_no, branch FROM accounts a
WHERE EXISTS (SELECT 1 FROM account_changes c WHERE c.acct_no = a.acct_no
              AND c.branch IS NOT DISTINCT FROM a.branch)
"""

# Latest replace change per acct_no replaces every account row with that acct_no.
COLLECTION_SAVE_SQL = """
WITH s AS (
  SELECT acct_no, arg_max_null(branch, (seq, change_id)) AS branch, arg_max_null(holder, (seq, change_id)) AS holder,
         arg_max_null(level, (seq, change_id)) AS level, arg_max_null(city, (seq, change_id)) AS city,
         arg_max_null(labels, (seq, change_id)) AS labels
  FROM account_changes WHERE op = 'replace' GROUP BY acct_no)
SELECT row_id, acct_no, branch, holder, level, city, labels FROM accounts
WHERE acct_no NOT IN (SELECT acct_no FROM s)
UNION ALL
SELECT NULL::BIGINT, acct_no, branch, holder, level, city, labels FROM s
"""

# Push changes append their labels, in (seq, change_id) order, to matching accounts.
ARRAY_PUSH_SQL = """
WITH p AS (
  SELECT acct_no, branch, flatten(list(coalesce(labels, []::VARCHAR[]) ORDER BY seq, change_id)) AS pushed
  FROM (SELECT DISTINCT * FROM account_changes WHERE op = 'push') GROUP BY acct_no, branch)
SELECT a.row_id, a.acct_no, a.branch,
       CASE WHEN p.acct_no IS NOT NULL THEN list_concat(coalesce(a.labels, []::VARCHAR[]), p.pushed)
            ELSE a.labels END AS labels
FROM accounts a LEFT JOIN p ON a.acct_no = p.acct_no AND a.branch IS NOT DISTINCT FROM p.branch
"""
