"""DuckDB statements of what the table, function and rule jobs return, used to test them."""

def _rounded(fn: str) -> str:
    branches = " ".join(f"WHEN {k} THEN {fn}(balance::DECIMAL(38,18), {k})::DECIMAL(38,18)" for k in range(-6, 10))
    return f"""
SELECT row_id, CASE WHEN balance IS NULL THEN 0::DECIMAL(38,18)
                    WHEN ccy_digits IS NULL THEN NULL
                    ELSE CASE ccy_digits {branches} END END AS rounded
FROM accounts
"""


# Balance rounded half up to ccy_digits places (NULL balance gives 0).
ROUND_DECIMAL_SQL = _rounded("round")

# Balance rounded half to even to ccy_digits places (NULL balance gives 0).
BROUND_DECIMAL_SQL = _rounded("round_even")

# Both roundings as called from SQL.
SQL_FUNCTIONS_SQL = f"""
SELECT r.row_id, r.rounded AS r_up, e.rounded AS r_even
FROM ({ROUND_DECIMAL_SQL}) r JOIN ({BROUND_DECIMAL_SQL}) e USING (row_id)
"""

# Ids from row_id order.
GENERATE_ID_SQL = """
SELECT row_id, ((1793491200000 - 1288834974657) * 4194304 + row_number() OVER (ORDER BY row_id) - 1)::VARCHAR AS gen_id
FROM accounts
"""

# Upper-case MD5 digests.
FINGERPRINT_COLUMNS_SQL = """
SELECT row_id, upper(md5(holder)) AS holder_md5, upper(md5(acct_no)) AS acct_md5 FROM accounts
"""

# Largest level per branch.
GROUP_MAX_SQL = "SELECT branch, max(level) AS max_level FROM accounts GROUP BY branch"

# Each account with its branch's largest level; a NULL branch joins nothing.
LEFT_JOIN_AGGREGATE_SQL = """
SELECT a.row_id, a.branch, a.level, g.m AS branch_max_level
FROM accounts a LEFT JOIN (SELECT branch, max(level) AS m FROM accounts GROUP BY branch) g ON a.branch = g.branch
"""

# Level 4 or more in Zürich.
SQL_FILTER_SQL = "SELECT row_id, acct_no, level FROM accounts WHERE level >= 4 AND city = 'Zürich'"

# The replaced view: level 5 only.
REPLACE_VIEW_SQL = "SELECT row_id, acct_no, level FROM accounts WHERE level = 5"

# NULL, blank and empty flags.
EMPTY_FILTER_SQL = """
SELECT row_id, coalesce(regexp_full_match(holder, '[\\x00-\\x20]*'), true) AS holder_empty,
       coalesce(regexp_full_match(city, '[\\x00-\\x20]*'), true) AS city_empty,
       coalesce(len(labels) = 0, true) AS labels_empty
FROM accounts
"""

# Cities in a list, ignoring case.
IN_IGNORE_CASE_FILTER_SQL = """
SELECT row_id, city FROM accounts WHERE lower(city) IN (lower('zürich'), lower('XIAMEN'), lower('Kraków'))
"""

_TAGS = """list_sort(list_filter([
    CASE WHEN contains(j, '孕') OR contains(j, '宝宝') OR contains(j, '育儿') THEN '母婴' END,
    CASE WHEN contains(j, '四级') OR contains(j, '六级') OR contains(j, '大学') THEN '大学生' END], lambda x: x IS NOT NULL))"""

# Tags per app list row.
TAG_USERS_SQL = f"""
SELECT uid, updated_at, CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE {_TAGS} END AS tags
FROM (SELECT uid, updated_at, array_to_string(list_transform(apps, lambda x: coalesce(x, 'null')), ',') AS j
      FROM app_lists)
"""

# Users per tag from their latest lists.
TAG_COUNTS_SQL = f"""
WITH t AS ({TAG_USERS_SQL}),
latest AS (SELECT * FROM t WHERE (uid, updated_at) IN (SELECT (uid, max(updated_at)) FROM t GROUP BY uid))
SELECT tag, count(DISTINCT uid)::BIGINT AS users FROM (SELECT uid, unnest(tags) AS tag FROM latest) GROUP BY tag
"""
