"""DuckDB statements of what the keyed-store jobs return, used to test them."""

# Hashes under the users table prefix.
KEYED_TABLE_SCAN_SQL = """
SELECT substr(key, 7) AS name, max(CASE WHEN field = 'age' THEN value END) AS age,
       max(CASE WHEN field = 'sex' THEN value END) AS sex
FROM keyed_values WHERE kind = 'hash' AND starts_with(key, 'users:') GROUP BY key
"""

# Hashes matching person:* with the suffix as id.
HASHES_TO_TABLE_SQL = """
SELECT substr(key, 8) AS _id, max(CASE WHEN field = 'name' THEN value END) AS name,
       max(CASE WHEN field = 'age' THEN value END) AS age, max(CASE WHEN field = 'city' THEN value END) AS city
FROM keyed_values WHERE kind = 'hash' AND starts_with(key, 'person:') GROUP BY key
"""

# Scored members of rank:g* sorted sets.
KEYED_MEMBERS_SCAN_SQL = """
SELECT DISTINCT key, field AS member, score FROM keyed_values
WHERE kind = 'zset' AND key GLOB 'rank:g*'
"""

# Keys of two glob selections.
KEY_PATTERN_FILTER_SQL = """
SELECT DISTINCT 'seen' AS selection, key FROM keyed_values WHERE key GLOB 'seen:2026-11-0[1-3]'
UNION ALL
SELECT DISTINCT 'rank', key FROM keyed_values WHERE key GLOB 'rank:*' AND kind = 'zset'
"""

# Members of rank:global scored 1000 to 2000.
SCORE_RANGE_SQL = """
SELECT DISTINCT field AS member, score FROM keyed_values
WHERE key = 'rank:global' AND kind = 'zset' AND score BETWEEN 1000 AND 2000
"""

# The last ten members of each sorted set.
RANK_RANGE_SQL = """
SELECT key, member, score, rank FROM (
  SELECT key, member, score, (row_number() OVER (PARTITION BY key ORDER BY score, member) - 1)::BIGINT AS rank,
         count(*) OVER (PARTITION BY key) AS n
  FROM (SELECT DISTINCT key, field AS member, score FROM keyed_values WHERE kind = 'zset'))
WHERE rank >= n - 10
"""

# Each list cut to its 100 newest items.
CAPPED_LIST_SQL = """
SELECT key, pos, value FROM (
  SELECT key, pos, value, row_number() OVER (PARTITION BY key ORDER BY pos DESC) AS r
  FROM (SELECT DISTINCT key, pos, value FROM keyed_values WHERE kind = 'list'))
WHERE r <= 100
"""

# The seen set of 2026-11-07 plus that day's message keys.
SET_ADD_SQL = """
SELECT 'seen:2026-11-07' AS key, member FROM (
  SELECT field AS member FROM keyed_values WHERE key = 'seen:2026-11-07' AND kind = 'set'
  UNION
  SELECT key FROM messages WHERE key IS NOT NULL
    AND ts >= TIMESTAMPTZ '2026-11-07 00:00:00+00' AND ts < TIMESTAMPTZ '2026-11-08 00:00:00+00')
"""

# Items alive at 2026-11-08 00:00 UTC, with their expiry time.
EXPIRE_ROWS_SQL = """
SELECT key, kind, field, pos, value, score, expires_at FROM (
  SELECT *, CASE WHEN ttl >= 1 THEN written_at + to_seconds(ttl) END AS expires_at FROM keyed_values)
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-11-08 00:00:00+00'
"""

# Accounts keyed by acct_no, latest updated_at (then row_id) winning.
KEYED_TABLE_WRITE_SQL = """
SELECT 'acct:' || acct_no AS key, acct_no, arg_max_null(holder, (updated_at, row_id)) AS holder,
       arg_max_null(level, (updated_at, row_id)) AS level, arg_max_null(city, (updated_at, row_id)) AS city
FROM accounts GROUP BY acct_no
"""

# The last city written per account hash.
KEYED_PUT_SQL = """
SELECT 'acct:' || acct_no AS key, 'city' AS field, arg_max_null(city, (seq, change_id)) AS value
FROM account_changes GROUP BY acct_no
"""

# queue:main with push changes appended.
LIST_APPEND_SQL = """
WITH old AS (SELECT DISTINCT pos, value FROM keyed_values WHERE key = 'queue:main' AND kind = 'list'),
new AS (SELECT acct_no AS value, row_number() OVER (ORDER BY seq, change_id) AS n
        FROM (SELECT DISTINCT * FROM account_changes WHERE op = 'push'))
SELECT pos, value FROM old
UNION ALL
SELECT (coalesce((SELECT max(pos) FROM old), -1) + n)::BIGINT, value FROM new
"""

# Persons aged 60 or more.
SQL_INSERT_SQL = """
SELECT id, name, age FROM (
  SELECT substr(key, 8)::BIGINT AS id, max(CASE WHEN field = 'name' THEN value END) AS name,
         max(CASE WHEN field = 'age' AND regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END) AS age
  FROM keyed_values WHERE kind = 'hash' AND starts_with(key, 'person:') GROUP BY key)
WHERE age >= 60
"""
