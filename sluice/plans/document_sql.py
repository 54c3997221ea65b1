"""DuckDB statements of what the paging and document jobs return, used to test them."""

# Every document numbered in _id order, pages of 10,000.
ASSIGN_PAGES_SQL = """
SELECT _id, (row_number() OVER (ORDER BY _id) - 1)::BIGINT AS ordinal,
       ((row_number() OVER (ORDER BY _id) - 1) // 10000)::BIGINT AS page
FROM profiles
"""

# Count, largest key and running total per page.
PAGE_SUMMARY_SQL = """
SELECT page, count(*)::BIGINT AS n, max(_id) AS max_id,
       sum(count(*)) OVER (ORDER BY page)::BIGINT AS running_total
FROM (SELECT _id, (row_number() OVER (ORDER BY _id) - 1) // 10000 AS page FROM profiles)
GROUP BY page
"""

# Documents with an ObjectId in [6ae8..., 6aea...).
EXTENDED_TYPE_FILTER_SQL = """
SELECT _id, to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AS oid_time FROM profiles
WHERE _id >= '6ae800000000000000000000' AND _id < '6aea00000000000000000000'
"""

_NUMBER = "json_type(doc, '$.age') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

# any_of(all_of(sex = '02', age >= 60), none_of(age < 100)).
DOCUMENT_FILTER_SQL = f"""
SELECT _id FROM profiles
WHERE coalesce(json_type(doc, '$.sex') = 'VARCHAR' AND doc ->> '$.sex' = '02'
               AND {_NUMBER} AND (doc ->> '$.age')::DOUBLE >= 60, false)
   OR NOT coalesce({_NUMBER} AND (doc ->> '$.age')::DOUBLE < 100, false)
"""

_KEPT = "NOT coalesce(json_type(doc, '$.name') = 'VARCHAR' AND doc ->> '$.name' = 'Ava Marlow', false)"

# Whether a kept document lies past each cursor.
HAS_NEXT_PAGE_SQL = f"""
SELECT c AS cursor, coalesce((SELECT max(_id) FROM profiles WHERE {_KEPT}) > c, false) AS has_next
FROM (VALUES ('000000000000000000000000'), ('6ae900000000000000000000'), ('ffffffffffffffffffffffff')) t(c)
"""
