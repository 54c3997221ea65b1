"""DuckDB statements of what the ingest jobs return, used to test them.

They read the same tables registered as views under their names and state the
rules independently of the Spark code: literal splits, last-duplicate JSON keys,
name=value pairs, exact code matches, and strict casts.
"""

# Delimiter decoded from hex, two digits per character.
_BINDINGS = """
bindings AS (
  SELECT topic_name, table_name, format,
         CASE WHEN field_split IS NULL THEN NULL
              ELSE array_to_string([chr(('0x' || substr(field_split, 2 * i + 1, 2))::INTEGER)
                                    FOR i IN range(length(field_split) // 2)], '') END AS delim
  FROM topic_bindings),
ncols AS (SELECT table_name, count(*) AS n_columns FROM column_specs GROUP BY table_name),
ranks AS (
  SELECT table_name, column_name,
         row_number() OVER (PARTITION BY table_name ORDER BY column_index NULLS LAST, column_name) AS rk
  FROM (SELECT DISTINCT table_name, column_name, column_index FROM column_specs)),
bound AS (
  SELECT DISTINCT ON (m.topic, m.partition, m."offset")
         m.topic, m.partition, m."offset", m.value, b.table_name, b.format, b.delim, n.n_columns
  FROM messages m JOIN bindings b ON m.topic = b.topic_name JOIN ncols n USING (table_name)),
split_rows AS (
  SELECT *, CASE WHEN format = 'text' THEN string_split(value, delim) END AS tf FROM bound),
json_pairs AS (
  SELECT s.topic, s.partition, s."offset", e.key AS k, arg_max(e.value ->> '$', e.id) AS v
  FROM split_rows s, json_each(s.value) e
  WHERE s.format = 'json' AND json_valid(s.value) AND json_type(s.value) = 'OBJECT'
  GROUP BY ALL),
kv_pairs AS (
  SELECT topic, partition, "offset", trim(split_part(p, '=', 1)) AS k,
         arg_max(substr(p, strpos(p, '=') + 1), i) AS v
  FROM (SELECT topic, partition, "offset", unnest(string_split(value, delim)) AS p,
               generate_subscripts(string_split(value, delim), 1) AS i
        FROM split_rows WHERE format = 'kv')
  WHERE strpos(p, '=') > 0
  GROUP BY ALL),
outcome AS (
  SELECT s.*,
         CASE WHEN value IS NULL THEN 'no_value'
              WHEN format = 'text' AND len(tf) < n_columns THEN 'short' END AS reason
  FROM split_rows s)
"""


def _rank(table: str, name: str) -> str:
    return f"(SELECT rk FROM ranks WHERE table_name = '{table}' AND column_name = '{name}')"


def _field(name: str, rank: int) -> str:
    return f"""CASE o.format
      WHEN 'text' THEN o.tf[{_rank('op_log', name)}]
      WHEN 'json' THEN coalesce((SELECT v FROM json_pairs j WHERE j.topic = o.topic AND j.partition = o.partition
                                  AND j."offset" = o."offset" AND j.k = '{name}'), '')
      WHEN 'kv' THEN coalesce((SELECT v FROM kv_pairs j WHERE j.topic = o.topic AND j.partition = o.partition
                                AND j."offset" = o."offset" AND j.k = '{name}'), '') END"""


def _mapped(col: str) -> str:
    return f"""CASE WHEN EXISTS (SELECT 1 FROM code_map c WHERE c.topic_name = r.topic AND c.column_name = '{col}'
                               AND c.source_code = r.{col})
           THEN coalesce((SELECT c.target_code FROM code_map c WHERE c.topic_name = r.topic
                          AND c.column_name = '{col}' AND c.source_code = r.{col}), '')
           ELSE r.{col} END"""


def _int(expr: str, typ: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END"


OP_COLUMNS = ["op_date", "op_time", "op_source", "op_type", "op_count", "op_total"]
METER_COLUMNS = ["meter_id", "read_time", "kwh", "voltage", "status", "site", "pulses"]

# Typed op_log rows of every topic bound to op_log.
OP_LOG_SQL = f"""
WITH {_BINDINGS},
raw AS (
  SELECT o.topic, o.partition, o."offset",
         {', '.join(f'{_field(c, i + 1)} AS {c}' for i, c in enumerate(OP_COLUMNS))}
  FROM outcome o WHERE o.table_name = 'op_log' AND o.reason IS NULL),
mapped AS (
  SELECT r.topic, r.partition, r."offset", r.op_date, r.op_time, r.op_source,
         {_mapped('op_type')} AS op_type, {_mapped('op_count')} AS op_count,
         {_mapped('op_total')} AS op_total
  FROM raw r)
SELECT topic, partition, "offset",
       CASE WHEN regexp_full_match(op_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(op_date, '%Y-%m-%d')::DATE END AS op_date,
       CASE WHEN regexp_full_match(op_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(op_time, '%Y-%m-%d %H:%M:%S') END AS op_time,
       op_source, op_type, {_int('op_count')} AS op_count, {_int('op_total')} AS op_total
FROM mapped
"""

# Typed meter_log rows of every topic bound to meter_log.
METER_LOG_SQL = f"""
WITH {_BINDINGS},
raw AS (
  SELECT o.topic, o.partition, o."offset",
         {', '.join(f"o.tf[{_rank('meter_log', c)}] AS {c}" for c in METER_COLUMNS)}
  FROM outcome o WHERE o.table_name = 'meter_log' AND o.reason IS NULL)
SELECT topic, partition, "offset", meter_id,
       CASE WHEN regexp_full_match(read_time, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(read_time, '%Y/%m/%d %H:%M:%S') END AS read_time,
       CASE WHEN regexp_full_match(kwh, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') OR kwh = 'NaN'
            THEN TRY_CAST(kwh AS DOUBLE) END AS kwh,
       {_int('voltage')} AS voltage,
       CASE WHEN EXISTS (SELECT 1 FROM code_map c WHERE c.topic_name = r.topic AND c.column_name = 'status'
                         AND c.source_code = r.status)
            THEN coalesce((SELECT c.target_code FROM code_map c WHERE c.topic_name = r.topic
                           AND c.column_name = 'status' AND c.source_code = r.status), '')
            ELSE status END AS status,
       site, {_int('pulses', 'BIGINT')} AS pulses
FROM raw r
"""

# Messages of bound topics that cannot become rows.
INGEST_REJECTS_SQL = f"""
WITH {_BINDINGS}
SELECT topic, partition, "offset", table_name, value,
       CASE WHEN reason = 'short' THEN len(tf)::INTEGER END AS field_count, reason
FROM outcome WHERE reason IS NOT NULL
"""

# Operations per day and standard type over the op_log rows.
DAILY_OP_SUMMARY_SQL = f"""
SELECT op_date, op_type, count(*)::BIGINT AS n, sum(op_count)::BIGINT AS sum_count,
       sum(op_total)::BIGINT AS sum_total
FROM ({OP_LOG_SQL}) GROUP BY op_date, op_type
"""

# Per bound topic: distinct records, ingested, rejected and all-blank rows.
INGEST_TOPIC_COUNTS_SQL = f"""
WITH ok AS (
  SELECT topic, (coalesce(op_date::VARCHAR, '') = '' AND coalesce(op_time::VARCHAR, '') = ''
                 AND coalesce(op_source, '') = '' AND coalesce(op_type, '') = ''
                 AND op_count IS NULL AND op_total IS NULL) AS blank
  FROM ({OP_LOG_SQL})
  UNION ALL
  SELECT topic, (coalesce(meter_id, '') = '' AND read_time IS NULL AND kwh IS NULL AND voltage IS NULL
                 AND coalesce(status, '') = '' AND coalesce(site, '') = '' AND pulses IS NULL)
  FROM ({METER_LOG_SQL})),
bad AS (SELECT topic FROM ({INGEST_REJECTS_SQL})),
t AS (SELECT topic, 1 AS ingested, 0 AS rejected, blank::INT AS blank FROM ok
      UNION ALL SELECT topic, 0, 1, 0 FROM bad)
SELECT topic, count(*)::BIGINT AS records, sum(ingested)::BIGINT AS ingested,
       sum(rejected)::BIGINT AS rejected, sum(blank)::BIGINT AS blank_rows
FROM t GROUP BY topic
"""

# Rows repeated in messages by source coordinates.
DEDUPE_REPLAYED_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies
FROM messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""

# Offset range consumed per partition of bound topics.
OFFSET_LEDGER_RANGES_SQL = """
SELECT 'ingest-op' AS group_id, topic AS topic_name, partition AS partition_num,
       min("offset")::BIGINT AS from_offset, (max("offset") + 1)::BIGINT AS until_offset
FROM messages WHERE topic IN (SELECT topic_name FROM topic_bindings)
GROUP BY topic, partition
"""

# Messages of bound topics past the ingest group's resume point.
RESUME_OFFSETS_SQL = """
WITH points AS (
  SELECT topic_name, partition_num, max(until_offset) AS resume_at FROM offset_ledger
  WHERE group_id = 'ingest-op' AND topic_name IS NOT NULL AND partition_num IS NOT NULL
    AND until_offset IS NOT NULL
  GROUP BY ALL)
SELECT m.topic, m.partition, m."offset", m.key, m.value, m.ts
FROM messages m LEFT JOIN points p ON m.topic = p.topic_name AND m.partition = p.partition_num
WHERE m.topic IN (SELECT topic_name FROM topic_bindings)
  AND (p.resume_at IS NULL OR m."offset" >= p.resume_at)
"""

# How far each group's committed offset trails the end of each partition.
CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic_name, partition_num, max(until_offset) AS committed FROM offset_ledger
  WHERE group_id IS NOT NULL AND topic_name IS NOT NULL AND partition_num IS NOT NULL
    AND until_offset IS NOT NULL
  GROUP BY ALL),
e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM messages GROUP BY ALL)
SELECT group_id, topic_name, partition_num, committed::BIGINT AS committed,
       end_offset::BIGINT AS end_offset, (end_offset - committed)::BIGINT AS lag
FROM c JOIN e ON c.topic_name = e.topic AND c.partition_num = e.partition
"""

# Application log lines reporting a failed payment or refund.
REGEX_FILTER_SQL = """
SELECT partition, "offset", value FROM messages
WHERE topic = 'app_log' AND regexp_matches(value, '(payment|refund)_failed')
"""

# One copy of a message per route it matches.
REGEX_ROUTE_SQL = """
SELECT r.route, r.target_topic, m.key, m.value, m.topic AS source_topic, m.partition, m."offset"
FROM messages m JOIN routes r ON m.topic = r.source_topic
WHERE m.value IS NOT NULL AND regexp_matches(m.value, r.regex)
"""

# The routed records as published.
TOPIC_WRITE_SQL = """
SELECT r.target_topic AS topic, m.key, m.value
FROM messages m JOIN routes r ON m.topic = r.source_topic
WHERE m.value IS NOT NULL AND regexp_matches(m.value, r.regex)
"""

# Text lines wrapped as JSON text, kept when over 30 characters.
TEXT_SCAN_SQL = """
SELECT partition, "offset", json, length(json)::INTEGER AS n_chars FROM (
  SELECT partition, "offset", json_object('value', value)::VARCHAR AS json
  FROM messages WHERE topic = 'app_log' AND value IS NOT NULL)
WHERE length(json) > 30
"""

# op_log rows of the name=value feed.
CUSTOM_FORMAT_INGEST_SQL = f"""
SELECT partition, "offset", op_date, op_time, op_source, op_type, op_count, op_total
FROM ({OP_LOG_SQL}) WHERE topic = 'kv_feed'
"""

# op_log rows of comma-feed records matched by route r_t9.
ROUTE_THEN_INGEST_SQL = f"""
SELECT o.partition, o."offset", o.op_date, o.op_time, o.op_source, o.op_type, o.op_count, o.op_total
FROM ({OP_LOG_SQL}) o
WHERE o.topic = 'ops_csv' AND EXISTS (
  SELECT 1 FROM messages m, routes r WHERE r.route = 'r_t9' AND m.topic = r.source_topic
    AND m.partition = o.partition AND m."offset" = o."offset" AND regexp_matches(m.value, r.regex))
"""

# op_log rows past the ingest group's resume point.
RESUME_INGEST_SQL = f"""
SELECT o.* FROM ({OP_LOG_SQL}) o
WHERE EXISTS (SELECT 1 FROM ({RESUME_OFFSETS_SQL}) p
              WHERE p.topic = o.topic AND p.partition = o.partition AND p."offset" = o."offset")
"""

# Each distinct record of a bound topic with its binding.
TOPIC_DISPATCH_SQL = """
SELECT DISTINCT m.topic, m.partition, m."offset", b.table_name, b.format,
       (SELECT count(*) FROM column_specs c WHERE c.table_name = b.table_name)::INTEGER AS n_columns
FROM messages m JOIN topic_bindings b ON m.topic = b.topic_name
"""

# Text records with enough fields, repeats kept.
ARITY_FILTER_SQL = f"""
WITH {_BINDINGS}
SELECT m.topic, m.partition, m."offset", len(string_split(m.value, b.delim))::INTEGER AS n_fields,
       n.n_columns::INTEGER AS n_columns
FROM messages m JOIN bindings b ON m.topic = b.topic_name JOIN ncols n USING (table_name)
WHERE b.format = 'text' AND m.value IS NOT NULL AND len(string_split(m.value, b.delim)) >= n.n_columns
"""

# Records of three topics, unchanged.
TOPIC_SCAN_SQL = """
SELECT topic, partition, "offset", key, value, ts FROM messages WHERE topic IN ('ops_csv', 'ops_json', 'meter_tsv')
"""

# Quarantined messages per topic, table, reason and day.
REJECT_SUMMARY_SQL = f"""
WITH {_BINDINGS}
SELECT o.topic, o.table_name, o.reason, m.ts::DATE AS day, count(*)::BIGINT AS messages
FROM outcome o JOIN (SELECT DISTINCT topic, partition, "offset", ts FROM messages) m USING (topic, partition, "offset")
WHERE o.reason IS NOT NULL GROUP BY ALL
"""

# Routed copies per route and hour.
ROUTE_HIT_COUNTS_SQL = """
WITH stamped AS (SELECT DISTINCT topic, partition, "offset", ts FROM messages)
SELECT r.route, r.target_topic, date_trunc('hour', s.ts) AS hour, count(*)::BIGINT AS messages
FROM messages m JOIN routes r ON m.topic = r.source_topic
JOIN stamped s ON s.topic = m.topic AND s.partition = m.partition AND s."offset" = m."offset"
WHERE m.value IS NOT NULL AND regexp_matches(m.value, r.regex)
GROUP BY ALL
"""

# op_log rows of the offset ranges that a group recorded in half an hour.
REPLAY_INGEST_SQL = f"""
SELECT * FROM ({OP_LOG_SQL}) o WHERE EXISTS (
  SELECT 1 FROM offset_ledger l WHERE l.group_id = 'ingest-op' AND l.topic_name = o.topic AND l.partition_num = o.partition
    AND o."offset" >= l.from_offset AND o."offset" < l.until_offset
    AND l.update_time >= '2026-11-01 00:00:00' AND l.update_time < '2026-11-01 00:30:00')
"""

# First lines of routed topics without their digits.
LOG_PATTERNS_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, value FROM messages m
  WHERE value IS NOT NULL AND topic IN (SELECT source_topic FROM routes))
SELECT topic, regexp_replace(split_part(value, chr(10), 1), '[0-9]+', '#', 'g'), count(*), sum(strlen(value)),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM routes r WHERE r.source_topic = lines.topic AND regexp_matches(value, r.regex)))
FROM lines GROUP BY ALL
"""
