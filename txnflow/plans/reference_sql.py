"""Reference SQL (DuckDB) stating what the topic, serving and registry queries return.

Each constant is a complete query over the stored tables registered as views
under their own names.  They are independent restatements used to test the
Spark jobs: the decoding chain reads the transaction record field by field
with list functions, and the encoders write zigzag varints, IEEE bits and
length-prefixed strings as hex text, without any Avro library.
"""

# Decodes every message of ``txn_topic`` by its writer schema (transaction
# record: user_id int, transaction_timestamp_millis long, amount float or
# double, currency string, counterpart_id int, ingestion_date string and, in
# schemas with seven fields, channel string).  Ends with CTE ``decoded``.
DECODED_MESSAGES = """
WITH versions AS (
  SELECT schema_id,
         json_extract_string(schema_json, '$.fields[2].type') AS amount_type,
         json_array_length(json_extract(schema_json, '$.fields')) AS n_fields
  FROM (SELECT DISTINCT subject, version, schema_id, schema_json FROM schema_versions)
  WHERE subject = 'transactions-value'
),
raw AS (
  SELECT "partition", "offset", "timestamp", value, hex(value) AS hx,
         CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS sid_u
  FROM txn_topic
),
framed AS (
  SELECT r."partition", r."offset", r."timestamp", r.value, r.hx,
         CASE WHEN r.value IS NULL THEN 'null_value'
              WHEN octet_length(r.value) < 5 THEN 'short_frame'
              WHEN substr(r.hx, 1, 2) <> '00' THEN 'bad_magic'
              WHEN v.schema_id IS NULL THEN 'unknown_schema' END AS frame_problem,
         CASE WHEN r.value IS NOT NULL AND octet_length(r.value) >= 5 AND substr(r.hx, 1, 2) = '00'
              THEN (CASE WHEN r.sid_u >= 2147483648 THEN r.sid_u - 4294967296 ELSE r.sid_u END)::INTEGER END AS schema_id,
         v.amount_type, v.n_fields,
         octet_length(r.value) - 5 AS blen,
         CASE WHEN r.value IS NOT NULL AND octet_length(r.value) >= 5 AND substr(r.hx, 1, 2) = '00' AND v.schema_id IS NOT NULL
              THEN list_transform(range(5, octet_length(r.value)), lambda i: ('0x' || substr(r.hx, 2 * i + 1, 2))::INTEGER) END AS b
  FROM raw r
  LEFT JOIN versions v
    ON v.schema_id = (CASE WHEN r.sid_u >= 2147483648 THEN r.sid_u - 4294967296 ELSE r.sid_u END)
),
d1a AS (
  SELECT *, list_position(list_transform(b[0 + 1:0 + 5], lambda x: x < 128), true) AS n1
  FROM framed
),
d1 AS (
  SELECT *, 0 + n1 AS p1,
         list_sum(list_transform(range(n1), lambda k: ((b[0 + 1 + k] & 127)::HUGEINT << (7 * k)))) % 4294967296 AS u1
  FROM d1a
),
d2a AS (
  SELECT *, list_position(list_transform(b[p1 + 1:p1 + 10], lambda x: x < 128), true) AS n2
  FROM d1
),
d2 AS (
  SELECT *, p1 + n2 AS p2,
         list_sum(list_transform(range(n2), lambda k: ((b[p1 + 1 + k] & 127)::HUGEINT << (7 * k)))) % 18446744073709551616 AS u2
  FROM d2a
),
d3a AS (
  SELECT *, CASE WHEN amount_type = 'float' THEN 4 ELSE 8 END AS w3
  FROM d2
),
d3b AS (
  SELECT *, CASE WHEN p2 + w3 <= blen
                 THEN list_sum(list_transform(range(w3), lambda k: (b[p2 + 1 + k]::HUGEINT << (8 * k)))) END AS bits3
  FROM d3a
),
d3 AS (
  SELECT *, CASE WHEN bits3 IS NOT NULL THEN p2 + w3 END AS p3,
         CASE
           WHEN bits3 IS NULL THEN NULL
           WHEN w3 = 4 THEN
             (CASE WHEN bits3 >= 2147483648 THEN -1.0 ELSE 1.0 END) *
             (CASE WHEN (bits3 // 8388608) % 256 = 0 THEN (bits3 % 8388608)::DOUBLE * pow(2, -149)
                   WHEN (bits3 // 8388608) % 256 = 255 THEN (CASE WHEN bits3 % 8388608 = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END)
                   ELSE ((bits3 % 8388608) + 8388608)::DOUBLE * pow(2, (bits3 // 8388608) % 256 - 150) END)
           ELSE
             (CASE WHEN bits3 >= 9223372036854775808 THEN -1.0 ELSE 1.0 END) *
             (CASE WHEN (bits3 // 4503599627370496) % 2048 = 0 THEN (bits3 % 4503599627370496)::DOUBLE * pow(2, -1074)
                   WHEN (bits3 // 4503599627370496) % 2048 = 2047 THEN (CASE WHEN bits3 % 4503599627370496 = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END)
                   ELSE ((bits3 % 4503599627370496) + 4503599627370496)::DOUBLE * pow(2, (bits3 // 4503599627370496) % 2048 - 1075) END)
         END AS a3
  FROM d3b
),
d4a AS (
  SELECT *, CASE WHEN TRUE THEN list_position(list_transform(b[p3 + 1:p3 + 10], lambda x: x < 128), true) ELSE 0 END AS n4
  FROM d3
),
d4b AS (
  SELECT *, CASE WHEN TRUE THEN list_sum(list_transform(range(n4), lambda k: ((b[p3 + 1 + k] & 127)::HUGEINT << (7 * k)))) % 18446744073709551616 END AS z4
  FROM d4a
),
d4c AS (
  SELECT *, CASE WHEN TRUE THEN (CASE WHEN z4 % 2 = 0 THEN z4 // 2 ELSE -(z4 // 2) - 1 END)::BIGINT ELSE 0 END AS len4
  FROM d4b
),
d4 AS (
  SELECT *, CASE WHEN len4 >= 0 AND p3 + n4 + len4 <= blen THEN p3 + n4 + len4 END AS p4,
         CASE WHEN TRUE AND len4 >= 0 AND p3 + n4 + len4 <= blen
              THEN try(decode(unhex(substr(hx, 2 * (5 + p3 + n4) + 1, 2 * len4)))) END AS s4
  FROM d4c
),
d5a AS (
  SELECT *, list_position(list_transform(b[p4 + 1:p4 + 5], lambda x: x < 128), true) AS n5
  FROM d4
),
d5 AS (
  SELECT *, p4 + n5 AS p5,
         list_sum(list_transform(range(n5), lambda k: ((b[p4 + 1 + k] & 127)::HUGEINT << (7 * k)))) % 4294967296 AS u5
  FROM d5a
),
d6a AS (
  SELECT *, CASE WHEN TRUE THEN list_position(list_transform(b[p5 + 1:p5 + 10], lambda x: x < 128), true) ELSE 0 END AS n6
  FROM d5
),
d6b AS (
  SELECT *, CASE WHEN TRUE THEN list_sum(list_transform(range(n6), lambda k: ((b[p5 + 1 + k] & 127)::HUGEINT << (7 * k)))) % 18446744073709551616 END AS z6
  FROM d6a
),
d6c AS (
  SELECT *, CASE WHEN TRUE THEN (CASE WHEN z6 % 2 = 0 THEN z6 // 2 ELSE -(z6 // 2) - 1 END)::BIGINT ELSE 0 END AS len6
  FROM d6b
),
d6 AS (
  SELECT *, CASE WHEN len6 >= 0 AND p5 + n6 + len6 <= blen THEN p5 + n6 + len6 END AS p6,
         CASE WHEN TRUE AND len6 >= 0 AND p5 + n6 + len6 <= blen
              THEN try(decode(unhex(substr(hx, 2 * (5 + p5 + n6) + 1, 2 * len6)))) END AS s6
  FROM d6c
),
d7a AS (
  SELECT *, CASE WHEN n_fields >= 7 THEN list_position(list_transform(b[p6 + 1:p6 + 10], lambda x: x < 128), true) ELSE 0 END AS n7
  FROM d6
),
d7b AS (
  SELECT *, CASE WHEN n_fields >= 7 THEN list_sum(list_transform(range(n7), lambda k: ((b[p6 + 1 + k] & 127)::HUGEINT << (7 * k)))) % 18446744073709551616 END AS z7
  FROM d7a
),
d7c AS (
  SELECT *, CASE WHEN n_fields >= 7 THEN (CASE WHEN z7 % 2 = 0 THEN z7 // 2 ELSE -(z7 // 2) - 1 END)::BIGINT ELSE 0 END AS len7
  FROM d7b
),
d7 AS (
  SELECT *, CASE WHEN len7 >= 0 AND p6 + n7 + len7 <= blen THEN p6 + n7 + len7 END AS p7,
         CASE WHEN n_fields >= 7 AND len7 >= 0 AND p6 + n7 + len7 <= blen
              THEN try(decode(unhex(substr(hx, 2 * (5 + p6 + n7) + 1, 2 * len7)))) END AS s7
  FROM d7c
),
decoded AS (
  SELECT "partition", "offset", "timestamp", value, schema_id,
         CASE WHEN frame_problem IS NOT NULL THEN frame_problem
              WHEN p7 IS NOT NULL AND p7 = blen THEN NULL
              ELSE 'bad_body' END AS problem,
         CASE WHEN frame_problem IS NULL AND p7 = blen THEN (CASE WHEN u1 % 2 = 0 THEN u1 // 2 ELSE -(u1 // 2) - 1 END)::INTEGER END AS user_id,
         CASE WHEN frame_problem IS NULL AND p7 = blen THEN (CASE WHEN u2 % 2 = 0 THEN u2 // 2 ELSE -(u2 // 2) - 1 END)::BIGINT END AS transaction_timestamp_millis,
         CASE WHEN frame_problem IS NULL AND p7 = blen THEN a3 END AS amount,
         CASE WHEN frame_problem IS NULL AND p7 = blen THEN s4 END AS currency,
         CASE WHEN frame_problem IS NULL AND p7 = blen THEN (CASE WHEN u5 % 2 = 0 THEN u5 // 2 ELSE -(u5 // 2) - 1 END)::INTEGER END AS counterpart_id,
         CASE WHEN frame_problem IS NULL AND p7 = blen THEN s6 END AS ingestion_date,
         CASE WHEN frame_problem IS NULL AND p7 = blen THEN s7 END AS channel
  FROM d7
)
"""

GOOD_MESSAGES = DECODED_MESSAGES + """,
good AS (
  SELECT "partition", "offset", "timestamp", schema_id, user_id, transaction_timestamp_millis, amount,
         currency, counterpart_id, ingestion_date, coalesce(channel, 'unknown') AS channel
  FROM decoded WHERE problem IS NULL
)"""

BACKUP_ROWS = GOOD_MESSAGES + """
SELECT "partition", "offset", user_id, transaction_timestamp_millis, amount, currency, counterpart_id,
       ingestion_date, channel
FROM good
"""

BACKUP_DATE_SLICE = BACKUP_ROWS + """WHERE ingestion_date = '2026-03-15'
"""

BACKUP_ROWS_PER_DATE = GOOD_MESSAGES + """
SELECT ingestion_date, count(*)::BIGINT AS transactions FROM good GROUP BY ingestion_date
"""

TRANSACTIONS_PER_USER = GOOD_MESSAGES + """
SELECT user_id, count(*)::BIGINT AS total_transactions_count FROM good GROUP BY user_id
"""

TOP_USERS = GOOD_MESSAGES + """,
totals AS (SELECT user_id, count(*)::BIGINT AS total_transactions_count FROM good GROUP BY user_id)
SELECT rank, user_id, total_transactions_count FROM (
  SELECT row_number() OVER (ORDER BY total_transactions_count DESC, user_id)::INTEGER AS rank, user_id,
         total_transactions_count
  FROM totals) WHERE rank <= 20
"""

TOTALS_BY_TARGET_PARTITION = GOOD_MESSAGES + """
SELECT user_id, count(*)::BIGINT AS total_transactions_count, (((user_id % 16) + 16) % 16)::INTEGER AS target_partition
FROM good GROUP BY user_id
"""

LOAD_BY_TARGET_PARTITION = GOOD_MESSAGES + """,
routed AS (SELECT (((user_id % 16) + 16) % 16)::INTEGER AS target_partition, user_id FROM good)
SELECT s.target_partition, count(r.user_id)::BIGINT AS messages, count(DISTINCT r.user_id)::BIGINT AS users
FROM (SELECT range::INTEGER AS target_partition FROM range(16)) s
LEFT JOIN routed r ON r.target_partition = s.target_partition
GROUP BY s.target_partition
"""

RUNNING_COUNT_BY_ARRIVAL = GOOD_MESSAGES + """
SELECT "partition", "offset", user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", "partition", "offset")::BIGINT AS total_transactions_count
FROM good
"""

LATEST_TRANSACTION_PER_USER = GOOD_MESSAGES + """
SELECT user_id, "partition", "offset", transaction_timestamp_millis, amount, currency, counterpart_id, ingestion_date, channel
FROM good
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY transaction_timestamp_millis DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

ROUNDED_AMOUNTS = GOOD_MESSAGES + """
SELECT "partition", "offset", round(amount, 2)::FLOAT AS amount FROM good
"""

PROBLEM_COUNTS = DECODED_MESSAGES + """
SELECT p.problem, count(d.problem)::BIGINT AS messages
FROM (VALUES ('null_value'), ('short_frame'), ('bad_magic'), ('unknown_schema'), ('bad_body')) p(problem)
LEFT JOIN decoded d ON d.problem = p.problem
GROUP BY p.problem
"""

BAD_MESSAGES = DECODED_MESSAGES + """
SELECT "partition", "offset", problem, value FROM decoded WHERE problem IS NOT NULL
"""

RETRIED_MESSAGES = """
WITH ordered AS (
  SELECT "partition", "offset", value,
         first_value("partition") OVER w AS first_partition,
         first_value("offset") OVER w AS first_offset
  FROM txn_topic WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY value ORDER BY "timestamp", "partition", "offset")
)
SELECT "partition", "offset", first_partition, first_offset FROM ordered
WHERE NOT ("partition" = first_partition AND "offset" = first_offset)
"""

LATENESS_BY_DATE = GOOD_MESSAGES + """
SELECT ingestion_date, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE epoch_us("timestamp") // 1000 - transaction_timestamp_millis > 604800000)::BIGINT AS late_messages,
       count(*) FILTER (WHERE transaction_timestamp_millis > epoch_us("timestamp") // 1000)::BIGINT AS ahead_messages
FROM good GROUP BY ingestion_date
"""

VERSION_MIX_BY_DATE = GOOD_MESSAGES + """
SELECT g.ingestion_date, g.schema_id, any_value(v.version)::INTEGER AS version, count(*)::BIGINT AS messages
FROM good g JOIN (SELECT DISTINCT schema_id, version FROM schema_versions WHERE subject = 'transactions-value') v
  ON v.schema_id = g.schema_id
GROUP BY g.ingestion_date, g.schema_id
"""

CURRENCY_COUNTS = GOOD_MESSAGES + """
SELECT currency, count(*)::BIGINT AS messages FROM good GROUP BY currency
"""

INGESTION_VS_SEND_DAY = GOOD_MESSAGES + """
SELECT ingestion_date, strftime(make_timestamp(epoch_us("timestamp")), '%Y-%m-%d') AS send_day, count(*)::BIGINT AS messages
FROM good GROUP BY ALL
"""

CONSUMER_LAG = """
WITH ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM txn_topic GROUP BY "partition"),
saved AS (SELECT "partition"::INTEGER AS "partition", next_offset FROM resume_offsets WHERE topic = 'transactions')
SELECT e."partition", e.end_offset::BIGINT AS end_offset, coalesce(s.next_offset, 0)::BIGINT AS next_offset,
       greatest(e.end_offset - coalesce(s.next_offset, 0), 0)::BIGINT AS lag
FROM ends e LEFT JOIN saved s ON s."partition" = e."partition"
"""

# Good messages at or after the saved next offset of their partition, per user.
COUNTS_AFTER_START = GOOD_MESSAGES + """,
starts AS (SELECT "partition"::INTEGER AS "partition", next_offset FROM resume_offsets WHERE topic = 'transactions'),
n AS (
  SELECT g.user_id, count(*) AS n
  FROM good g LEFT JOIN starts s ON s."partition" = g."partition"
  WHERE g."offset" >= coalesce(s.next_offset, 0)
  GROUP BY g.user_id
)"""

CHANGELOG_FROM_START = COUNTS_AFTER_START + """
SELECT user_id, unnest(range(1, n + 1))::INTEGER AS total_transactions_count FROM n
"""

CHANGELOG_FROM_SAVED_STATE = COUNTS_AFTER_START + """,
c AS (SELECT user_id, transactions_count FROM resume_counts)
SELECT n.user_id, unnest(range(coalesce(c.transactions_count, 0) + 1, coalesce(c.transactions_count, 0) + n.n + 1))::INTEGER
       AS total_transactions_count
FROM n LEFT JOIN c ON c.user_id = n.user_id
"""

SERVING_AFTER_START = COUNTS_AFTER_START + """
SELECT coalesce(s.user_id, n.user_id)::BIGINT AS user_id,
       (CASE WHEN n.n > 0 THEN n.n ELSE s.total_transactions_count END)::INTEGER AS total_transactions_count
FROM serving_snapshot s FULL OUTER JOIN n ON n.user_id = s.user_id
"""

SERVING_AFTER_SAVED_STATE = COUNTS_AFTER_START + """,
c AS (SELECT user_id, transactions_count FROM resume_counts)
SELECT coalesce(s.user_id, n.user_id)::BIGINT AS user_id,
       (CASE WHEN n.n > 0 THEN coalesce(c.transactions_count, 0) + n.n ELSE s.total_transactions_count END)::INTEGER
       AS total_transactions_count
FROM serving_snapshot s FULL OUTER JOIN n ON n.user_id = s.user_id LEFT JOIN c ON c.user_id = n.user_id
"""

STATE_AFTER_SAVED_STATE = COUNTS_AFTER_START + """
SELECT coalesce(c.user_id, n.user_id)::BIGINT AS user_id,
       (coalesce(c.transactions_count, 0) + coalesce(n.n, 0))::INTEGER AS transactions_count
FROM resume_counts c FULL OUTER JOIN n ON n.user_id = c.user_id
"""

SERVING_ROWS = """
SELECT user_id::BIGINT AS user_id, total_transactions_count::INTEGER AS total_transactions_count FROM serving_snapshot
"""

SERVING_STATE_MISMATCH = """
SELECT coalesce(s.user_id, c.user_id)::BIGINT AS user_id, (s.user_id IS NOT NULL) AS in_serving,
       s.total_transactions_count::INTEGER AS serving_count, c.transactions_count::INTEGER AS state_count
FROM serving_snapshot s FULL OUTER JOIN resume_counts c ON c.user_id = s.user_id
WHERE s.total_transactions_count IS NULL OR c.transactions_count IS NULL
   OR s.total_transactions_count <> c.transactions_count
"""

SERVING_REPAIRED_FROM_STATE = """
SELECT coalesce(s.user_id, c.user_id)::BIGINT AS user_id,
       (CASE WHEN c.user_id IS NOT NULL THEN c.transactions_count ELSE s.total_transactions_count END)::INTEGER
       AS total_transactions_count
FROM serving_snapshot s FULL OUTER JOIN resume_counts c ON c.user_id = s.user_id
"""

# Drafts validated against schema version 1 of the transaction subject.
CHECKED_DRAFTS = """
WITH drafts AS (SELECT DISTINCT draft_id, payload FROM txn_drafts),
valid_json AS (
  SELECT draft_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM drafts
),
parsed AS (
  SELECT draft_id, CASE WHEN json_type(payload) = 'OBJECT' THEN payload END AS payload,
         coalesce(json_type(payload) = 'OBJECT', false) AS is_object
  FROM valid_json
),
checks AS (
  SELECT draft_id, payload, is_object,
         is_object AND json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(payload, '$.user_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 AS ok_user_id,
         is_object AND json_type(payload, '$.transaction_timestamp_millis') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(payload, '$.transaction_timestamp_millis') AS HUGEINT)
               BETWEEN -9223372036854775808 AND 9223372036854775807 AS ok_transaction_timestamp_millis,
         is_object AND json_type(payload, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND isfinite(TRY_CAST(TRY_CAST(json_extract(payload, '$.amount') AS DOUBLE) AS FLOAT)) AS ok_amount,
         is_object AND json_type(payload, '$.currency') = 'VARCHAR' AS ok_currency,
         is_object AND json_type(payload, '$.counterpart_id') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(payload, '$.counterpart_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 AS ok_counterpart_id,
         is_object AND json_type(payload, '$.ingestion_date') = 'VARCHAR' AS ok_ingestion_date
  FROM parsed
),
checked AS (
  SELECT *, coalesce(ok_user_id AND ok_transaction_timestamp_millis AND ok_amount AND ok_currency
                     AND ok_counterpart_id AND ok_ingestion_date, false) AS valid
  FROM checks
)"""

DRAFT_FIELD_ERRORS = CHECKED_DRAFTS + """
SELECT field, drafts::BIGINT AS drafts FROM (
  SELECT 'payload' AS field, count(*) FILTER (WHERE NOT is_object) AS drafts FROM checked
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE is_object AND NOT coalesce(ok_user_id, false)) FROM checked
  UNION ALL SELECT 'transaction_timestamp_millis',
                   count(*) FILTER (WHERE is_object AND NOT coalesce(ok_transaction_timestamp_millis, false)) FROM checked
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE is_object AND NOT coalesce(ok_amount, false)) FROM checked
  UNION ALL SELECT 'currency', count(*) FILTER (WHERE is_object AND NOT coalesce(ok_currency, false)) FROM checked
  UNION ALL SELECT 'counterpart_id', count(*) FILTER (WHERE is_object AND NOT coalesce(ok_counterpart_id, false)) FROM checked
  UNION ALL SELECT 'ingestion_date', count(*) FILTER (WHERE is_object AND NOT coalesce(ok_ingestion_date, false)) FROM checked
)
"""

VALID_DRAFTS_PER_USER = CHECKED_DRAFTS + """
SELECT json_extract(payload, '$.user_id')::INTEGER AS user_id, count(*)::INTEGER AS total_transactions_count
FROM checked WHERE valid GROUP BY 1
"""

VALID_DRAFTS_AS_BACKUP_ROWS = CHECKED_DRAFTS + """
SELECT json_extract(payload, '$.user_id')::INTEGER AS user_id,
       json_extract(payload, '$.transaction_timestamp_millis')::BIGINT AS transaction_timestamp_millis,
       json_extract(payload, '$.amount')::DOUBLE::FLOAT::DOUBLE AS amount,
       json_extract_string(payload, '$.currency') AS currency,
       json_extract(payload, '$.counterpart_id')::INTEGER AS counterpart_id,
       json_extract_string(payload, '$.ingestion_date') AS ingestion_date,
       'unknown' AS channel
FROM checked WHERE valid
"""

GENERATED_TRANSACTIONS = """
WITH d AS (
  SELECT range AS id,
         ('0x' || substr(md5('42:user:' || range), 1, 15))::BIGINT AS du,
         ('0x' || substr(md5('42:ts:' || range), 1, 15))::BIGINT AS dt,
         ('0x' || substr(md5('42:amount:' || range), 1, 15))::BIGINT AS da,
         ('0x' || substr(md5('42:counterpart:' || range), 1, 15))::BIGINT AS dc
  FROM range(2000)
)
SELECT id::BIGINT AS id, (1000 + du % 11)::INTEGER AS user_id,
       (1774915200000 - dt % 604800001)::BIGINT AS transaction_timestamp_millis,
       ((1000 + da % 99001) / 100)::FLOAT AS amount, 'USD' AS currency,
       (2000 + dc % 11)::INTEGER AS counterpart_id, '2026-03-31' AS ingestion_date
FROM d
"""

# Fields of every registered record schema, in declared order.
SCHEMA_FIELDS = """
WITH s AS (SELECT DISTINCT subject, version, schema_json FROM schema_versions
           WHERE json_extract_string(schema_json, '$.type') = 'record'),
f AS (
  SELECT subject, version, unnest(range(json_array_length(schema_json, '$.fields')::BIGINT)) AS i, schema_json FROM s
),
j AS (SELECT subject, version, i, json_extract(schema_json, '$.fields[' || i || ']') AS field FROM f)
SELECT subject, version::INTEGER AS version, (i + 1)::INTEGER AS position,
       json_extract_string(field, '$.name') AS field_name,
       CASE WHEN json_type(field, '$.type') = 'VARCHAR' THEN json_extract_string(field, '$.type')
            ELSE json_extract(field, '$.type')::VARCHAR END AS field_type,
       CASE WHEN json_exists(field, '$.default') THEN json_extract(field, '$.default')::VARCHAR END AS default_json
FROM j
"""

SCHEMA_COMPATIBILITY = "WITH fields AS (" + SCHEMA_FIELDS + """),
versions AS (SELECT DISTINCT subject, version FROM schema_versions),
pairs AS (
  SELECT v.subject, v.version, (SELECT max(p.version) FROM versions p WHERE p.subject = v.subject AND p.version < v.version) AS previous
  FROM versions v WHERE v.version > 1
),
checks AS (
  SELECT p.subject, p.version,
         bool_and(c.default_json IS NOT NULL OR o.field_type = c.field_type
                  OR (o.field_type, c.field_type) IN (('int', 'long'), ('int', 'float'), ('int', 'double'),
                                                       ('long', 'float'), ('long', 'double'), ('float', 'double'))) AS ok
  FROM pairs p
  JOIN fields c ON c.subject = p.subject AND c.version = p.version
  LEFT JOIN fields o ON o.subject = p.subject AND o.version = p.previous AND o.field_name = c.field_name
  GROUP BY p.subject, p.version
)
SELECT p.subject, p.version::INTEGER AS version, coalesce(k.ok, true) AS compatible
FROM pairs p LEFT JOIN checks k ON k.subject = p.subject AND k.version = p.version
WHERE p.previous IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Avro binary encoding in SQL, for the queries that publish messages.
# ---------------------------------------------------------------------------


def _zigzag(n: str) -> str:
    return f"(CASE WHEN ({n}) >= 0 THEN 2 * ({n})::HUGEINT ELSE -2 * ({n})::HUGEINT - 1 END)"


def _varint_hex(z: str) -> str:
    """Hex text of the unsigned varint of the non-negative HUGEINT expression ``z``."""
    size = f"(1 + list_count(list_filter(range(1, 10), lambda m: ({z}) >= (1::HUGEINT << (7 * m)))))"
    byte = (
        f"printf('%02X', (((({z}) >> (7 * k)) & 127) + "
        f"CASE WHEN ({z}) >= (1::HUGEINT << (7 * (k + 1))) THEN 128 ELSE 0 END)::INTEGER)"
    )
    return f"list_aggregate(list_transform(range({size}), lambda k: {byte}), 'string_agg', '')"


def _long_hex(n: str) -> str:
    return _varint_hex(_zigzag(n))


def _string_hex(s: str) -> str:
    return f"{_long_hex(f'octet_length(encode({s}))')} || hex(encode({s}))"


def _ieee_steps(source: str, column: str, prefix: str, mantissa_bits: int, bias: int) -> str:
    """CTEs ``{prefix}1..3`` adding ``{prefix}_hex``: the little-endian IEEE bits of DOUBLE ``column``."""
    width = (mantissa_bits + 1 + (8 if mantissa_bits == 23 else 11)) // 8
    lowest = 1 - bias
    tiny = lowest - mantissa_bits
    sign = f"(CASE WHEN signbit({column}) THEN (1::HUGEINT << {8 * width - 1}) ELSE 0 END)"
    byte_list = ", ".join(f"(({prefix}_bits >> {8 * i}) & 255)::INTEGER" for i in range(width))
    return f""",
{prefix}1 AS (
  SELECT *, abs({column}) AS {prefix}_a,
         CASE WHEN abs({column}) > 0 THEN floor(log2(abs({column})))::INTEGER ELSE 0 END AS {prefix}_e0
  FROM {source}
),
{prefix}2 AS (
  SELECT *, {prefix}_e0 - CASE WHEN pow(2, {prefix}_e0) > {prefix}_a THEN 1 ELSE 0 END
              + CASE WHEN pow(2, {prefix}_e0 + 1) <= {prefix}_a THEN 1 ELSE 0 END AS {prefix}_e
  FROM {prefix}1
),
{prefix}3 AS (
  SELECT *, {sign} + CASE
           WHEN {prefix}_a = 0 THEN 0
           WHEN {prefix}_e < {lowest} THEN ({prefix}_a / pow(2, {tiny}))::HUGEINT
           ELSE (({prefix}_e + {bias})::HUGEINT << {mantissa_bits})
                + (({prefix}_a / pow(2, {prefix}_e) - 1) * pow(2, {mantissa_bits}))::HUGEINT
         END AS {prefix}_bits
  FROM {prefix}2
),
{prefix}4 AS (
  SELECT *, printf('{"%02X" * width}', {byte_list}) AS {prefix}_hex FROM {prefix}3
)"""


def _header_hex(version: int) -> str:
    return (
        "'00' || printf('%08X', (SELECT max(schema_id) FROM schema_versions "
        f"WHERE subject = 'transactions-value' AND version = {version}))"
    )


_V1_BODY = (
    f"{_long_hex('user_id')} || {_long_hex('transaction_timestamp_millis')} || f_hex || "
    f"{_string_hex('currency')} || {_long_hex('counterpart_id')} || {_string_hex('ingestion_date')}"
)

PUBLISHED_DRAFTS = CHECKED_DRAFTS + """,
valid_rows AS (
  SELECT draft_id,
         json_extract(payload, '$.user_id')::BIGINT AS user_id,
         json_extract(payload, '$.transaction_timestamp_millis')::BIGINT AS transaction_timestamp_millis,
         json_extract(payload, '$.amount')::DOUBLE::FLOAT::DOUBLE AS amount,
         json_extract_string(payload, '$.currency') AS currency,
         json_extract(payload, '$.counterpart_id')::BIGINT AS counterpart_id,
         json_extract_string(payload, '$.ingestion_date') AS ingestion_date
  FROM checked WHERE valid
)""" + _ieee_steps("valid_rows", "amount", "f", 23, 127) + f"""
SELECT draft_id, 'transactions' AS topic, unhex({_header_hex(1)} || {_V1_BODY}) AS value FROM f4
UNION ALL
SELECT d.draft_id, 'transactions_fallback' AS topic, encode(d.payload) AS value
FROM drafts d JOIN checked c ON c.draft_id = d.draft_id
WHERE NOT c.valid
"""

PUBLISHED_GENERATED_TRANSACTIONS = "WITH generated AS (" + GENERATED_TRANSACTIONS + ")" + _ieee_steps(
    "(SELECT id, user_id, transaction_timestamp_millis, amount::DOUBLE AS amount, currency, counterpart_id, "
    "ingestion_date FROM generated)",
    "amount",
    "f",
    23,
    127,
) + f"""
SELECT id, 'transactions' AS topic, unhex({_header_hex(1)} || {_V1_BODY}) AS value FROM f4
"""

MIGRATED_TO_VERSION_2 = GOOD_MESSAGES + """,
originals AS (
  SELECT d."partition", d."offset", d.value, d.schema_id FROM decoded d WHERE d.problem IS NULL
),
older AS (
  SELECT g.* FROM good g
  JOIN (SELECT DISTINCT schema_id FROM schema_versions WHERE subject = 'transactions-value' AND version <> 2) v
    ON v.schema_id = g.schema_id
)""" + _ieee_steps("older", "amount", "dbl", 52, 1023) + f"""
SELECT "partition", "offset",
       unhex({_header_hex(2)} || {_long_hex('user_id')} || {_long_hex('transaction_timestamp_millis')} || dbl_hex
             || {_string_hex('currency')} || {_long_hex('counterpart_id')} || {_string_hex('ingestion_date')}
             || {_string_hex('channel')}) AS value
FROM dbl4
UNION ALL
SELECT o."partition", o."offset", o.value FROM originals o
JOIN (SELECT DISTINCT schema_id FROM schema_versions WHERE subject = 'transactions-value' AND version = 2) v
  ON v.schema_id = o.schema_id
"""


def _first_body_error() -> str:
    """The decoder's text for the first field that fails, read off the decoding chain's positions."""
    fields = [
        (1, "user_id", "varint", 5, "0"),
        (2, "transaction_timestamp_millis", "varint", 10, "p1"),
        (3, "amount", "fixed", 0, "p2"),
        (4, "currency", "string", 10, "p3"),
        (5, "counterpart_id", "varint", 5, "p4"),
        (6, "ingestion_date", "string", 10, "p5"),
        (7, "channel", "string", 10, "p6"),
    ]
    whens = []
    for i, name, kind, width, before in fields:
        ends = f"'bad_body: body ends inside field {name}'"
        if kind == "varint":
            reason = f"CASE WHEN {before} + {width} <= blen THEN 'bad_body: varint too long in field {name}' ELSE {ends} END"
        elif kind == "fixed":
            reason = ends
        else:
            reason = (
                f"CASE WHEN n{i} IS NULL AND {before} + {width} <= blen THEN 'bad_body: varint too long in field {name}' "
                f"WHEN n{i} IS NULL THEN {ends} "
                f"WHEN len{i} < 0 THEN 'bad_body: negative length in field {name}' ELSE {ends} END"
            )
        whens.append(f"WHEN p{i} IS NULL THEN {reason}")
    return "CASE " + " ".join(whens) + " WHEN p7 <> blen THEN 'bad_body: bytes left over after the record' END"


# Every message with its writer-schema fields, or null fields and the reason it cannot be decoded.
DECODED_PERMISSIVE = DECODED_MESSAGES + f""",
reasons AS (
  SELECT "partition", "offset",
         CASE frame_problem
           WHEN 'null_value' THEN 'null_value: message value is null'
           WHEN 'short_frame' THEN 'short_frame: message is shorter than the 5-byte frame header'
           WHEN 'bad_magic' THEN 'bad_magic: first byte is not the 0x00 frame marker'
           WHEN 'unknown_schema' THEN 'unknown_schema: schema id is not registered for the subject'
           ELSE {_first_body_error()}
         END AS error
  FROM d7
)
SELECT d."partition", d."offset", d.schema_id, d.user_id, d.transaction_timestamp_millis, d.amount, d.currency,
       d.counterpart_id, d.ingestion_date, d.channel, r.error
FROM decoded d JOIN reasons r ON r."partition" = d."partition" AND r."offset" = d."offset"
"""

# Copies of the same bytes are one transaction.
DAILY_SPEND = GOOD_MESSAGES + """,
once AS (
  SELECT DISTINCT t.value, g.user_id, g.transaction_timestamp_millis AS ms, g.currency, g.amount
  FROM good g JOIN txn_topic t ON t."partition" = g."partition" AND t."offset" = g."offset"
)
SELECT user_id, DATE '1970-01-01' + floor(ms / 86400000.0)::INTEGER AS event_date, currency, count(*)::BIGINT AS transactions,
       coalesce(sum(amount) FILTER (WHERE amount > 0 AND NOT isnan(amount)), 0) AS paid,
       coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS refunded
FROM once GROUP BY ALL
"""

FEATURES_AT_EVENT_TIME = GOOD_MESSAGES + """
SELECT "partition", "offset", user_id, transaction_timestamp_millis,
       count(*) OVER (PARTITION BY user_id ORDER BY transaction_timestamp_millis
                      RANGE BETWEEN 604800000 PRECEDING AND CURRENT ROW)::BIGINT AS transactions_7d,
       sum(CASE WHEN amount > 0 AND NOT isnan(amount) THEN amount ELSE 0 END)
         OVER (PARTITION BY user_id, currency ORDER BY transaction_timestamp_millis
               RANGE BETWEEN 604800000 PRECEDING AND CURRENT ROW) AS spent_7d,
       min(transaction_timestamp_millis) OVER (PARTITION BY user_id, counterpart_id) = transaction_timestamp_millis AS new_counterpart
FROM good
"""

AMOUNT_DRIFT = GOOD_MESSAGES + """,
sent AS (
  SELECT epoch_us("timestamp") // 86400000000 AS day, currency, amount::FLOAT AS amount FROM good WHERE NOT isnan(amount)
),
compared AS (
  SELECT d.day, d.currency, s.amount, (s.day = d.day)::INTEGER AS own
  FROM (SELECT DISTINCT day, currency FROM sent) d JOIN sent s ON s.currency = d.currency AND s.day BETWEEN d.day - 7 AND d.day
),
shares AS (
  SELECT day, currency, sum(own) OVER up_to AS own, sum(1 - own) OVER up_to AS earlier,
         sum(own) OVER whole AS amounts, sum(1 - own) OVER whole AS earlier_amounts
  FROM compared
  WINDOW up_to AS (PARTITION BY day, currency ORDER BY amount RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (PARTITION BY day, currency)
)
SELECT strftime(DATE '1970-01-01' + day::INTEGER, '%Y-%m-%d') AS send_day, currency, amounts::BIGINT AS amounts,
       earlier_amounts::BIGINT AS earlier_amounts, max(abs(own / amounts - earlier / earlier_amounts)) AS drift
FROM shares WHERE earlier_amounts > 0 GROUP BY ALL
"""
