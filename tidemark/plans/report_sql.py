"""Reference SQL (DuckDB dialect) for the audit, history and monitoring jobs,
used to test them. Views as in ``tidemark.plans.account_sql``."""

from __future__ import annotations

from tidemark.plans.account_sql import (
    INCREMENT_CTES,
    METADATA_CTES,
    RUN_TS,
    _UPDATED_SELECT,
    _VALID,
    _bit,
    _eff,
    _merge_ctes,
    _repair_ctes,
    _seq,
)

_ROW = "header__change_seq, header__change_oper, branch_id, account_no, data_entrada_raw_utc"
_IS_VALID = _VALID.format(m="header__change_mask")

EFFECTIVE_TIMES_SQL = f"SELECT {_ROW}, coalesce(header__timestamp, data_carga_utc) AS eff FROM acct_changes"

DECODED_MASKS_SQL = f"""
SELECT {_ROW}, header__change_mask,
  CASE WHEN header__change_mask IS NULL THEN NULL
       WHEN header__change_mask = '' THEN CAST([] AS INTEGER[])
       WHEN NOT {_IS_VALID} THEN NULL
       ELSE [CAST(o AS INTEGER) FOR o IN range(1, length(header__change_mask) * 4 + 1)
             IF {_bit('header__change_mask', 'o - 1')}] END AS changed_ordinals
FROM acct_changes
"""

QUARANTINED_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN header__change_oper IS NULL OR header__change_oper NOT IN ('I', 'U', 'D', 'B') THEN 'bad_oper'
    WHEN branch_id IS NULL OR account_no IS NULL THEN 'null_key'
    WHEN header__change_seq IS NOT NULL AND NOT regexp_full_match(header__change_seq, '[0-9]+') THEN 'bad_seq'
    WHEN header__change_oper = 'U' AND NOT coalesce({_IS_VALID}, false) THEN 'bad_mask'
    WHEN data_carga_utc IS NULL OR data_entrada_raw_utc IS NULL THEN 'no_load_time'
  END AS reason FROM acct_changes)
WHERE reason IS NOT NULL
"""

DUPLICATED_CHANGES_SQL = "SELECT *, count(*) AS copies FROM acct_changes GROUP BY ALL HAVING count(*) > 1"

UNPAIRED_HALVES_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}
SELECT r.*, 'before_without_update' AS problem FROM inc r
WHERE r.header__change_oper = 'B' AND (r.header__change_seq IS NULL OR r.header__change_seq NOT IN (
  SELECT header__change_seq FROM inc WHERE header__change_oper = 'U' AND header__change_seq IS NOT NULL))
UNION ALL
SELECT r.*, 'key_change_without_before' FROM kc r
WHERE r.header__change_seq IS NULL OR r.header__change_seq NOT IN (
  SELECT header__change_seq FROM inc WHERE header__change_oper = 'B' AND header__change_seq IS NOT NULL)
"""

STALE_CHANGES_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}
SELECT l.branch_id, l.account_no, l.header__change_seq AS change_seq, {_eff('l')} AS change_eff,
       {_eff('t')} AS target_eff, {_eff('t')} = {_eff('l')} AS same_time
FROM latest l JOIN acct_ods t ON t.branch_id = l.branch_id AND t.account_no = l.account_no
WHERE {_eff('t')} >= {_eff('l')}
"""

_LOG_KEY_CHANGES = f"""
kcu AS (
  SELECT r.* FROM acct_changes r
  WHERE r.header__change_oper = 'U' AND r.header__change_seq IS NOT NULL
    AND {_VALID.format(m='r.header__change_mask')}
    AND EXISTS (SELECT 1 FROM key_bits k WHERE {_bit('r.header__change_mask', 'k.bit')})
)"""

STRANDED_KEYS_SQL = f"""
WITH {METADATA_CTES}, {_LOG_KEY_CHANGES},
pairs AS (
  SELECT b.branch_id, b.account_no, u.branch_id AS new_branch_id, u.account_no AS new_account_no,
         b.header__change_seq AS change_seq, {_eff('b')} AS b_eff
  FROM acct_changes b JOIN kcu u ON b.header__change_seq = u.header__change_seq
  WHERE b.header__change_oper = 'B'
)
SELECT t.branch_id, t.account_no, p.new_branch_id, p.new_account_no, p.change_seq,
       t.header__change_oper AS target_oper
FROM acct_ods t JOIN pairs p ON t.branch_id = p.branch_id AND t.account_no = p.account_no
WHERE {_eff('t')} < p.b_eff
"""

LAYOUT_DISAGREEMENTS_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES},
kp AS (
  SELECT list_sort(list(ordinal) FILTER (WHERE is_key)) AS ords, max(ordinal) AS mo
  FROM aligned WHERE table_id = 'cbs.corebank.dbo.account'
),
mx AS (
  SELECT ltrim(max(header__change_mask), '0') AS s FROM inc
  WHERE header__change_oper <> 'D' AND {_IS_VALID}
),
wd AS (
  SELECT CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 1
              ELSE CAST((length(s) - 1) * 4 + floor(log2(CAST('0x' || substr(s, 1, 1) AS INTEGER))) + 1 AS INTEGER)
         END AS n FROM mx
),
rel_bits AS (
  SELECT unnest(list_transform(list_filter(ords, lambda i: i < least(mo, n)),
                               lambda i: (i - 1) + (n - least(mo, n)))) AS bit
  FROM kp, wd WHERE n IS NOT NULL
),
flags AS (
  SELECT r.header__change_seq, r.branch_id, r.account_no, r.header__change_mask,
    coalesce(r.header__change_oper = 'U' AND {_VALID.format(m='r.header__change_mask')}
      AND EXISTS (SELECT 1 FROM key_bits k WHERE {_bit('r.header__change_mask', 'k.bit')}), false) AS fixed_flag,
    coalesce(r.header__change_oper = 'U' AND {_VALID.format(m='r.header__change_mask')}
      AND EXISTS (SELECT 1 FROM rel_bits k WHERE {_bit('r.header__change_mask', 'k.bit')}), false) AS relative_flag
  FROM inc r
)
SELECT * FROM flags WHERE fixed_flag <> relative_flag
"""

UNAPPLIED_CHANGES_SQL = f"""
WITH wm AS (SELECT max(data_entrada_silver_utc) AS w FROM acct_ods)
SELECT c.* FROM acct_changes c, wm
WHERE c.data_entrada_raw_utc < wm.w AND c.header__change_oper IN ('I', 'U', 'D')
  AND NOT EXISTS (SELECT 1 FROM acct_ods t WHERE t.branch_id = c.branch_id AND t.account_no = c.account_no
                  AND {_eff('t')} >= {_eff('c')})
  AND NOT EXISTS (SELECT 1 FROM acct_changes b WHERE b.header__change_oper = 'B'
                  AND b.branch_id = c.branch_id AND b.account_no = c.account_no AND {_seq('b')} > {_seq('c')})
"""

ORPHAN_HOLDERS_SQL = """
SELECT a.branch_id, a.account_no, a.holder_party_id FROM acct_ods a
WHERE a.header__change_oper IN ('I', 'U') AND a.holder_party_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party_ods p WHERE p.header__change_oper IN ('I', 'U')
                  AND p.party_id = a.holder_party_id)
"""

ACCOUNTS_WITH_HOLDER_SQL = """
SELECT a.branch_id, a.account_no, a.product_code, a.currency, a.balance, a.holder_party_id,
       p.party_type, p.full_name
FROM (SELECT * FROM acct_ods WHERE header__change_oper IN ('I', 'U')) a
LEFT JOIN (SELECT * FROM party_ods WHERE header__change_oper IN ('I', 'U')) p
  ON p.party_id = a.holder_party_id
"""

POINT_IN_TIME_SQL = f"""
WITH {METADATA_CTES},
upto AS (SELECT * FROM acct_changes WHERE coalesce(header__timestamp, data_carga_utc) <= TIMESTAMP '2026-04-30 23:59:59'),
{_repair_ctes('upto')}
SELECT * FROM latest
"""

HISTORY_INTERVALS_SQL = f"""
WITH {METADATA_CTES}, {_repair_ctes('acct_changes')},
h AS (SELECT DISTINCT * FROM cleaned WHERE header__change_oper IN ('I', 'U', 'D'))
SELECT branch_id, account_no, header__change_seq, header__change_oper, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM (
  SELECT *, coalesce(header__timestamp, data_carga_utc) AS valid_from,
         lead(coalesce(header__timestamp, data_carga_utc)) OVER (
           PARTITION BY branch_id, account_no
           ORDER BY coalesce(header__timestamp, data_carga_utc) ASC NULLS FIRST,
                    TRY_CAST(header__change_seq AS DECIMAL(38,0)) ASC NULLS FIRST) AS valid_to
  FROM h)
"""

KEY_CHAINS_SQL = f"""
WITH RECURSIVE {METADATA_CTES}, {_LOG_KEY_CHANGES},
e AS (
  SELECT DISTINCT b.branch_id AS sb, b.account_no AS sa, u.branch_id AS db, u.account_no AS da,
         {_seq('u')} AS s
  FROM acct_changes b JOIN kcu u ON b.header__change_seq = u.header__change_seq
  WHERE b.header__change_oper = 'B'
    AND (b.branch_id IS DISTINCT FROM u.branch_id OR b.account_no IS DISTINCT FROM u.account_no)
),
top_e AS (
  SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.sb = e.sb AND e2.sa = e.sa AND e2.s > e.s)
),
walk(sb, sa, cb, ca, last_s, hops) AS (
  SELECT sb, sa, db, da, s, 1 FROM top_e
  UNION ALL
  SELECT w.sb, w.sa, t.db, t.da, t.s, w.hops + 1
  FROM walk w JOIN top_e t ON t.sb = w.cb AND t.sa = w.ca AND t.s > w.last_s
)
SELECT sb AS start_branch_id, sa AS start_account_no, cb AS final_branch_id, ca AS final_account_no,
       CAST(hops AS INTEGER) AS hops
FROM walk QUALIFY row_number() OVER (PARTITION BY sb, sa ORDER BY hops DESC) = 1
"""

DAILY_VOLUME_SQL = """
SELECT 'acct_changes' AS table_name, CAST(data_entrada_raw_utc AS DATE) AS day, header__change_oper,
       count(*) AS rows FROM acct_changes GROUP BY ALL
UNION ALL
SELECT 'party_changes', CAST(data_entrada_raw_utc AS DATE), header__change_oper, count(*)
FROM party_changes GROUP BY ALL
"""

TOP_CHANGED_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, branch_id ASC NULLS FIRST, account_no ASC NULLS FIRST)
            AS INTEGER) AS rank, branch_id, account_no, changes
FROM (SELECT branch_id, account_no, count(*) AS changes FROM acct_changes
      WHERE header__change_oper IN ('I', 'U', 'D') GROUP BY ALL)
ORDER BY rank LIMIT 20
"""

COLUMN_CHANGE_COUNTS_SQL = f"""
WITH {METADATA_CTES},
upd AS (SELECT header__change_mask AS m FROM acct_changes
        WHERE header__change_oper = 'U' AND {_VALID.format(m='header__change_mask')})
SELECT c.col_name, c.ordinal,
       (SELECT count(*) FROM upd WHERE c.ordinal >= 1 AND {_bit('upd.m', 'c.ordinal - 1')}) AS updates
FROM cur_cols c WHERE c.table_id = 'cbs.corebank.dbo.account'
"""

_LOG_COLUMNS = ["header__change_seq", "header__change_oper", "header__change_mask", "header__stream_position",
                "header__operation", "header__transaction_id", "header__timestamp", "branch_id", "account_no",
                "holder_party_id", "product_code", "currency", "status", "balance", "credit_limit", "opened_on",
                "closed_on", "last_txn_at", "notes", "risk_band", "data_carga_utc", "data_entrada_raw_utc"]
_SAME = " AND ".join(f"t.{c} IS NOT DISTINCT FROM r.{c}" for c in _LOG_COLUMNS)

RECONCILED_KEYS_SQL = f"""
WITH {METADATA_CTES},
wm AS (SELECT max(data_entrada_silver_utc) AS w FROM acct_ods),
pre AS (SELECT c.* FROM acct_changes c, wm WHERE c.data_entrada_raw_utc < wm.w),
{_repair_ctes('pre')},
j AS (
  SELECT coalesce(t.branch_id, r.branch_id) AS branch_id, coalesce(t.account_no, r.account_no) AS account_no,
         t.p AS tp, r.p AS rp, coalesce({_SAME}, false) AS same
  FROM (SELECT *, true AS p FROM acct_ods) t
  FULL OUTER JOIN (SELECT *, true AS p FROM latest) r
    ON t.branch_id IS NOT DISTINCT FROM r.branch_id AND t.account_no IS NOT DISTINCT FROM r.account_no
),
g AS (
  SELECT branch_id, account_no, bool_or(tp IS NOT NULL) AS in_target, bool_or(rp IS NOT NULL) AS in_replay,
         bool_or(same AND tp IS NOT NULL AND rp IS NOT NULL) AS same_image, bool_and(same) AS all_same
  FROM j GROUP BY branch_id, account_no
)
SELECT branch_id, account_no, in_target, in_replay, same_image FROM g
WHERE NOT (in_target AND in_replay AND all_same)
"""

CHANGED_KEYS_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}, {_merge_ctes('acct_ods')},
res AS (SELECT {_UPDATED_SELECT} FROM updated UNION ALL SELECT * FROM inserted),
b AS (SELECT DISTINCT branch_id, account_no, true AS p FROM acct_ods),
a AS (
  SELECT branch_id, account_no, true AS p, bool_or(data_entrada_silver_utc = {RUN_TS}) AS stamped,
         max(header__change_oper) FILTER (WHERE data_entrada_silver_utc = {RUN_TS}) AS new_oper
  FROM res GROUP BY branch_id, account_no
),
j AS (
  SELECT coalesce(b.branch_id, a.branch_id) AS branch_id, coalesce(b.account_no, a.account_no) AS account_no,
         CASE WHEN a.p IS NULL THEN 'deleted' WHEN b.p IS NULL THEN 'inserted'
              WHEN a.stamped THEN 'updated' END AS change_kind, a.new_oper
  FROM b FULL OUTER JOIN a
    ON b.branch_id IS NOT DISTINCT FROM a.branch_id AND b.account_no IS NOT DISTINCT FROM a.account_no
)
SELECT branch_id, account_no, change_kind,
       CASE WHEN change_kind = 'deleted' THEN NULL ELSE new_oper END AS new_oper,
       CASE WHEN change_kind = 'deleted' THEN NULL ELSE {RUN_TS} END AS new_silver
FROM j WHERE change_kind IS NOT NULL
"""

REFRESH_SUMMARY_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}, {_merge_ctes('acct_ods')},
res AS (SELECT {_UPDATED_SELECT} FROM updated UNION ALL SELECT * FROM inserted)
SELECT (SELECT count(*) FROM inc) AS increment_rows,
       (SELECT count(*) FROM inc WHERE header__change_oper <> 'D') AS non_delete_rows,
       (SELECT count(*) FROM kc) AS key_change_rows,
       (SELECT count(*) FROM bimg) AS before_image_rows,
       (SELECT count(*) FROM inc) - (SELECT count(*) FROM cleaned) AS purged_rows,
       (SELECT count(*) FROM latest) AS latest_rows,
       (SELECT count(*) FROM acct_ods) - (SELECT count(*) FROM survivors) AS deleted_rows,
       (SELECT count(*) FROM updated WHERE take) AS updated_rows,
       (SELECT count(*) FROM inserted) AS inserted_rows,
       (SELECT count(*) FROM res) AS result_rows,
       (SELECT count(*) FROM res WHERE header__change_oper = 'D') AS tombstone_rows
"""

ACCOUNT_CHANGES_WITH_HOLDER_SQL = """
SELECT c.branch_id, c.account_no, c.header__change_seq, c.header__change_oper,
       coalesce(c.header__timestamp, c.data_carga_utc) AS effective_time, c.holder_party_id,
       i.holder_change_seq, i.party_type, i.full_name, i.city
FROM acct_changes c LEFT JOIN LATERAL (
  SELECT CASE WHEN there THEN header__change_seq END AS holder_change_seq, CASE WHEN there THEN party_type END AS party_type,
         CASE WHEN there THEN full_name END AS full_name, CASE WHEN there THEN city END AS city
  FROM (SELECT *, header__change_oper IN ('I', 'U') AS there FROM party_changes) p
  WHERE p.header__change_oper IN ('I', 'U', 'D', 'B') AND p.party_id = c.holder_party_id
    AND coalesce(p.header__timestamp, p.data_carga_utc) <= coalesce(c.header__timestamp, c.data_carga_utc)
  ORDER BY coalesce(p.header__timestamp, p.data_carga_utc) DESC, TRY_CAST(p.header__change_seq AS HUGEINT) DESC NULLS LAST
  LIMIT 1) i ON true
WHERE c.header__change_oper IN ('I', 'U')
"""

DAILY_BALANCES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) r(d)),
changes AS (SELECT *, coalesce(header__timestamp, data_carga_utc) AS eff, TRY_CAST(header__change_seq AS HUGEINT) AS seq FROM acct_changes),
states AS (
  SELECT day, header__change_oper AS oper, balance, product_code, currency, row_number() OVER (
    PARTITION BY day, branch_id, account_no
    ORDER BY eff DESC NULLS LAST, seq DESC NULLS LAST, data_entrada_raw_utc DESC NULLS LAST, header__change_oper DESC NULLS LAST,
             balance DESC NULLS LAST, product_code DESC NULLS LAST, currency DESC NULLS LAST) AS r
  FROM days JOIN changes ON eff < day + INTERVAL 1 DAY)
SELECT day, upper(trim(product_code)) AS product_code, upper(trim(currency)) AS currency, count(*) AS accounts,
       CAST(sum(coalesce(balance, 0)) AS DECIMAL(28, 2)) AS balance
FROM states WHERE r = 1 AND oper IN ('I', 'U') GROUP BY ALL
"""

_FIELDS = ["branch_id", "account_no", "holder_party_id", "product_code", "currency", "status", "balance", "credit_limit",
           "opened_on", "closed_on", "last_txn_at", "notes", "risk_band"]
_PLACE = ", ".join(f"{c} NULLS FIRST" for c in ("eff", "seq", *_FIELDS, "header__change_oper"))
_IMAGE = "{" + ", ".join(f"'{c}': {c}" for c in _FIELDS) + "}"


def _text(value: str) -> str:
    return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')" if value.endswith("last_txn_at") else f"CAST({value} AS VARCHAR)"


FIELD_CHANGES_SQL = f"""
WITH once AS (SELECT * EXCLUDE (data_carga_utc, data_entrada_raw_utc), min(data_carga_utc) AS load FROM acct_changes GROUP BY ALL),
timed AS (SELECT *, coalesce(header__timestamp, load) AS eff, TRY_CAST(header__change_seq AS HUGEINT) AS seq, {_IMAGE} AS image FROM once),
before AS (SELECT header__change_seq AS pair, first(image ORDER BY {_PLACE}) AS old FROM timed
           WHERE header__change_oper = 'B' AND header__change_seq IS NOT NULL GROUP BY ALL),
states AS (SELECT *, lag(image) OVER (PARTITION BY branch_id, account_no ORDER BY {_PLACE}) AS previous
           FROM timed WHERE header__change_oper IN ('I', 'U', 'D')),
compared AS (SELECT s.*, CASE WHEN b.pair IS NOT NULL THEN b.old ELSE s.previous END AS old
             FROM states s LEFT JOIN before b ON s.header__change_seq = b.pair WHERE s.header__change_oper = 'U')
""" + " UNION ALL ".join(f"""
SELECT branch_id, account_no, header__change_seq, eff AS changed_at, '{c}' AS col_name, {_text(f"old.{c}")} AS old_value, {_text(c)} AS new_value
FROM compared WHERE old IS NOT NULL AND old.{c} IS DISTINCT FROM {c}""" for c in _FIELDS)

CURRENT_HOLDER_NUMBERS_SQL = """
WITH RECURSIVE log AS (SELECT * FROM party_changes WHERE data_entrada_raw_utc < (SELECT max(data_entrada_silver_utc) FROM party_ods)),
edges AS (
  SELECT DISTINCT b.party_id AS old, u.party_id AS new, CAST(u.header__change_seq AS HUGEINT) AS seq
  FROM log b JOIN log u USING (header__change_seq)
  WHERE b.header__change_oper = 'B' AND u.header__change_oper = 'U' AND b.party_id <> u.party_id),
best AS (SELECT * FROM edges QUALIFY row_number() OVER (PARTITION BY old ORDER BY seq DESC, new) = 1),
walks AS (
  SELECT old AS start, new AS number, seq, 1 AS hops FROM best
  UNION ALL
  SELECT w.start, b.new, b.seq, w.hops + 1 FROM walks w JOIN best b ON b.old = w.number AND b.seq > w.seq)
SELECT a.branch_id, a.account_no, a.holder_party_id, coalesce(w.number, a.holder_party_id) AS current_party_id, coalesce(w.hops, 0) AS renumberings
FROM acct_ods a LEFT JOIN (SELECT start, max_by(number, hops) AS number, max(hops) AS hops FROM walks GROUP BY start) w ON a.holder_party_id = w.start
WHERE a.header__change_oper IN ('I', 'U')
"""
