"""Reference SQL (DuckDB dialect) for the account jobs, used to test them.

Each constant states, as plain SQL over the lake tables registered as views
(``acct_changes``, ``acct_ods``, ``landing_files``, ``dfm_docs``,
``refresh_params``), what the matching Spark job returns. Ties on change time
and sequence are broken the same way the jobs break them (later arrival, then
later load wins), so results compare row for row.
"""

from __future__ import annotations

ACCOUNT_TABLE_ID = "cbs.corebank.dbo.account"
RUN_TS = "TIMESTAMP '2026-07-01 00:00:00'"

# Valid change mask: non-empty, hex digits only.
_VALID = "regexp_full_match({m}, '[0-9A-Fa-f]+')"


def _bit(m: str, b: str) -> str:
    return (f"(length({m}) > ({b}) // 4 AND ((CAST('0x' || substr({m}, length({m}) - ({b}) // 4, 1) "
            f"AS INTEGER) >> (({b}) % 4)) & 1) = 1)")


def _eff(a: str) -> str:
    return f"coalesce({a}.header__timestamp, {a}.data_carga_utc)"


def _seq(a: str) -> str:
    return f"TRY_CAST({a}.header__change_seq AS DECIMAL(38,0))"


_METADATA_TEMPLATE = f"""
latest_dfm AS (
  SELECT lp.table_id,
         CASE WHEN chg.f IS NOT NULL THEN 'change' WHEN lp.full_dfm IS NOT NULL THEN 'full' END AS kind,
         CASE WHEN chg.f IS NOT NULL THEN lp.p END AS partition,
         coalesce(chg.f, lp.full_dfm) AS file_name
  FROM (SELECT table_id,
               max(partition) FILTER (WHERE kind = 'change' AND partition IS NOT NULL) AS p,
               max(file_name) FILTER (WHERE kind = 'full' AND file_name LIKE '%.dfm') AS full_dfm
        FROM landing_files GROUP BY table_id) lp
  LEFT JOIN (SELECT l.table_id, max(l.file_name) AS f
             FROM landing_files l
             JOIN (SELECT table_id, max(partition) FILTER (WHERE kind = 'change' AND partition IS NOT NULL) AS p
                   FROM landing_files GROUP BY table_id) q
               ON l.table_id = q.table_id AND l.kind = 'change' AND l.partition = q.p
             WHERE l.file_name LIKE '%.dfm' GROUP BY l.table_id) chg
    ON lp.table_id = chg.table_id
),
flat_cols AS (
  SELECT file_path, table_id, kind, partition, file_name,
         lower(e ->> 'name') AS col_name,
         TRY_CAST(e ->> 'ordinal' AS BIGINT) AS ordinal,
         TRY_CAST(e ->> 'primaryKeyPos' AS BIGINT) AS primary_key_pos
  FROM (SELECT file_path, table_id, kind, partition, file_name,
               unnest(json_extract(doc, '$.dataInfo.columns[*]')) AS e
        FROM dfm_docs WHERE json_valid(doc))
  WHERE e ->> 'name' IS NOT NULL
),
cur_cols AS (
  SELECT f.table_id, f.col_name, f.ordinal, f.primary_key_pos
  FROM flat_cols f JOIN latest_dfm c
    ON f.table_id = c.table_id AND f.kind = c.kind
   AND f.partition IS NOT DISTINCT FROM c.partition AND f.file_name = c.file_name
),
param_keys AS (
  SELECT table_id, list_filter(list_transform(string_split(keys, ','), lambda x: lower(trim(x))), lambda x: x <> '') AS key_list
  FROM refresh_params
),
log_cols AS ({{LOG_COLS}}
),
aligned AS (
  SELECT c.table_id, c.col_name, c.ordinal,
         coalesce(list_contains(p.key_list, c.col_name), false) AS is_key
  FROM cur_cols c JOIN log_cols l ON c.table_id = l.table_id AND c.col_name = l.col_name
  LEFT JOIN param_keys p ON c.table_id = p.table_id
),
key_bits AS (
  SELECT ordinal - 1 AS bit FROM aligned WHERE table_id = '{ACCOUNT_TABLE_ID}' AND is_key
)"""

PARTY_TABLE_ID = "crm.crmdb.crm_owner.party"


def metadata_ctes(logs: dict[str, str]) -> str:
    """Metadata CTEs with the columns of the given change logs (table id -> view)."""
    union = "\n  UNION ALL\n".join(
        f"  SELECT '{tid}' AS table_id, lower(column_name) AS col_name "
        f"FROM information_schema.columns WHERE table_name = '{view}'"
        for tid, view in logs.items())
    return _METADATA_TEMPLATE.replace("{LOG_COLS}", "\n" + union)


METADATA_CTES = metadata_ctes({ACCOUNT_TABLE_ID: "acct_changes"})

INCREMENT_CTES = f"""
wm AS (SELECT max(data_entrada_silver_utc) AS w FROM acct_ods),
inc AS (
  SELECT c.* FROM acct_changes c, wm WHERE wm.w IS NULL OR c.data_entrada_raw_utc >= wm.w
)"""


def _repair_ctes(source: str, bits: str = "key_bits") -> str:
    """Key changes, before images, purge, latest and earliest images over ``source``."""
    return f"""
kc AS (
  SELECT r.* FROM {source} r
  WHERE r.header__change_oper = 'U' AND {_VALID.format(m='r.header__change_mask')}
    AND EXISTS (SELECT 1 FROM {bits} k WHERE {_bit('r.header__change_mask', 'k.bit')})
),
bimg AS (
  SELECT r.* FROM {source} r
  WHERE r.header__change_oper = 'B' AND r.header__change_seq IS NOT NULL
    AND r.header__change_seq IN (SELECT header__change_seq FROM kc)
),
cleaned AS (
  SELECT r.* FROM {source} r
  WHERE NOT EXISTS (
    SELECT 1 FROM bimg b
    WHERE b.branch_id = r.branch_id AND b.account_no = r.account_no
      AND {_eff('r')} <= {_eff('b')}
      AND coalesce({_seq('r')}, 0) < coalesce({_seq('b')}, 0))
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY r.branch_id, r.account_no
      ORDER BY r.header__timestamp DESC NULLS LAST, {_seq('r')} DESC NULLS LAST,
               r.data_entrada_raw_utc DESC, r.data_carga_utc DESC) AS rn
    FROM cleaned r WHERE r.header__change_oper IN ('I', 'U', 'D'))
  WHERE rn = 1
),
earliest_b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY r.branch_id, r.account_no
      ORDER BY r.header__timestamp ASC NULLS FIRST, {_seq('r')} ASC NULLS FIRST,
               r.data_entrada_raw_utc ASC, r.data_carga_utc ASC) AS rn
    FROM bimg r)
  WHERE rn = 1
)"""


def _newer(t: str, l: str, tie_break_on_seq: bool = False) -> str:
    rule = f"coalesce({_eff(t)} < {_eff(l)}, false)"
    if tie_break_on_seq:
        rule = (f"({rule} OR coalesce({_eff(t)} = {_eff(l)} AND coalesce({_seq(l)}, 0) > "
                f"coalesce({_seq(t)}, 0), false))")
    return rule


def _merge_ctes(target: str, tie_break_on_seq: bool = False) -> str:
    return f"""
survivors AS (
  SELECT t.* FROM {target} t
  WHERE NOT EXISTS (
    SELECT 1 FROM earliest_b b
    WHERE b.branch_id = t.branch_id AND b.account_no = t.account_no AND {_eff('t')} < {_eff('b')})
),
updated AS (
  SELECT t.*, {_newer('t', 'l', tie_break_on_seq)} AS take, l AS lrow
  FROM survivors t LEFT JOIN latest l ON t.branch_id = l.branch_id AND t.account_no = l.account_no
),
inserted AS (
  SELECT l.*, {RUN_TS} AS data_entrada_silver_utc FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM survivors t WHERE t.branch_id = l.branch_id AND t.account_no = l.account_no)
)"""


_COLS = ["header__change_seq", "header__change_oper", "header__change_mask", "header__stream_position",
         "header__operation", "header__transaction_id", "header__timestamp", "branch_id", "account_no",
         "holder_party_id", "product_code", "currency", "status", "balance", "credit_limit", "opened_on",
         "closed_on", "last_txn_at", "notes", "risk_band", "data_carga_utc", "data_entrada_raw_utc"]

_UPDATED_SELECT = ", ".join(
    [f"CASE WHEN take THEN lrow.{c} ELSE {c} END AS {c}" for c in _COLS]
    + [f"CASE WHEN take THEN {RUN_TS} ELSE data_entrada_silver_utc END AS data_entrada_silver_utc"]
)

REFRESHED_ACCOUNTS_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}, {_merge_ctes('acct_ods')}
SELECT {_UPDATED_SELECT} FROM updated
UNION ALL
SELECT * FROM inserted
"""

REFRESHED_ACCOUNTS_SEQ_TIEBREAK_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}, {_merge_ctes('acct_ods', True)}
SELECT {_UPDATED_SELECT} FROM updated
UNION ALL
SELECT * FROM inserted
"""

_LOOKBACK_INCREMENT = """
wm AS (SELECT max(data_entrada_raw_utc) - INTERVAL 24 HOUR AS w FROM acct_ods),
inc AS (
  SELECT c.* FROM acct_changes c, wm WHERE wm.w IS NULL OR c.data_entrada_raw_utc >= wm.w
)"""

REFRESHED_ACCOUNTS_LOOKBACK_SQL = f"""
WITH {METADATA_CTES}, {_LOOKBACK_INCREMENT}, {_repair_ctes('inc')}, {_merge_ctes('acct_ods')}
SELECT {_UPDATED_SELECT} FROM updated
UNION ALL
SELECT * FROM inserted
"""

# Key bits relative to the widest valid non-delete mask of the increment.
_RELATIVE_BITS = """
kp AS (
  SELECT list_sort(list(ordinal) FILTER (WHERE is_key)) AS ords, max(ordinal) AS mo
  FROM aligned WHERE table_id = 'cbs.corebank.dbo.account'
),
mx AS (
  SELECT ltrim(max(header__change_mask), '0') AS s FROM inc
  WHERE header__change_oper <> 'D' AND regexp_full_match(header__change_mask, '[0-9A-Fa-f]+')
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
)"""

REFRESHED_ACCOUNTS_BATCH_RELATIVE_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_RELATIVE_BITS}, {_repair_ctes('inc', 'rel_bits')}, {_merge_ctes('acct_ods')}
SELECT {_UPDATED_SELECT} FROM updated
UNION ALL
SELECT * FROM inserted
"""

KEY_CHANGES_BATCH_RELATIVE_SQL = (
    f"WITH {METADATA_CTES}, {INCREMENT_CTES}, {_RELATIVE_BITS}, {_repair_ctes('inc', 'rel_bits')} "
    "SELECT * FROM kc")

BOOTSTRAPPED_ACCOUNTS_SQL = f"""
WITH {METADATA_CTES}, {_repair_ctes('acct_changes')}
SELECT *, {RUN_TS} AS data_entrada_silver_utc FROM latest
"""

# Compaction rewrites files only: every row, column and type stays as it is.
COMPACTED_ACCOUNTS_SQL = "SELECT * FROM acct_ods"

LIVE_ACCOUNTS_SQL = "SELECT * FROM acct_ods WHERE header__change_oper IN ('I', 'U')"

ACCOUNT_WATERMARK_SQL = "SELECT max(data_entrada_silver_utc) AS watermark FROM acct_ods"

ACCOUNT_INCREMENT_SQL = f"""
WITH {INCREMENT_CTES}
SELECT *, {RUN_TS} AS data_entrada_silver_utc FROM inc
"""

KEY_CHANGES_SQL = f"WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')} SELECT * FROM kc"
BEFORE_IMAGES_SQL = f"WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')} SELECT * FROM bimg"
PURGED_INCREMENT_SQL = f"WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')} SELECT * FROM cleaned"
LATEST_CHANGES_SQL = f"WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')} SELECT * FROM latest"
EARLIEST_BEFORE_IMAGES_SQL = (
    f"WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')} SELECT * FROM earliest_b")

TARGET_AFTER_KEY_DELETES_SQL = (
    f"WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}, {_merge_ctes('acct_ods')} "
    "SELECT * FROM survivors")

TARGET_AFTER_UPDATES_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}, {_merge_ctes('acct_ods')},
upd AS (
  SELECT t.*, {_newer('t', 'l')} AS take, l AS lrow
  FROM acct_ods t LEFT JOIN latest l ON t.branch_id = l.branch_id AND t.account_no = l.account_no
)
SELECT {_UPDATED_SELECT} FROM upd
"""

TARGET_AFTER_INSERTS_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}
SELECT * FROM acct_ods
UNION ALL
SELECT l.*, {RUN_TS} AS data_entrada_silver_utc FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM acct_ods t WHERE t.branch_id = l.branch_id AND t.account_no = l.account_no)
"""

INCREMENT_PROFILE_SQL = f"""
WITH {METADATA_CTES}, {INCREMENT_CTES}, {_repair_ctes('inc')}
SELECT (SELECT count(*) FROM inc) AS increment_rows,
       (SELECT count(*) FROM inc WHERE header__change_oper <> 'D') AS non_delete_rows,
       (SELECT count(*) FROM kc) AS key_change_rows
"""
