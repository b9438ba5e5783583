"""Reference SQL (DuckDB dialect) for the landing-metadata jobs, used to test them.

Views: ``landing_files``, ``dfm_docs``, ``refresh_params``, ``acct_changes``,
``party_changes``, ``acct_ods``, ``party_ods``.
"""

from __future__ import annotations

from tidemark.plans.account_sql import ACCOUNT_TABLE_ID, PARTY_TABLE_ID, metadata_ctes

_BOTH = metadata_ctes({ACCOUNT_TABLE_ID: "acct_changes", PARTY_TABLE_ID: "party_changes"})

LATEST_METADATA_FILES_SQL = f"WITH {_BOTH} SELECT table_id, kind, partition, file_name FROM latest_dfm"

FLAT_METADATA_COLUMNS_SQL = (
    f"WITH {_BOTH} SELECT file_path, table_id, col_name, ordinal, primary_key_pos FROM flat_cols")

CURRENT_METADATA_COLUMNS_SQL = (
    f"WITH {_BOTH} SELECT table_id, col_name, ordinal, primary_key_pos FROM cur_cols")

ALIGNED_COLUMNS_SQL = f"""
WITH {_BOTH}
SELECT table_id, col_name, ordinal, is_key, starts_with(col_name, 'header__') AS is_header FROM aligned
"""

_KEY_POSITIONS = """
key_pos AS (
  SELECT table_id,
         list_sort(coalesce(list(ordinal) FILTER (WHERE is_key), [])) AS key_ordinals,
         max(ordinal) AS max_ordinal
  FROM aligned GROUP BY table_id
)"""

KEY_POSITIONS_SQL = f"""
WITH {_BOTH}, {_KEY_POSITIONS}
SELECT table_id, key_ordinals, max_ordinal,
       list_transform(key_ordinals, lambda i: CAST(i - 1 AS INTEGER)) AS key_bits
FROM key_pos
"""


def _width(m: str) -> str:
    """Bit length of a hex string's value; 1 for zero."""
    s = f"ltrim({m}, '0')"
    return (f"CASE WHEN {m} IS NULL THEN NULL WHEN {s} = '' THEN 1 "
            f"ELSE CAST((length({s}) - 1) * 4 + floor(log2(CAST('0x' || substr({s}, 1, 1) AS INTEGER))) + 1 "
            f"AS INTEGER) END")


_WIDTHS = f"""
widths AS (
  SELECT table_id, max_mask, {_width('max_mask')} AS width FROM (
    SELECT '{ACCOUNT_TABLE_ID}' AS table_id, max(c.header__change_mask) AS max_mask
    FROM acct_changes c
    WHERE (c.data_entrada_raw_utc >= (SELECT max(data_entrada_silver_utc) FROM acct_ods)
           OR (SELECT max(data_entrada_silver_utc) FROM acct_ods) IS NULL)
      AND c.header__change_oper <> 'D' AND regexp_full_match(c.header__change_mask, '[0-9A-Fa-f]+')
    UNION ALL
    SELECT '{PARTY_TABLE_ID}', max(c.header__change_mask)
    FROM party_changes c
    WHERE (c.data_entrada_raw_utc >= (SELECT max(data_entrada_silver_utc) FROM party_ods)
           OR (SELECT max(data_entrada_silver_utc) FROM party_ods) IS NULL)
      AND c.header__change_oper <> 'D' AND regexp_full_match(c.header__change_mask, '[0-9A-Fa-f]+'))
)"""

MASK_WIDTHS_SQL = f"WITH {_WIDTHS} SELECT table_id, max_mask, width FROM widths"

BATCH_RELATIVE_KEY_BITS_SQL = f"""
WITH {_BOTH}, {_KEY_POSITIONS}, {_WIDTHS},
j AS (
  SELECT k.table_id, w.width, k.key_ordinals,
         CASE WHEN w.width IS NULL THEN NULL ELSE least(k.max_ordinal, w.width) END AS m
  FROM key_pos k LEFT JOIN widths w ON k.table_id = w.table_id
)
SELECT table_id, width, CAST(m AS BIGINT) AS m,
       coalesce(list_transform(list_filter(key_ordinals, lambda i: i < m),
                               lambda i: CAST((i - 1) + (width - m) AS INTEGER)), []) AS key_bits
FROM j
"""

VALIDATED_REFRESH_PARAMS_SQL = f"""
WITH {_BOTH},
cc AS (SELECT table_id, list(col_name) AS cols FROM cur_cols GROUP BY table_id),
pk AS (
  SELECT p.table_id, k.key_list, cc.cols,
         list_filter(k.key_list, lambda x: NOT list_contains(coalesce(cc.cols, []), x)) AS unknown_keys
  FROM refresh_params p JOIN param_keys k ON p.table_id = k.table_id
  LEFT JOIN cc ON p.table_id = cc.table_id
)
SELECT table_id, key_list, unknown_keys,
       CASE WHEN len(key_list) = 0 THEN 'no_keys'
            WHEN cols IS NULL THEN 'no_metadata'
            WHEN len(unknown_keys) > 0 THEN 'unknown_key'
            ELSE 'ok' END AS status
FROM pk
"""

METADATA_COVERAGE_SQL = f"""
WITH {_BOTH},
lp AS (
  SELECT table_id, max(partition) FILTER (WHERE kind = 'change') AS last_partition,
         coalesce(bool_or(file_name LIKE '%.dfm') FILTER (WHERE kind = 'full'), false) AS full_dfm
  FROM landing_files GROUP BY table_id
),
il AS (
  SELECT l.table_id, bool_or(l.file_name LIKE '%.dfm') AS dfm_in_last
  FROM landing_files l JOIN lp ON l.table_id = lp.table_id AND l.kind = 'change'
   AND l.partition = lp.last_partition
  GROUP BY l.table_id
),
hd AS (
  SELECT c.table_id, count(d.file_name) > 0 AS has_document
  FROM latest_dfm c LEFT JOIN dfm_docs d
    ON c.table_id = d.table_id AND c.kind = d.kind
   AND c.partition IS NOT DISTINCT FROM d.partition AND c.file_name = d.file_name
  GROUP BY c.table_id
)
SELECT lp.table_id, lp.last_partition, coalesce(il.dfm_in_last, false) AS dfm_in_last, lp.full_dfm,
       coalesce(c.kind, 'none') AS source, coalesce(hd.has_document, false) AS has_document
FROM lp LEFT JOIN il ON lp.table_id = il.table_id
LEFT JOIN latest_dfm c ON lp.table_id = c.table_id
LEFT JOIN hd ON lp.table_id = hd.table_id
"""

NORMALIZED_COLUMN_NAMES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
       regexp_replace(lower(strip_accents(trim(column_name))), '[^a-z0-9_]', '_', 'g') AS normalized_name
FROM information_schema.columns WHERE table_name IN ('acct_changes', 'party_changes')
"""

DROPPED_COLUMNS_SQL = """
WITH norm AS (
  SELECT table_name, column_name,
         regexp_replace(lower(strip_accents(trim(column_name))), '[^a-z0-9_]', '_', 'g') AS n
  FROM information_schema.columns
  WHERE table_name IN ('acct_changes', 'party_changes', 'acct_ods', 'party_ods')
)
SELECT t.table_name, t.column_name FROM norm t
WHERE t.table_name IN ('acct_ods', 'party_ods') AND t.n <> 'data_entrada_silver_utc'
  AND NOT EXISTS (SELECT 1 FROM norm l
                  WHERE l.table_name = CASE t.table_name WHEN 'acct_ods' THEN 'acct_changes'
                                                         ELSE 'party_changes' END
                    AND l.n = t.n)
"""

SCHEMA_HISTORY_SQL = f"""
WITH {_BOTH}, listed AS (
  SELECT file_path, col_name, ordinal, primary_key_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, col_name ORDER BY ordinal NULLS LAST, primary_key_pos NULLS LAST) AS r FROM flat_cols)
  WHERE r = 1
), numbered AS (
  SELECT table_id, file_path, partition, row_number() OVER (
    PARTITION BY table_id ORDER BY kind <> 'full', partition NULLS FIRST, file_name, file_path) AS n
  FROM dfm_docs WHERE file_path IN (SELECT file_path FROM listed)
), pairs AS (
  SELECT b.table_id, b.file_path, b.partition, a.file_path AS old_path FROM numbered a JOIN numbered b ON a.table_id = b.table_id AND b.n = a.n + 1
), old AS (SELECT p.file_path AS doc, l.* FROM pairs p JOIN listed l ON l.file_path = p.old_path),
new AS (SELECT p.file_path AS doc, l.* FROM pairs p JOIN listed l ON l.file_path = p.file_path)
SELECT p.table_id, p.file_path, p.partition, coalesce(old.col_name, new.col_name) AS col_name,
       CASE WHEN old.doc IS NULL THEN 'added' WHEN new.doc IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.ordinal AS old_ordinal, new.ordinal AS new_ordinal, old.primary_key_pos AS old_key_pos, new.primary_key_pos AS new_key_pos
FROM old FULL JOIN new ON old.doc = new.doc AND old.col_name = new.col_name JOIN pairs p ON p.file_path = coalesce(old.doc, new.doc)
WHERE old.doc IS NULL OR new.doc IS NULL OR old.ordinal IS DISTINCT FROM new.ordinal OR old.primary_key_pos IS DISTINCT FROM new.primary_key_pos
"""
