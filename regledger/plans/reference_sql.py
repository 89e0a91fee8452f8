"""Reference SQL for the table jobs, written plainly and step by step.

Each constant states in ANSI-style SQL (DuckDB dialect) what one job of
:mod:`regledger.plans.jobs` returns, over the stored tables registered as
views under their own names.  The merge is written as the literal sequence
of its steps (close removed, find changed, close superseded, insert changed,
insert new), independent of the single-pass plan the library runs, so the
two can be compared.
"""

from __future__ import annotations

OPEN = "DATE '5999-12-31'"
NINE = (
    "msp_adding_dt, msp_type_flg, msp_category_flg, new_msp_flg, social_company_flg, "
    "employees_cnt, inn_num, ogrn_num, client_nm"
)
HISTORY = f"id, {NINE}, effective_from_dt, effective_to_dt, is_active_flg, processed_dttm"

# register_records flattened to the nine text fields
FLAT = """flat AS (
  SELECT file_nm, report_dt, doc_id,
    adding_dt AS msp_adding_dt, subject_type_cd AS msp_type_flg, category_cd AS msp_category_flg,
    new_flag_cd AS new_msp_flg, social_flag_cd AS social_company_flg, headcount AS employees_cnt,
    CASE WHEN coalesce(len(company), 0) > 0 THEN company[1].inn
         WHEN coalesce(len(proprietor), 0) > 0 THEN proprietor[1].inn END AS inn_num,
    CASE WHEN coalesce(len(company), 0) > 0 THEN company[1].ogrn
         WHEN coalesce(len(proprietor), 0) > 0 THEN proprietor[1].ogrnip END AS ogrn_num,
    CASE WHEN coalesce(len(company), 0) > 0 THEN substring(company[1].short_nm, 1, 150)
         WHEN coalesce(len(proprietor), 0) > 0 THEN substring(
           CASE WHEN coalesce(len(proprietor[1].person_name), 0) = 0 THEN ''
                ELSE concat_ws('', ' ' || proprietor[1].person_name[1].surname,
                                   ' ' || proprietor[1].person_name[1].given_nm,
                                   ' ' || proprietor[1].person_name[1].patronymic) END, 1, 150) END AS client_nm
  FROM register_records)"""


def _int(col: str, typ: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(nullif({col}, ''), '\\s*[+-]?[0-9]+\\s*') "
        f"THEN try_cast(trim({col}) AS {typ}) END"
    )


def _date(col: str) -> str:
    v = f"nullif({col}, '')"
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') THEN try_cast(printf('%04d-%02d-%02d', "
        f"split_part({v}, '.', 3)::INT, split_part({v}, '.', 2)::INT, split_part({v}, '.', 1)::INT) AS DATE) END"
    )


def _text(col: str, n: int) -> str:
    return f"CASE WHEN length(nullif({col}, '')) <= {n} THEN nullif({col}, '') END"


TYPED_VALUES = {
    "msp_adding_dt": _date("msp_adding_dt"),
    "msp_type_flg": _int("msp_type_flg", "SMALLINT"),
    "msp_category_flg": _int("msp_category_flg", "SMALLINT"),
    "new_msp_flg": _int("new_msp_flg", "SMALLINT"),
    "social_company_flg": _int("social_company_flg", "SMALLINT"),
    "employees_cnt": _int("employees_cnt", "INTEGER"),
    "inn_num": _text("inn_num", 12),
    "ogrn_num": _text("ogrn_num", 15),
    "client_nm": _text("client_nm", 150),
}


def typed(src: str, keep: str, name: str = "typed") -> str:
    """A CTE typing the nine text fields of ``src``, with a bad_cols list."""
    values = ",\n    ".join(f"{e} AS {c}" for c, e in TYPED_VALUES.items())
    bad = ", ".join(
        f"CASE WHEN nullif({c}, '') IS NOT NULL AND ({e}) IS NULL THEN '{c}' END" for c, e in TYPED_VALUES.items()
    )
    return f"""{name} AS (
  SELECT {keep}{', ' if keep else ''}{values},
    list_filter([{bad}], lambda x: x IS NOT NULL) AS bad_cols
  FROM {src})"""


def snapshot_of(day: str) -> str:
    """CTEs flat, typed and s: the typed XML dump of one report date."""
    return f"""{FLAT},
{typed(f"flat WHERE report_dt = DATE '{day}'", "report_dt")},
s AS (SELECT {NINE} FROM typed)"""


D = "2024-01-10"

# --- records ----------------------------------------------------------------

RECORD_ATTRIBUTES_SQL = """SELECT file_nm, doc_id, adding_dt AS msp_adding_dt, subject_type_cd AS msp_type_flg,
  category_cd AS msp_category_flg, new_flag_cd AS new_msp_flg, social_flag_cd AS social_company_flg,
  headcount AS employees_cnt FROM register_records"""

REQUIRED_ATTRIBUTES_SQL = """SELECT file_nm, doc_id, adding_dt, subject_type_cd, category_cd, new_flag_cd, social_flag_cd
FROM register_records"""

COMPANY_FIELDS_SQL = """SELECT file_nm, doc_id, company[1].inn AS inn_num, company[1].ogrn AS ogrn_num,
  substring(company[1].short_nm, 1, 150) AS client_nm
FROM register_records WHERE coalesce(len(company), 0) > 0"""

PROPRIETOR_FIELDS_SQL = """SELECT file_nm, doc_id, proprietor[1].inn AS inn_num, proprietor[1].ogrnip AS ogrn_num,
  substring(CASE WHEN coalesce(len(proprietor[1].person_name), 0) = 0 THEN ''
    ELSE concat_ws('', ' ' || proprietor[1].person_name[1].surname, ' ' || proprietor[1].person_name[1].given_nm,
                   ' ' || proprietor[1].person_name[1].patronymic) END, 1, 150) AS client_nm
FROM register_records WHERE coalesce(len(proprietor), 0) > 0"""

FLATTEN_RECORDS_SQL = f"WITH {FLAT} SELECT file_nm, report_dt, doc_id, {NINE} FROM flat"

TRUNCATE_NAME_SQL = """SELECT file_nm, doc_id, substring(company[1].short_nm, 1, 150) AS client_nm
FROM register_records WHERE coalesce(len(company), 0) > 0"""

FULL_NAME_SQL = """SELECT file_nm, doc_id,
  concat_ws('', ' ' || proprietor[1].person_name[1].surname, ' ' || proprietor[1].person_name[1].given_nm,
            ' ' || proprietor[1].person_name[1].patronymic) AS full_nm
FROM register_records
WHERE coalesce(len(proprietor), 0) > 0 AND coalesce(len(proprietor[1].person_name), 0) > 0"""

SUBJECT_KIND_MISMATCH_SQL = """SELECT file_nm, doc_id, subject_type_cd,
  CASE WHEN subject_type_cd = '2' THEN 'company' ELSE 'proprietor' END AS element
FROM register_records
WHERE (subject_type_cd = '1' AND coalesce(len(proprietor), 0) > 0 AND coalesce(len(company), 0) = 0)
   OR (subject_type_cd = '2' AND coalesce(len(company), 0) > 0 AND coalesce(len(proprietor), 0) = 0)"""

NULL_KEY_RECORDS_SQL = f"WITH {FLAT} SELECT file_nm, report_dt, doc_id FROM flat WHERE ogrn_num IS NULL"

UNION_FILES_SQL = "SELECT file_nm, doc_id FROM register_records WHERE report_dt = DATE '2024-03-10'"

XML_TYPED_SNAPSHOT_SQL = f"WITH {FLAT},\n{typed('flat', 'report_dt')}\nSELECT report_dt, {NINE} FROM typed"

DUPLICATE_SNAPSHOT_ROWS_SQL = f"""WITH {FLAT}
SELECT report_dt, ogrn_num, count(*) AS n_rows,
  count(DISTINCT ({NINE})) AS n_distinct
FROM flat WHERE ogrn_num IS NOT NULL GROUP BY report_dt, ogrn_num HAVING count(*) > 1"""

_NINE_D = ", ".join(f"d.{c.strip()}" for c in NINE.split(","))

QUARANTINE_REPORT_SQL = f"""WITH {FLAT},
{typed('flat', 'report_dt')},
accepted AS (SELECT * FROM typed WHERE report_dt NOT IN (SELECT report_dt FROM typed WHERE len(bad_cols) > 0)),
d AS (SELECT DISTINCT report_dt, {NINE} FROM accepted),
c AS (SELECT report_dt, ogrn_num, count(*) AS n_variants FROM d
      WHERE ogrn_num IS NOT NULL GROUP BY report_dt, ogrn_num HAVING count(*) > 1)
SELECT d.report_dt, {_NINE_D}, c.n_variants FROM d JOIN c ON d.report_dt = c.report_dt AND d.ogrn_num = c.ogrn_num"""

# --- CSV snapshots ------------------------------------------------------------

ENFORCE_TYPES_SQL = f"WITH {typed('snapshot_csv', 'file_nm, line_no')}\nSELECT file_nm, line_no, {NINE}, bad_cols FROM typed"

SNAPSHOT_TYPE_CHECK_SQL = f"""WITH {typed('snapshot_csv', 'file_nm, line_no')}
SELECT t.file_nm, t.line_no, b.column_nm,
  CASE b.column_nm {' '.join(f"WHEN '{c}' THEN c.{c}" for c in TYPED_VALUES)} END AS value_txt
FROM typed t, unnest(t.bad_cols) AS b(column_nm)
JOIN snapshot_csv c ON c.file_nm = t.file_nm AND c.line_no = t.line_no"""

STAGING_REPLACE_SQL = f"""WITH {typed('snapshot_csv', 'report_dt')},
accepted AS (SELECT * FROM typed WHERE report_dt NOT IN (SELECT report_dt FROM typed WHERE len(bad_cols) > 0))
SELECT {NINE} FROM accepted WHERE report_dt = (SELECT max(report_dt) FROM accepted)"""

PARSE_DATE_SQL = f"""SELECT file_nm, line_no, {_date('msp_adding_dt')} AS parsed_dt,
  ({_date('msp_adding_dt')}) IS NOT NULL AS valid FROM snapshot_csv"""

# --- history --------------------------------------------------------------------

OPEN_VERSIONS_SQL = f"SELECT {HISTORY} FROM history_import WHERE effective_to_dt = {OPEN}"

HISTORY_AS_OF_SQL = f"""SELECT {HISTORY} FROM history_import
WHERE effective_from_dt <= DATE '2023-04-01' AND DATE '2023-04-01' <= effective_to_dt"""

PREVIOUS_DAY_SQL = "SELECT id, CAST(effective_from_dt - INTERVAL 1 DAY AS DATE) AS prev_dt FROM history_import"

ISO_DATE_SQL = "SELECT id, strftime(effective_to_dt, '%Y-%m-%d') AS to_txt FROM history_import"

ROW_COUNT_SQL = """SELECT 'register_records' AS table_nm, count(*) AS n FROM register_records
UNION ALL SELECT 'dump_files', count(*) FROM dump_files
UNION ALL SELECT 'snapshot_csv', count(*) FROM snapshot_csv
UNION ALL SELECT 'history_import', count(*) FROM history_import"""

# overlap written as the plain pairwise definition
HISTORY_INTEGRITY_CHECK_SQL = f"""WITH h AS (SELECT * FROM history_import)
SELECT id, ogrn_num, 'null_key' AS rule FROM h WHERE effective_to_dt = {OPEN} AND ogrn_num IS NULL
UNION ALL SELECT id, ogrn_num, 'open_inactive' FROM h WHERE effective_to_dt = {OPEN} AND is_active_flg = 0
UNION ALL SELECT id, ogrn_num, 'ends_before_start' FROM h WHERE effective_to_dt < effective_from_dt
UNION ALL SELECT id, ogrn_num, 'many_open' FROM h
  WHERE effective_to_dt = {OPEN} AND ogrn_num IN
    (SELECT ogrn_num FROM h WHERE effective_to_dt = {OPEN} AND ogrn_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT a.id, a.ogrn_num, 'overlap' FROM h a
  WHERE a.ogrn_num IS NOT NULL AND a.effective_to_dt >= a.effective_from_dt AND EXISTS (
    SELECT 1 FROM h b WHERE b.ogrn_num = a.ogrn_num AND b.id <> a.id AND b.effective_to_dt >= b.effective_from_dt
      AND b.effective_from_dt <= a.effective_to_dt AND a.effective_from_dt <= b.effective_to_dt)"""

# --- dump files -------------------------------------------------------------------

DUMP_COMPLETENESS_CHECK_SQL = """SELECT d.file_nm, d.report_dt, d.declared_docs, coalesce(r.n, 0) AS found_docs,
  coalesce(r.n, 0) = d.declared_docs AS complete
FROM dump_files d LEFT JOIN (SELECT file_nm, count(*) AS n FROM register_records GROUP BY 1) r USING (file_nm)"""

LATE_FILES_SQL = """WITH firsts AS (SELECT report_dt, min(received_ts) AS first_ts FROM dump_files GROUP BY 1)
SELECT f.file_nm, f.report_dt, f.received_ts, max(l.report_dt) AS next_dump_dt
FROM dump_files f JOIN firsts l ON l.report_dt > f.report_dt AND l.first_ts < f.received_ts
GROUP BY f.file_nm, f.report_dt, f.received_ts"""

DUPLICATE_FILE_CHECK_SQL = """WITH files AS (
  SELECT report_dt, file_nm, list_sort(list(doc_id)) AS docs,
    list_sort(list(CAST((doc_id, state_dt, adding_dt, subject_type_cd, category_cd, new_flag_cd, social_flag_cd,
      headcount, company, proprietor) AS VARCHAR))) AS records
  FROM register_records GROUP BY ALL)
SELECT f.report_dt, f.file_nm, min(g.file_nm) AS group_first, f.records = arg_min(g.records, g.file_nm) AS same_records
FROM files f JOIN files g ON f.report_dt = g.report_dt AND f.docs = g.docs
GROUP BY f.report_dt, f.file_nm, f.records HAVING count(*) > 1"""

# --- one load against the imported history -----------------------------------------

SNAPSHOT_DIFF_SQL = f"""WITH {FLAT},
{typed('flat', 'report_dt')},
rows AS (SELECT DISTINCT report_dt, {NINE} FROM typed WHERE ogrn_num IS NOT NULL),
dates AS (SELECT report_dt, lag(report_dt) OVER (ORDER BY report_dt) AS prev_dt FROM (SELECT DISTINCT report_dt FROM typed)),
cur AS (SELECT d.report_dt, r.* EXCLUDE (report_dt) FROM dates d JOIN rows r ON r.report_dt = d.report_dt WHERE d.prev_dt IS NOT NULL),
prev AS (SELECT d.report_dt, r.* EXCLUDE (report_dt) FROM dates d JOIN rows r ON r.report_dt = d.prev_dt),
ck AS (SELECT DISTINCT report_dt, ogrn_num FROM cur),
pk AS (SELECT DISTINCT report_dt, ogrn_num FROM prev),
diffk AS (SELECT report_dt, ogrn_num FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
          UNION SELECT report_dt, ogrn_num FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur))
SELECT report_dt, ogrn_num, 'removed' AS change FROM (SELECT * FROM pk EXCEPT SELECT * FROM ck)
UNION ALL SELECT report_dt, ogrn_num, 'added' FROM (SELECT * FROM ck EXCEPT SELECT * FROM pk)
UNION ALL SELECT report_dt, ogrn_num, 'changed' FROM (SELECT * FROM diffk INTERSECT SELECT * FROM ck INTERSECT SELECT * FROM pk)"""

_H = "h AS (SELECT * FROM history_import)"
_OPEN_H = f"(SELECT * FROM h WHERE effective_to_dt = {OPEN})"

REMOVED_KEYS_SQL = f"""WITH {snapshot_of(D)}, {_H}
SELECT ogrn_num AS pk FROM {_OPEN_H} o
WHERE ogrn_num IS NULL OR ogrn_num NOT IN (SELECT ogrn_num FROM s WHERE ogrn_num IS NOT NULL)"""

NEW_KEYS_SQL = f"""WITH {snapshot_of(D)}, {_H}
SELECT ogrn_num AS pk FROM s
WHERE ogrn_num IS NOT NULL AND ogrn_num NOT IN (SELECT ogrn_num FROM h WHERE ogrn_num IS NOT NULL)"""

ROWS_FOR_KEYS_SQL = f"""WITH {snapshot_of(D)}, {_H},
k AS (SELECT ogrn_num AS pk FROM s
      WHERE ogrn_num IS NOT NULL AND ogrn_num NOT IN (SELECT ogrn_num FROM h WHERE ogrn_num IS NOT NULL))
SELECT s.* FROM s JOIN k ON s.ogrn_num = k.pk"""

VERSIONS_FOR_KEYS_SQL = f"""WITH {snapshot_of(D)}, {_H},
k AS (SELECT ogrn_num AS pk FROM {_OPEN_H} o
      WHERE ogrn_num IS NULL OR ogrn_num NOT IN (SELECT ogrn_num FROM s WHERE ogrn_num IS NOT NULL))
SELECT {HISTORY} FROM h WHERE effective_to_dt = {OPEN} AND is_active_flg = 1
  AND ogrn_num IN (SELECT pk FROM k WHERE pk IS NOT NULL)"""

_CHANGED = f"""chg AS (SELECT ogrn_num AS pk FROM (SELECT DISTINCT {NINE} FROM
    (SELECT {NINE} FROM {_OPEN_H} o UNION ALL SELECT {NINE} FROM s))
  WHERE ogrn_num IS NOT NULL GROUP BY ogrn_num HAVING count(*) > 1)"""

CHANGED_KEYS_SQL = f"WITH {snapshot_of(D)}, {_H}, {_CHANGED}\nSELECT pk FROM chg"

UNION_DISTINCT_SQL = f"""WITH {snapshot_of(D)}, {_H}
SELECT DISTINCT {NINE} FROM (SELECT {NINE} FROM {_OPEN_H} o UNION ALL SELECT {NINE} FROM s)"""

RETURNED_ENTITIES_SQL = f"""WITH {snapshot_of(D)}, {_H}
SELECT ogrn_num, max(effective_to_dt) AS last_to_dt FROM h
WHERE ogrn_num IN (SELECT ogrn_num FROM s WHERE ogrn_num IS NOT NULL)
  AND ogrn_num NOT IN (SELECT ogrn_num FROM h WHERE effective_to_dt = {OPEN} AND ogrn_num IS NOT NULL)
GROUP BY ogrn_num"""

_END = f"DATE '{D}' - INTERVAL 1 DAY"
_REST = "is_active_flg, processed_dttm"

CLOSE_REMOVED_SQL = f"""WITH {snapshot_of(D)}, {_H}
SELECT id, {NINE}, effective_from_dt,
  CAST(CASE WHEN effective_to_dt = {OPEN} AND is_active_flg = 1 AND ogrn_num IS NOT NULL
        AND ogrn_num NOT IN (SELECT ogrn_num FROM s WHERE ogrn_num IS NOT NULL)
       THEN {_END} ELSE effective_to_dt END AS DATE) AS effective_to_dt, {_REST}
FROM h"""

CLOSE_SUPERSEDED_SQL = f"""WITH {snapshot_of(D)}, {_H}, {_CHANGED}
SELECT id, {NINE}, effective_from_dt,
  CAST(CASE WHEN effective_to_dt = {OPEN} AND is_active_flg = 1 AND ogrn_num IN (SELECT pk FROM chg)
       THEN {_END} ELSE effective_to_dt END AS DATE) AS effective_to_dt,
  CAST(CASE WHEN effective_to_dt = {OPEN} AND is_active_flg = 1 AND ogrn_num IN (SELECT pk FROM chg)
       THEN 0 ELSE is_active_flg END AS SMALLINT) AS is_active_flg, processed_dttm
FROM h"""

_NEW_ROW = f"CAST(NULL AS BIGINT) AS id, {NINE}"
_NEW_TAIL = f"{OPEN} AS effective_to_dt, CAST(1 AS SMALLINT) AS is_active_flg, CAST(NULL AS TIMESTAMP) AS processed_dttm"

INSERT_CHANGED_SQL = f"""WITH {snapshot_of(D)}, {_H}, {_CHANGED}
SELECT {HISTORY} FROM h
UNION ALL SELECT {_NEW_ROW}, DATE '{D}' AS effective_from_dt, {_NEW_TAIL}
FROM s WHERE ogrn_num IN (SELECT pk FROM chg)"""

INSERT_NEW_SQL = f"""WITH {snapshot_of(D)}, {_H},
k AS (SELECT ogrn_num AS pk FROM s
      WHERE ogrn_num IS NOT NULL AND ogrn_num NOT IN (SELECT ogrn_num FROM h WHERE ogrn_num IS NOT NULL))
SELECT {HISTORY} FROM h
UNION ALL SELECT {_NEW_ROW}, msp_adding_dt AS effective_from_dt, {_NEW_TAIL}
FROM s JOIN k ON s.ogrn_num = k.pk"""

# the merge as the sequence of its steps, each seeing the previous one
def merge_steps(day: str, snapshot_ctes: str, history_table: str = "history_import") -> str:
    """CTEs of one load: ``s`` is the snapshot, ``h`` the history before it;
    ``h4`` is the history after steps 1 to 4 and ``ins5`` the new keys' rows."""
    end = f"DATE '{day}' - INTERVAL 1 DAY"
    return f"""{snapshot_ctes}, h AS (SELECT * FROM {history_table}),
removed AS (SELECT ogrn_num FROM h WHERE effective_to_dt = {OPEN} AND is_active_flg = 1 AND ogrn_num IS NOT NULL
            AND ogrn_num NOT IN (SELECT ogrn_num FROM s WHERE ogrn_num IS NOT NULL)),
h1 AS (SELECT id, {NINE}, effective_from_dt,
  CAST(CASE WHEN effective_to_dt = {OPEN} AND is_active_flg = 1 AND ogrn_num IN (SELECT ogrn_num FROM removed)
       THEN {end} ELSE effective_to_dt END AS DATE) AS effective_to_dt, {_REST} FROM h),
chg AS (SELECT ogrn_num AS pk FROM (SELECT DISTINCT {NINE} FROM
    (SELECT {NINE} FROM h1 WHERE effective_to_dt = {OPEN} UNION ALL SELECT {NINE} FROM s))
  WHERE ogrn_num IS NOT NULL GROUP BY ogrn_num HAVING count(*) > 1),
h3 AS (SELECT id, {NINE}, effective_from_dt,
  CAST(CASE WHEN effective_to_dt = {OPEN} AND is_active_flg = 1 AND ogrn_num IN (SELECT pk FROM chg)
       THEN {end} ELSE effective_to_dt END AS DATE) AS effective_to_dt,
  CAST(CASE WHEN effective_to_dt = {OPEN} AND is_active_flg = 1 AND ogrn_num IN (SELECT pk FROM chg)
       THEN 0 ELSE is_active_flg END AS SMALLINT) AS is_active_flg, processed_dttm FROM h1),
ins4 AS (SELECT {_NEW_ROW}, DATE '{day}' AS effective_from_dt, {_NEW_TAIL} FROM s WHERE ogrn_num IN (SELECT pk FROM chg)),
h4 AS (SELECT * FROM h3 UNION ALL SELECT * FROM ins4),
newk AS (SELECT ogrn_num AS pk FROM s
      WHERE ogrn_num IS NOT NULL AND ogrn_num NOT IN (SELECT ogrn_num FROM h4 WHERE ogrn_num IS NOT NULL)),
ins5 AS (SELECT {_NEW_ROW}, msp_adding_dt AS effective_from_dt, {_NEW_TAIL} FROM s JOIN newk ON s.ogrn_num = newk.pk)"""


def csv_snapshot_of(day: str) -> str:
    """CTEs typed and s: the typed CSV delivery of one report date."""
    return f"""{typed(f"snapshot_csv WHERE report_dt = DATE '{day}'", "report_dt")},
s AS (SELECT {NINE} FROM typed)"""


_MERGE_STEPS = merge_steps(D, snapshot_of(D))

APPLY_SNAPSHOT_SQL = f"WITH {_MERGE_STEPS}\nSELECT * FROM h4 UNION ALL SELECT * FROM ins5"

ASSIGN_IDS_SQL = f"WITH {_MERGE_STEPS}\nSELECT * FROM ins4 UNION ALL SELECT * FROM ins5"

LOAD_REPORT_SQL = f"""WITH {_MERGE_STEPS}
SELECT (SELECT count(*) FROM h WHERE effective_to_dt = {OPEN}
          AND (ogrn_num IS NULL OR ogrn_num NOT IN (SELECT ogrn_num FROM s WHERE ogrn_num IS NOT NULL))) AS removed,
       (SELECT count(*) FROM ins4) AS changed,
       (SELECT count(*) FROM ins5) AS added"""

_COUNTED = "report_dt, count(*) AS n_items FROM typed WHERE len(bad_cols) > 0 GROUP BY report_dt"

REFUSED_DELIVERIES_SQL = f"""WITH {FLAT},
csv AS (WITH {typed("snapshot_csv", "report_dt")} SELECT 'csv' AS source, 'bad_value' AS reason, {_COUNTED}),
xml AS (WITH {typed("flat", "report_dt")} SELECT 'xml' AS source, 'bad_value' AS reason, {_COUNTED}),
dumps AS (SELECT report_dt, max(received_ts) AS arrived,
    count(*) FILTER (declared_docs > (SELECT count(*) FROM register_records r WHERE r.file_nm = f.file_nm)) AS short
  FROM dump_files f GROUP BY report_dt)
SELECT source, report_dt, reason, n_items FROM csv
UNION ALL SELECT source, report_dt, reason, n_items FROM xml
UNION ALL SELECT 'xml', report_dt, 'incomplete', short FROM dumps
  WHERE short > 0 OR report_dt NOT IN (SELECT report_dt FROM register_records)
UNION ALL SELECT 'xml', d.report_dt, 'out_of_order', count(*) FROM dumps d JOIN dumps e ON e.report_dt > d.report_dt AND e.arrived < d.arrived
  GROUP BY d.report_dt"""

# the text rows of all dumps, and their dates numbered
LISTED = f"""{FLAT}, listed AS (
  SELECT report_dt, {NINE} FROM flat
  UNION ALL SELECT report_dt, {NINE} FROM snapshot_csv WHERE report_dt NOT IN (SELECT report_dt FROM register_records)),
dates AS (SELECT report_dt, row_number() OVER (ORDER BY report_dt) AS n, count(*) OVER () AS n_all FROM (SELECT DISTINCT report_dt FROM listed)),
present AS (SELECT DISTINCT ogrn_num, report_dt, n, n_all FROM listed JOIN dates USING (report_dt) WHERE ogrn_num <> '')"""

MEMBERSHIP_SPELLS_SQL = f"""WITH {LISTED},
starts AS (SELECT * FROM present p WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.ogrn_num = p.ogrn_num AND q.n = p.n - 1)),
ends AS (SELECT * FROM present p WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.ogrn_num = p.ogrn_num AND q.n = p.n + 1))
SELECT s.ogrn_num, s.report_dt AS first_dt, min(e.report_dt) AS last_dt, min(e.n) - s.n + 1 AS n_dumps,
  s.n > (SELECT min(n) FROM starts f WHERE f.ogrn_num = s.ogrn_num) AS returned, min(e.n) = s.n_all AS is_open
FROM starts s JOIN ends e ON s.ogrn_num = e.ogrn_num AND e.n >= s.n
GROUP BY s.ogrn_num, s.report_dt, s.n, s.n_all"""

_CODES = f"""codes AS (SELECT ogrn_num, report_dt, n, n_all, count(*) AS rows_of, {{0}}
  FROM (SELECT report_dt, ogrn_num, {TYPED_VALUES["msp_type_flg"]} AS kind, {TYPED_VALUES["msp_category_flg"]} AS category FROM listed WHERE ogrn_num <> '')
  JOIN dates USING (report_dt) GROUP BY ALL)"""

CATEGORY_FLOWS_SQL = f"""WITH {LISTED}, {_CODES.format("""CASE WHEN count(DISTINCT category) = 1 AND count(category) = count(*)
    THEN CAST(min(category) AS VARCHAR) ELSE 'unclear' END AS state""")},
known AS (SELECT ogrn_num, min(n) AS since FROM codes GROUP BY ogrn_num),
steps AS (SELECT d.report_dt,
    coalesce(o.state, CASE WHEN k.since < d.n THEN 'left' ELSE 'new' END) AS from_state, coalesce(c.state, 'left') AS to_state
  FROM known k CROSS JOIN dates d LEFT JOIN codes o ON o.ogrn_num = k.ogrn_num AND o.n = d.n - 1
  LEFT JOIN codes c ON c.ogrn_num = k.ogrn_num AND c.n = d.n WHERE o.n IS NOT NULL OR c.n IS NOT NULL)
SELECT report_dt, from_state, to_state, count(*) AS n_keys FROM steps GROUP BY ALL"""

MEMBERSHIP_SURVIVAL_SQL = f"""WITH {LISTED}, {_CODES.format("""CASE WHEN count(DISTINCT kind) = 1 AND count(kind) = count(*)
    THEN min(kind) END AS kind""")},
firsts AS (SELECT ogrn_num, min(n) AS since FROM codes GROUP BY ogrn_num HAVING min(n) > 1),
ends AS (SELECT c.kind, c.n, c.n_all, (SELECT coalesce(min(d.n), c.n_all + 1) FROM dates d WHERE d.n > c.n
      AND NOT EXISTS (SELECT 1 FROM codes x WHERE x.ogrn_num = c.ogrn_num AND x.n = d.n)) AS missing
  FROM firsts f JOIN codes c ON c.ogrn_num = f.ogrn_num AND c.n = f.since),
stays AS (SELECT kind, missing - n AS len, missing > n_all AS is_open FROM ends),
lengths AS (SELECT kind, unnest(range(1, max(len) + 1)) AS n_dumps FROM stays GROUP BY kind),
risk AS (SELECT l.kind, l.n_dumps, count(*) AS at_risk, count(*) FILTER (s.len = l.n_dumps AND NOT s.is_open) AS ended
  FROM lengths l JOIN stays s ON s.kind IS NOT DISTINCT FROM l.kind AND s.len >= l.n_dumps GROUP BY ALL)
SELECT kind AS msp_type_flg, n_dumps, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY kind ORDER BY n_dumps) AS share_staying FROM risk"""

CORRECTED_DUMPS_SQL = f"""WITH {FLAT},
arrived AS (SELECT report_dt, doc_id, file_nm, max(received_ts) AS arrival FROM register_records GROUP BY ALL),
last AS (SELECT report_dt, doc_id, file_nm FROM arrived QUALIFY row_number() OVER (PARTITION BY report_dt, doc_id ORDER BY arrival DESC, file_nm DESC) = 1)
SELECT DISTINCT report_dt, doc_id, file_nm, {NINE} FROM flat JOIN last USING (report_dt, doc_id, file_nm)"""

_CHANGES = "\nUNION ALL ".join(
    f"SELECT n.report_dt, n.ogrn_num, '{c}' AS column_nm, CAST(o.{c} AS VARCHAR) AS old_txt, CAST(n.{c} AS VARCHAR) AS new_txt "
    f"FROM single o JOIN single n ON o.ogrn_num = n.ogrn_num AND n.no = o.no + 1 WHERE o.{c} IS DISTINCT FROM n.{c}"
    for c in NINE.split(", ")
    if c != "ogrn_num"
)
FIELD_CHANGE_LOG_SQL = f"""WITH {FLAT}, {typed("flat", "report_dt")},
dates AS (SELECT report_dt, row_number() OVER (ORDER BY report_dt) AS no FROM (SELECT DISTINCT report_dt FROM typed)),
different AS (SELECT DISTINCT report_dt, no, {NINE} FROM typed JOIN dates USING (report_dt) WHERE ogrn_num IS NOT NULL),
single AS (SELECT * FROM different QUALIFY count(*) OVER (PARTITION BY report_dt, ogrn_num) = 1)
{_CHANGES}"""

# What jobs on a built history return, for any history in the view ``history``

_SOUND = "ogrn_num IS NOT NULL AND effective_from_dt <= effective_to_dt"

COALESCED_HISTORY_SQL = f"""WITH ordered AS (
  SELECT {NINE}, effective_from_dt, effective_to_dt,
    max(effective_to_dt) OVER (PARTITION BY {NINE} ORDER BY effective_from_dt, effective_to_dt
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM history WHERE {_SOUND}),
joined AS (SELECT *, sum(CASE WHEN effective_from_dt <= reached + INTERVAL 1 DAY THEN 0 ELSE 1 END)
    OVER (PARTITION BY {NINE} ORDER BY effective_from_dt, effective_to_dt ROWS UNBOUNDED PRECEDING) AS part FROM ordered)
SELECT {NINE}, min(effective_from_dt) AS effective_from_dt, max(effective_to_dt) AS effective_to_dt, count(*) AS n_versions
FROM joined GROUP BY {NINE}, part"""

# for clients and days in the view ``deals``
CLIENT_STATUS_SQL = """SELECT d.file_nm, d.line_no, d.deal_dt, d.inn_num, CASE WHEN d.inn_num IS NOT NULL THEN count(h.id) > 0 END AS is_member,
  count(DISTINCT h.ogrn_num) AS n_keys,
  CASE WHEN count(DISTINCT h.msp_category_flg) = 1 AND count(h.id) = count(h.msp_category_flg) THEN min(h.msp_category_flg) END AS msp_category_flg
FROM deals d LEFT JOIN history h ON h.inn_num = d.inn_num AND d.deal_dt BETWEEN h.effective_from_dt AND h.effective_to_dt
GROUP BY d.file_nm, d.line_no, d.deal_dt, d.inn_num"""

# for the dates in the view ``dumps``
REGISTER_STATISTICS_SQL = f"""WITH valid AS (
  SELECT DISTINCT report_dt, {NINE} FROM dumps JOIN history ON report_dt BETWEEN effective_from_dt AND effective_to_dt
  WHERE ogrn_num IS NOT NULL),
members AS (SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY report_dt, ogrn_num) = 1)
SELECT report_dt, CASE WHEN grouping(msp_type_flg) = 1 THEN 'all' WHEN grouping(msp_category_flg) = 1 THEN 'type' ELSE 'category' END AS level,
  msp_type_flg, msp_category_flg, count(*) AS members, coalesce(sum(employees_cnt), 0) AS employees,
  count(*) - count(employees_cnt) AS no_headcount
FROM members GROUP BY GROUPING SETS ((report_dt, msp_type_flg, msp_category_flg), (report_dt, msp_type_flg), (report_dt))"""

# for the typed dumps in the view ``loaded``
RECONCILIATION_SQL = f"""WITH a AS (SELECT DISTINCT report_dt, {NINE} FROM loaded WHERE ogrn_num IS NOT NULL),
b AS (SELECT DISTINCT report_dt, {NINE} FROM (SELECT DISTINCT report_dt FROM loaded) JOIN history
  ON report_dt BETWEEN effective_from_dt AND effective_to_dt WHERE ogrn_num IS NOT NULL),
differing AS (SELECT report_dt, ogrn_num FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION SELECT report_dt, ogrn_num FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
sizes AS (SELECT report_dt, ogrn_num,
    (SELECT count(*) FROM a WHERE a.report_dt = d.report_dt AND a.ogrn_num = d.ogrn_num) AS n_loaded,
    (SELECT count(*) FROM b WHERE b.report_dt = d.report_dt AND b.ogrn_num = d.ogrn_num) AS n_history FROM differing d)
SELECT report_dt, ogrn_num, CASE WHEN n_history = 0 THEN 'missing' WHEN n_loaded = 0 THEN 'extra' ELSE 'differs' END AS kind,
  n_loaded, n_history FROM sizes"""

# job name -> reference SQL
BY_JOB = {
    "refused_deliveries": REFUSED_DELIVERIES_SQL,
    "membership_spells": MEMBERSHIP_SPELLS_SQL,
    "field_change_log": FIELD_CHANGE_LOG_SQL,
    "category_flows": CATEGORY_FLOWS_SQL,
    "membership_survival": MEMBERSHIP_SURVIVAL_SQL,
    "corrected_dumps": CORRECTED_DUMPS_SQL,
    "record_attributes": RECORD_ATTRIBUTES_SQL,
    "required_attributes": REQUIRED_ATTRIBUTES_SQL,
    "company_fields": COMPANY_FIELDS_SQL,
    "proprietor_fields": PROPRIETOR_FIELDS_SQL,
    "flatten_records": FLATTEN_RECORDS_SQL,
    "truncate_name": TRUNCATE_NAME_SQL,
    "full_name": FULL_NAME_SQL,
    "subject_kind_mismatch": SUBJECT_KIND_MISMATCH_SQL,
    "null_key_records": NULL_KEY_RECORDS_SQL,
    "union_files": UNION_FILES_SQL,
    "xml_typed_snapshot": XML_TYPED_SNAPSHOT_SQL,
    "duplicate_snapshot_rows": DUPLICATE_SNAPSHOT_ROWS_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "enforce_types": ENFORCE_TYPES_SQL,
    "snapshot_type_check": SNAPSHOT_TYPE_CHECK_SQL,
    "parse_date": PARSE_DATE_SQL,
    "staging_replace": STAGING_REPLACE_SQL,
    "open_versions": OPEN_VERSIONS_SQL,
    "history_as_of": HISTORY_AS_OF_SQL,
    "previous_day": PREVIOUS_DAY_SQL,
    "iso_date": ISO_DATE_SQL,
    "row_count": ROW_COUNT_SQL,
    "history_integrity_check": HISTORY_INTEGRITY_CHECK_SQL,
    "dump_completeness_check": DUMP_COMPLETENESS_CHECK_SQL,
    "late_files": LATE_FILES_SQL,
    "duplicate_file_check": DUPLICATE_FILE_CHECK_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "removed_keys": REMOVED_KEYS_SQL,
    "new_keys": NEW_KEYS_SQL,
    "rows_for_keys": ROWS_FOR_KEYS_SQL,
    "versions_for_keys": VERSIONS_FOR_KEYS_SQL,
    "changed_keys": CHANGED_KEYS_SQL,
    "union_distinct": UNION_DISTINCT_SQL,
    "returned_entities": RETURNED_ENTITIES_SQL,
    "close_removed": CLOSE_REMOVED_SQL,
    "close_superseded": CLOSE_SUPERSEDED_SQL,
    "insert_changed": INSERT_CHANGED_SQL,
    "insert_new": INSERT_NEW_SQL,
    "apply_snapshot": APPLY_SNAPSHOT_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "load_report": LOAD_REPORT_SQL,
}
