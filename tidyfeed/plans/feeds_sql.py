"""Plain SQL statements (DuckDB dialect) of what the feed validation jobs return, over views named as the
landed tables. Written the plain single-machine way; tests run both and compare."""

from __future__ import annotations

from tidyfeed.operators.layout import REASONS

_CELL = r'("(?:[^"]|"")*"[^,"]?[^,]*|[^,]*),'
_QUOTED = r'^"((?:[^"]|"")*)"($|[^"].*$)'
_PAIR = r'"[^"]*"\s*:\s*"[^"]*"'
_CONFIG = rf"\s*\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*\s*,?\s*)?\}}\s*"
_KEYS = ["header_record_position", "footer_record_position", "no_of_columns", "no_of_records"]
_SPELLING = {"header_record_position": "Header Record Position",
             "footer_record_position": "Foot Record Position",
             "no_of_columns": "No OfColumns", "no_of_records": "No Of Records"}


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END"


def _extract(key: str) -> str:
    pat = rf'"{key}"\s*:\s*"([^"]*)"'
    return f"CASE WHEN ok AND regexp_matches(config_text, '{pat}') THEN regexp_extract(config_text, '{pat}', 1) END AS {key}"


CONTRACTS_CTE = f"""
pc0 AS (
  SELECT *, regexp_full_match(config_text, '{_CONFIG}') AS ok FROM feed_contracts
),
pc AS (
  SELECT contract_id, feed_name, version, valid_from,
         lead(valid_from) OVER (PARTITION BY feed_name ORDER BY valid_from, version, contract_id) AS valid_to,
         {", ".join(_extract(k) for k in _KEYS)}, ok AS parse_ok
  FROM pc0
),
fc AS (
  SELECT f.*, c.contract_id, c.version, {", ".join(f"c.{k}" for k in _KEYS)}
  FROM feed_files f LEFT JOIN pc c ON c.feed_name = f.feed_name AND c.valid_from <= f.delivered_at
  QUALIFY row_number() OVER (PARTITION BY f.file_id ORDER BY c.valid_from DESC NULLS LAST,
                             c.version DESC NULLS LAST) = 1
)"""

PARSED_CONTRACTS_SQL = f"WITH {CONTRACTS_CTE} SELECT * FROM pc"

CONTRACT_AS_OF_SQL = f"""WITH {CONTRACTS_CTE}
SELECT file_id, feed_name, delivered_at, contract_id, version FROM fc"""

RECORDS_CTE = f"""
l AS (SELECT DISTINCT file_id, line_no, line FROM feed_lines),
q AS (
  SELECT *, COALESCE(SUM(length(line) - length(replace(line, '"', ''))) OVER (
           PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb
  FROM l
),
n AS (
  SELECT *, SUM(CASE WHEN qb % 2 = 0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos
  FROM q
),
rt AS (SELECT file_id, pos, string_agg(line, chr(10) ORDER BY line_no) AS txt FROM n GROUP BY file_id, pos),
rc AS (
  SELECT file_id, pos,
         CASE WHEN txt = '' THEN []::VARCHAR[] ELSE list_transform(
           regexp_extract_all(txt || ',', '{_CELL}', 1),
           lambda x: CASE WHEN regexp_matches(x, '{_QUOTED}', 's')
                          THEN replace(regexp_extract(x, '{_QUOTED}', 1, 's'), '""', '"')
                               || regexp_extract(x, '{_QUOTED}', 2, 's') ELSE x END) END AS cells
  FROM rt
),
recs AS (
  SELECT file_id, pos, cells, len(cells) AS width, len(list_filter(cells, lambda x: x <> '')) AS nonempty
  FROM rc
)"""

FILE_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT * FROM recs"

PROFILES_CTE = f"""{CONTRACTS_CTE}, {RECORDS_CTE},
rn AS (
  SELECT r.*, {_int('fc.no_of_columns')} AS n FROM recs r JOIN fc USING (file_id)
),
hp AS (
  SELECT file_id, MIN(pos) FILTER (WHERE nonempty = n) AS hpos, MAX(pos) AS fpos,
         MAX(width) FILTER (WHERE pos = 5) AS ncol
  FROM rn GROUP BY file_id
),
prof AS (
  SELECT fc.file_id, fc.contract_id, COALESCE(hp.hpos, 0) AS header_pos,
         COALESCE(hp.fpos, 0) AS footer_pos, hp.ncol AS n_columns,
         (SELECT COUNT(*) FROM recs r WHERE r.file_id = fc.file_id
            AND r.pos >= COALESCE(hp.hpos, 0) + 2 AND r.width = hp.ncol) AS n_records,
         (SELECT r.cells FROM recs r WHERE r.file_id = fc.file_id AND r.pos = hp.hpos) AS header_names
  FROM fc LEFT JOIN hp ON hp.file_id = fc.file_id
)"""

FILE_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM prof"

PREAMBLE_CTE = f"""
pcells AS (
  SELECT file_id, pos, unnest(cells) AS cell, unnest(range(1, len(cells) + 1)) AS cell_no
  FROM recs WHERE pos <= 4
),
pparts AS (
  SELECT file_id, pos, cell_no, string_split(cell, '=') AS parts, len(string_split(cell, '=')) % 2 = 1 AS odd
  FROM pcells WHERE cell <> ''
),
pbad AS (SELECT file_id, bool_or(odd) AS bad FROM pparts GROUP BY file_id),
ppairs AS (
  SELECT file_id, pos, cell_no, k, parts[2 * k + 1] AS key, parts[2 * k + 2] AS value
  FROM (SELECT *, unnest(range(0, len(parts) // 2)) AS k FROM pparts WHERE NOT odd)
),
pre AS (
  SELECT p.file_id, p.key, p.value, b.bad FROM ppairs p JOIN pbad b USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY p.file_id, p.key ORDER BY pos DESC, cell_no DESC, k DESC) = 1
)"""

FILE_PREAMBLES_SQL = f"WITH {CONTRACTS_CTE}, {RECORDS_CTE}, {PREAMBLE_CTE} SELECT * FROM pre"

_EXPECTED = "CASE " + " ".join(
    f"WHEN p.key = '{_SPELLING[k]}' THEN fc.{k}" for k in _KEYS) + " END"

VERDICTS_CTE = f"""{PROFILES_CTE}, {PREAMBLE_CTE},
stated AS (
  SELECT p.file_id, COUNT(*) AS nkeys, COUNT(*) FILTER (WHERE p.value = {_EXPECTED}) AS nmatch
  FROM pre p JOIN fc USING (file_id) GROUP BY p.file_id
),
v0 AS (
  SELECT fc.file_id, fc.feed_name, fc.contract_id,
         fc.contract_id IS NULL AS no_contract, prof.footer_pos < 5 AS too_short,
         COALESCE(pbad.bad, false) AS bad,
         COALESCE(prof.header_pos = {_int('fc.header_record_position')}
              AND prof.footer_pos = {_int('fc.footer_record_position')}
              AND prof.n_columns = {_int('fc.no_of_columns')}
              AND prof.n_records = {_int('fc.no_of_records')}, false) AS s_ok,
         COALESCE(stated.nkeys, 0) = {" + ".join(f"(fc.{k} IS NOT NULL)::INT" for k in _KEYS)}
           AND COALESCE(stated.nmatch, 0) = {" + ".join(f"(fc.{k} IS NOT NULL)::INT" for k in _KEYS)} AS p_ok
  FROM fc JOIN prof USING (file_id) LEFT JOIN pbad USING (file_id) LEFT JOIN stated USING (file_id)
),
verdicts AS (
  SELECT file_id, feed_name, contract_id,
         NOT (no_contract OR too_short OR bad) AND s_ok AS structure_ok,
         NOT (no_contract OR too_short OR bad) AND p_ok AS preamble_ok,
         NOT (no_contract OR too_short OR bad) AND s_ok AND p_ok AS passed,
         CASE WHEN no_contract THEN 'no_contract' WHEN too_short THEN 'too_short'
              WHEN bad THEN 'bad_preamble' WHEN NOT s_ok THEN 'structure_mismatch'
              WHEN NOT p_ok THEN 'preamble_mismatch' END AS reason
  FROM v0
)"""

FEED_VERDICTS_SQL = f"WITH {VERDICTS_CTE} SELECT * FROM verdicts"

BODY_CTE = f"""{VERDICTS_CTE},
body AS (
  SELECT r.file_id, r.pos, r.cells, r.width FROM recs r
  JOIN prof p USING (file_id) JOIN verdicts v USING (file_id)
  WHERE v.passed AND r.pos > p.header_pos AND r.pos < p.footer_pos
),
bcells AS (
  SELECT b.file_id, b.pos, unnest(b.cells) AS value, unnest(range(1, len(b.cells) + 1)) AS cell_no
  FROM body b
),
cellnames AS (
  SELECT c.*, p.header_names[c.cell_no] AS column_name FROM bcells c JOIN prof p USING (file_id)
),
digits AS (
  SELECT file_id, pos, cell_no, value,
         TRY_CAST(regexp_replace(value, '^0+([0-9])', '\\1') AS BIGINT) AS number
  FROM bcells WHERE regexp_full_match(value, '[0-9]+')
)"""

PASSED_FILE_BODIES_SQL = f"WITH {BODY_CTE} SELECT * FROM body"

BODY_CELLS_SQL = f"WITH {BODY_CTE} SELECT file_id, pos, cell_no, value, column_name FROM cellnames"

DIGIT_CELLS_SQL = f"""WITH {BODY_CTE}
SELECT file_id, pos, cell_no, value, number, COALESCE(number > 0, true) AS positive,
       cell_no >= 2 AND COALESCE(number BETWEEN 1 AND 100, false) AS in_range
FROM digits"""


def _findings_sql(strict: bool) -> str:
    strict_rule = ("WHEN regexp_full_match(value, '[0-9]+') AND cell_no >= 2 THEN 'mark_out_of_range'"
                   if strict else "")
    return f"""WITH {BODY_CTE},
f AS (
  SELECT file_id, pos, cell_no, value,
    CASE WHEN value = '' THEN 'empty_cell'
         WHEN regexp_full_match(value, '[0-9]+') AND cell_no >= 2
              AND COALESCE(TRY_CAST(regexp_replace(value, '^0+([0-9])', '\\1') AS BIGINT) BETWEEN 1 AND 100, false)
           THEN 'valid_mark'
         {strict_rule}
         WHEN regexp_full_match(value, '[0-9]+') THEN NULL
         WHEN cell_no = 2 AND NOT regexp_matches(value, '^\\p{{Lu}}') THEN 'name_not_capitalized'
    END AS rule
  FROM bcells
)
SELECT file_id, pos, cell_no, rule, CASE WHEN rule = 'valid_mark' THEN 'info' ELSE 'error' END AS severity, value
FROM f WHERE rule IS NOT NULL"""


FEED_FINDINGS_SQL = _findings_sql(False)
FEED_FINDINGS_STRICT_SQL = _findings_sql(True)

FINDING_MESSAGES_SQL = f"""WITH x AS ({FEED_FINDINGS_SQL})
SELECT file_id, pos, cell_no, rule,
  CASE rule WHEN 'empty_cell' THEN 'in row ' || pos || ' cell number ' || cell_no || ' value is null'
            WHEN 'name_not_capitalized' THEN 'in row number ' || pos || ' cell number ' || cell_no || ' ' || value || ' is not valid'
            WHEN 'valid_mark' THEN cell_no || ' valid marks' END AS message
FROM x"""

REJECTED_FILES_SQL = f"""WITH {VERDICTS_CTE}
SELECT f.file_id, f.feed_name, f.file_name, f.delivered_at, f.business_date, v.reason
FROM feed_files f JOIN verdicts v USING (file_id) WHERE NOT v.passed"""

CELL_RULE_COUNTS_SQL = f"""WITH x AS ({FEED_FINDINGS_SQL})
SELECT f.feed_name, x.rule, COUNT(*) AS findings, COUNT(DISTINCT x.file_id) AS files
FROM x JOIN feed_files f USING (file_id) GROUP BY 1, 2"""

FEED_DAILY_PASS_RATE_SQL = f"""WITH {VERDICTS_CTE}
SELECT f.feed_name, CAST(f.delivered_at AS DATE) AS day, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE v.passed) AS passed,
       COUNT(*) FILTER (WHERE v.passed) / COUNT(*) AS pass_rate
FROM feed_files f JOIN verdicts v USING (file_id) GROUP BY 1, 2"""

REJECT_REASONS_BY_FEED_SQL = f"""WITH {VERDICTS_CTE}
SELECT feed_name, contract_id, reason, COUNT(*) AS files FROM verdicts WHERE NOT passed GROUP BY 1, 2, 3"""

WORST_FILES_TOP10_SQL = f"""WITH x AS ({FEED_FINDINGS_SQL}), {VERDICTS_CTE},
e AS (SELECT file_id, COUNT(*) AS errors FROM x WHERE severity = 'error' GROUP BY file_id),
s AS (SELECT v.file_id, v.feed_name, COALESCE(e.errors, 0) AS errors
      FROM verdicts v LEFT JOIN e USING (file_id) WHERE v.passed)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, file_id) AS INTEGER) AS rank, file_id, feed_name, errors
FROM s QUALIFY rank <= 10"""

MARK_STATS_BY_COLUMN_SQL = f"""WITH {BODY_CTE}
SELECT f.feed_name, c.column_name, COUNT(*) AS marks, AVG(d.number) AS mean_mark,
       MIN(d.number) AS min_mark, MAX(d.number) AS max_mark
FROM digits d JOIN cellnames c USING (file_id, pos, cell_no) JOIN feed_files f USING (file_id)
WHERE d.cell_no >= 2 AND d.number BETWEEN 1 AND 100
GROUP BY 1, 2"""

STUDENT_MARKS_SQL = f"""WITH {BODY_CTE}
SELECT c.file_id, c.pos, c.cell_no, b.cells[1] AS student_id, b.cells[2] AS first_name,
       b.cells[3] AS group_code, c.column_name AS subject,
       CASE WHEN regexp_full_match(c.value, '[0-9]+')
                 AND TRY_CAST(regexp_replace(c.value, '^0+([0-9])', '\\1') AS BIGINT) <= 100
            THEN CAST(regexp_replace(c.value, '^0+([0-9])', '\\1') AS INTEGER) END AS mark
FROM cellnames c JOIN body b USING (file_id, pos)
WHERE b.width >= 4 AND c.cell_no >= 4"""

APPROX_DISTINCT_STUDENTS_EXACT_SQL = f"""WITH {BODY_CTE}
SELECT f.feed_name, COUNT(DISTINCT NULLIF(b.cells[1], '')) AS students, COUNT(*) AS body_rows
FROM body b JOIN feed_files f USING (file_id) GROUP BY 1"""

HEADER_DRIFT_SQL = f"""WITH {PROFILES_CTE},
h AS (SELECT f.file_id, f.feed_name, p.header_names FROM prof p JOIN feed_files f USING (file_id)
      WHERE p.header_names IS NOT NULL),
c AS (SELECT feed_name, header_names, COUNT(*) AS n FROM h GROUP BY 1, 2),
u AS (SELECT feed_name, header_names AS usual_header FROM c
      QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY n DESC, header_names) = 1)
SELECT h.file_id, h.feed_name, h.header_names, u.usual_header
FROM h JOIN u USING (feed_name) WHERE h.header_names <> u.usual_header"""

DUPLICATE_DELIVERIES_SQL = """
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM feed_lines),
content AS (
  SELECT file_id, list(struct_pack(n := line_no, t := line) ORDER BY line_no) AS body FROM l GROUP BY file_id
),
fc AS (SELECT f.file_id, f.feed_name, f.delivered_at, c.body FROM feed_files f JOIN content c USING (file_id)),
firsts AS (
  SELECT feed_name, body, arg_min(file_id, (delivered_at, file_id)) AS original_file_id FROM fc GROUP BY 1, 2
)
SELECT fc.file_id, fc.feed_name, firsts.original_file_id, fc.delivered_at
FROM fc JOIN firsts USING (feed_name, body) WHERE fc.file_id <> firsts.original_file_id"""

MISSING_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT feed_name, business_date FROM feed_files WHERE business_date IS NOT NULL),
span AS (SELECT feed_name, MIN(business_date) AS lo, MAX(business_date) AS hi FROM d GROUP BY 1),
days AS (SELECT feed_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS business_date FROM span)
SELECT feed_name, business_date FROM days EXCEPT SELECT feed_name, business_date FROM d"""

LATE_FILES_SQL = """
SELECT file_id, feed_name, business_date, delivered_at,
       CAST(date_diff('day', business_date, CAST(delivered_at AS DATE)) AS INTEGER) AS lag_days
FROM feed_files
WHERE business_date IS NOT NULL AND date_diff('day', business_date, CAST(delivered_at AS DATE)) > 7"""

VALIDATION_LOG_SQL = f"""WITH x AS ({FEED_FINDINGS_SQL}), {VERDICTS_CTE},
e AS (SELECT file_id, COUNT(*) AS errors FROM x WHERE severity = 'error' GROUP BY file_id),
pm AS (SELECT file_id, map_from_entries(list(struct_pack(k := key, v := value))) AS preamble
       FROM pre GROUP BY file_id)
SELECT fc.file_id, fc.file_name, COALESCE(pm.preamble, MAP {{}})::MAP(VARCHAR, VARCHAR) AS preamble,
       CASE WHEN fc.contract_id IS NOT NULL THEN map_from_entries(list_filter([{", ".join(
           f"struct_pack(k := '{_SPELLING[k]}', v := fc.{k})" for k in _KEYS)}], lambda e: e.v IS NOT NULL)) END AS expected,
       prof.header_names AS column_names, v.passed, v.reason, COALESCE(e.errors, 0) AS errors
FROM fc JOIN prof USING (file_id) JOIN verdicts v USING (file_id)
LEFT JOIN pm USING (file_id) LEFT JOIN e USING (file_id)"""

VALIDATION_RUN_SUMMARY_SQL = f"""WITH log AS ({VALIDATION_LOG_SQL})
SELECT CAST(date_trunc('month', f.delivered_at) AS DATE) AS run_month, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE passed) AS passed,
       {", ".join(f"COUNT(*) FILTER (WHERE reason = '{r}') AS {r}" for r in REASONS)}, SUM(errors)::BIGINT AS errors
FROM log JOIN feed_files f USING (file_id) GROUP BY 1"""

STUDENT_RESULTS_SQL = f"""WITH marks AS ({STUDENT_MARKS_SQL}),
delivered AS (
  SELECT m.*, f.feed_name, f.delivered_at FROM marks m JOIN feed_files f USING (file_id)
  WHERE student_id <> '' AND subject <> ''
),
latest AS (
  SELECT * FROM delivered QUALIFY row_number() OVER (
    PARTITION BY feed_name, student_id, subject ORDER BY delivered_at DESC, file_id DESC, pos DESC, cell_no DESC) = 1
),
last_row AS (
  SELECT * FROM delivered QUALIFY row_number() OVER (
    PARTITION BY feed_name, student_id ORDER BY delivered_at DESC, file_id DESC, pos DESC, cell_no DESC) = 1
)
SELECT feed_name, student_id, ANY_VALUE(r.first_name) AS first_name, ANY_VALUE(r.group_code) AS group_code,
       COUNT(*) AS subjects, COUNT(l.mark) AS marks, AVG(l.mark) AS mean_mark
FROM latest l JOIN last_row r USING (feed_name, student_id) GROUP BY feed_name, student_id"""

CONTRACT_DRAFTS_SQL = f"""WITH {CONTRACTS_CTE}, {RECORDS_CTE},
size AS (
  SELECT file_id, MAX(pos) AS footer, MAX(width) FILTER (WHERE pos = 5) AS columns FROM recs GROUP BY file_id
),
head AS (
  SELECT s.*, COALESCE((SELECT MIN(pos) FROM recs r WHERE r.file_id = s.file_id AND r.nonempty = s.columns), 0) AS header
  FROM size s WHERE s.footer >= 5
),
measured AS (
  SELECT h.*, (SELECT COUNT(*) FROM recs r WHERE r.file_id = h.file_id AND r.pos >= h.header + 2
               AND r.width = h.columns) AS records FROM head h
),
counted AS (
  SELECT feed_name, contract_id, header, footer, columns, records, COUNT(*) AS n
  FROM measured JOIN fc USING (file_id) GROUP BY ALL
),
best AS (
  SELECT *, SUM(n) OVER (PARTITION BY feed_name, contract_id) AS files FROM counted
  QUALIFY row_number() OVER (PARTITION BY feed_name, contract_id ORDER BY n DESC, header, footer, columns, records) = 1
)
SELECT b.feed_name, b.contract_id, b.files::BIGINT AS files, b.n AS matching,
       '{{"header_record_position":"' || header || '","footer_record_position":"' || footer || '","no_of_columns":"'
       || columns || '","no_of_records":"' || records || '"}}' AS config_text,
       COALESCE({_int('pc.header_record_position')} = header AND {_int('pc.footer_record_position')} = footer
                AND {_int('pc.no_of_columns')} = columns AND {_int('pc.no_of_records')} = records, false) AS agrees
FROM best b LEFT JOIN pc ON pc.contract_id = b.contract_id"""

# Every rejected file once per other contract version of its feed, judged like a delivery of its own.
_IN_FORCE = CONTRACTS_CTE[CONTRACTS_CTE.index("FROM feed_files f"):CONTRACTS_CTE.rindex(")")]

WRONG_VERSION_FILES_SQL = f"""WITH delivered AS ({FEED_VERDICTS_SQL}),
tries AS (
  SELECT d.file_id * 1000000 + c.contract_id AS file_id, d.file_id AS real_id, d.feed_name, f.delivered_at,
         d.contract_id AS had, c.contract_id AS tried
  FROM delivered d JOIN feed_files f USING (file_id) JOIN feed_contracts c ON c.feed_name = d.feed_name
  WHERE NOT d.passed AND c.contract_id IS DISTINCT FROM d.contract_id
),
tried_lines AS (SELECT t.file_id, line_no, line FROM feed_lines l JOIN tries t ON t.real_id = l.file_id),
{VERDICTS_CTE.replace(_IN_FORCE, "FROM tries f JOIN pc c ON c.contract_id = f.tried").replace("FROM feed_lines", "FROM tried_lines")}
SELECT t.real_id AS file_id, t.feed_name, t.delivered_at, t.had AS contract_id, t.tried AS fits_contract_id,
       c.version AS fits_version, CASE WHEN c.valid_from > t.delivered_at THEN 'early' ELSE 'late' END AS timing
FROM tries t JOIN verdicts v USING (file_id) JOIN feed_contracts c ON c.contract_id = t.tried WHERE v.passed"""
