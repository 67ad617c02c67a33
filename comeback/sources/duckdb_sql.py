"""DuckDB SQL reference implementation of export loading, used to cross-check the Spark jobs."""

from comeback.schema import ORDER_LINE

_TYPE_PATTERNS = {
    "double": (r"[+-]?(\d+\.?\d*|\.\d+)", "DOUBLE"),
    "int": (r"[+-]?(\d+\.?0*|\.0+)", "INT"),
    "bigint": (r"[+-]?(\d+\.?0*|\.0+)", "BIGINT"),
    "timestamp_ntz": (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMP"),
    "string": (".*", "VARCHAR"),
}
_TEXT_COLUMNS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}_text" for name in ORDER_LINE
)
_TYPED_COLUMNS = ", ".join(
    f"""if(regexp_full_match({name}_text, '{_TYPE_PATTERNS[dtype][0]}'),
           try_cast({name}_text AS {_TYPE_PATTERNS[dtype][1]}), NULL) AS {name}"""
    for name, dtype in ORDER_LINE.items()
)
_BAD_COLUMN_CASES = " ".join(
    f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN '{name}'"
    for name in ORDER_LINE
)

WITH_RECORDS = f"""
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS closed
    FROM order_exports),
unquoted AS (
    SELECT *, [if(text IN ('', 'NaN', 'NA', 'NULL'), NULL, text) FOR text IN
               [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw]
              ] AS fields
    FROM split),
headed AS (
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header
    FROM unquoted QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id) AND line_text <> ''),
typed AS (
    SELECT *, NOT closed OR len(fields) <> len(header) AS misshapen, {_TYPED_COLUMNS}
    FROM (SELECT *, {_TEXT_COLUMNS} FROM headed)),
records AS (
    SELECT *, CASE WHEN misshapen THEN NULL {_BAD_COLUMN_CASES} END AS bad_column,
           CASE WHEN misshapen THEN 'shape' WHEN bad_column IS NOT NULL THEN 'value' END AS reason
    FROM typed)"""

ACCEPTED_EXPORT_LINES = f"""{WITH_RECORDS}
SELECT file_id, {", ".join(ORDER_LINE)} FROM records WHERE reason IS NULL"""

REJECTED_EXPORT_LINES = f"""{WITH_RECORDS}
SELECT file_id, line_no, line_text, reason, bad_column FROM records WHERE reason IS NOT NULL"""

EXPORT_HEADER_AUDIT = f"""{WITH_RECORDS},
headers AS (
    SELECT file_id, [trim(name, '"') FOR name IN arg_min(raw, line_no)] AS found,
           {sorted(ORDER_LINE)} AS known
    FROM split GROUP BY file_id)
SELECT file_id, len(found)::INT AS fields,
       [name FOR name IN known IF name NOT IN found] AS missing_columns,
       list_sort(list_distinct([name FOR name IN found IF name NOT IN known])) AS unknown_columns
FROM headers"""
