"""Expected-result SQL (DuckDB dialect) stating the log staging rules.

Over ``log_lines`` registered as a view: which lines stage, their typed
values, and the rejects with reason and first failing field.
"""

# Log fields in staging order with their column types.
_FIELDS = (
    ("artist", "VARCHAR"), ("auth", "VARCHAR"), ("firstName", "VARCHAR"), ("gender", "VARCHAR"),
    ("itemInSession", "INTEGER"), ("lastName", "VARCHAR"), ("length", "DOUBLE"), ("level", "VARCHAR"),
    ("location", "VARCHAR"), ("method", "VARCHAR"), ("page", "VARCHAR"), ("registration", "BIGINT"),
    ("sessionId", "BIGINT"), ("song", "VARCHAR"), ("status", "INTEGER"), ("ts", "BIGINT"),
    ("userAgent", "VARCHAR"), ("userId", "BIGINT"),
)
# Warehouse staging column of each field, in the same order.
_PATH_COLUMNS = (
    "artist_name", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "user_level",
    "location", "method", "page", "registration", "session_id", "song_name", "status", "ts", "user_agent",
    "userid",
)
_NUMBER = r"^\s*-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _raw(f: str) -> str:
    return f"json_extract_string(j, '$.{f}')"


def _value(f: str, t: str) -> str:
    raw = _raw(f)
    if t == "VARCHAR":
        return raw
    if t == "DOUBLE":
        return f"CASE WHEN {raw} <> '' AND regexp_full_match({raw}, '{_NUMBER}') THEN TRY_CAST({raw} AS DOUBLE) END"
    dec = f"TRY_CAST({raw} AS DECIMAL(38,10))"
    return f"CASE WHEN {raw} <> '' AND {dec} = floor({dec}) THEN TRY_CAST({dec} AS {t}) END"


def _bad(f: str, t: str) -> str:
    if t == "VARCHAR":
        return f"(coalesce(json_type(json_extract(j, '$.{f}')), 'NULL') NOT IN ('VARCHAR', 'NULL'))"
    return f"({_raw(f)} IS NOT NULL AND {_raw(f)} <> '' AND ({_value(f, t)}) IS NULL)"


_CLASSIFIED = f"""
SELECT file_path, line_no, line,
       line IS NULL OR trim(line, ' \t\r\n') = '' AS blank,
       j IS NULL OR json_type(j) <> 'OBJECT' AS malformed,
       {", ".join(f'{_value(f, t)} AS "{f}"' for f, t in _FIELDS)},
       CASE WHEN json_type(j) = 'OBJECT' THEN
         CASE {" ".join(f"WHEN {_bad(f, t)} THEN '{f}'" for f, t in _FIELDS)} END END AS bad_field
FROM (SELECT *, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM log_lines)
"""

STAGE_LOG_JSON_AUTO_SQL = f"""
SELECT file_path, line_no, {", ".join(f'"{f}"' for f, _ in _FIELDS)}
FROM ({_CLASSIFIED}) WHERE NOT blank AND NOT malformed AND bad_field IS NULL
"""

STAGE_LOG_JSON_PATHS_SQL = f"""
SELECT file_path, line_no, {", ".join(f'"{f}" AS {c}' for (f, _), c in zip(_FIELDS, _PATH_COLUMNS))}
FROM ({_CLASSIFIED}) WHERE NOT blank AND NOT malformed AND bad_field IS NULL
"""

LOAD_REJECTS_SQL = f"""
SELECT file_path, line_no, line,
       CASE WHEN malformed THEN 'malformed' ELSE 'bad_value' END AS reason,
       CASE WHEN malformed THEN NULL ELSE bad_field END AS column_name
FROM ({_CLASSIFIED}) WHERE NOT blank AND (malformed OR bad_field IS NOT NULL)
"""
