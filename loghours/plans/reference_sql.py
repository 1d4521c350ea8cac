"""Reference SQL (DuckDB dialect) stating what several queries return, for testing.

Each constant is one SELECT over the tables registered as views under their own names
(tester_entries, engineer_entries, team_roster, workbook_files). They restate the rules
independently of the Spark plans: markers, dates, hours, tokens, shares, teams, exact
sums, rounding and the report text.
"""

from __future__ import annotations

from loghours.functions.text import MISSING_MARKERS
from loghours.sources.tables import ENGINEER, TESTER, LogSpec

# Python's white space for RE2: \s, the Unicode separators and the remaining controls.
_WS = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"
_MARKERS = "(" + ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS) + ")"
_TIME = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"
# (pattern, group of year, month, day, first time group)
_DATE_SHAPES = (
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + "$", 1, 2, 3, 4),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})" + _TIME + "$", 1, 2, 3, 4),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + "$", 3, 1, 2, 4),
)
_NUMBER = "^" + _WS + r"*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + _WS + "*$"
_NL = "chr(10)"
_SEP = "chr(10) || chr(10) || repeat('-', 40) || chr(10) || chr(10)"


def _nm(c: str) -> str:
    return f"CASE WHEN {c} IN {_MARKERS} THEN NULL ELSE {c} END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(c: str) -> str:
    cases = []
    for pat, gy, gm, gd, gt in _DATE_SHAPES:
        def g(i, default=None):
            e = f"regexp_extract({c}, '{pat}', {i})"
            return f"TRY_CAST(coalesce(nullif({e}, ''), '0') AS INT)" if default is not None else f"TRY_CAST({e} AS INT)"
        h, mi, s = g(gt, 0), g(gt + 1, 0), g(gt + 2, 0)
        stamp = (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {g(gy)}, {g(gm)}, {g(gd)}, {h}, {mi}, {s}),"
                 f" '%Y-%m-%d %H:%M:%S')")
        cases.append(f"WHEN regexp_matches({c}, '{pat}') AND {h} <= 23 AND {mi} <= 59 AND {s} <= 59 THEN {stamp}")
    return "CASE " + " ".join(cases) + " END"


def _hours(c: str) -> str:
    v = f"TRY_CAST({_trim(c)} AS DOUBLE)"
    return f"coalesce(CASE WHEN regexp_matches({c}, '{_NUMBER}') AND NOT isinf({v}) THEN {v} END, 0.0)"


def _tokens(c: str) -> str:
    parts = f"list_filter(list_transform(string_split_regex({c}, '[/,;\\n\\r]+'), lambda p: {_trim('p')}), lambda p: p <> '')"
    return f"CASE WHEN {c} IS NULL OR len({parts}) = 0 THEN ['Unknown'] ELSE {parts} END"


def _clean(spec: LogSpec) -> str:
    labels = [c for c in spec.cells if c not in ("work_date", "hours", "task_details")]
    nulled = ", ".join(f"{_nm(c)} AS {c}" for c in spec.cells)
    return f"""
    SELECT file_id, row_seq, ts AS work_date, strftime(ts, '%Y-%m') AS month,
           {", ".join(labels)}, {_hours("hours")} AS hours, task_details
    FROM (SELECT *, {_date("work_date")} AS ts
          FROM (SELECT file_id, row_seq, {nulled}
                FROM (SELECT DISTINCT ON (file_id, row_seq) * FROM {spec.table}))
          WHERE NOT (work_date IS NULL AND {spec.subject} IS NULL AND hours IS NULL))
    WHERE ts IS NOT NULL"""


def _facts(spec: LogSpec, dims: list[str], seen: bool = True) -> str:
    """Clean rows allocated over `dims` (+ requestor), with team and first-seen order."""
    dims = [d for d in spec.dims if d in dims or d == "requestor"]
    lists = ", ".join(f"{_tokens(d)} AS __l_{d}" for d in dims)
    n = " * ".join(f"len(__l_{d})" for d in dims)
    q = f"SELECT *, hours / ({n}) AS share FROM (SELECT * EXCLUDE ({', '.join(dims)}), {lists} FROM ({_clean(spec)}))"
    for d in dims:
        q = f"SELECT * EXCLUDE (__l_{d}), unnest(__l_{d}) AS {d} FROM ({q})"
    team = ("LEFT JOIN (SELECT requestor AS __r, arg_min(team, priority) AS __team FROM team_roster "
            "GROUP BY requestor) ON requestor = __r")
    files = "LEFT JOIN (SELECT file_id AS __f, min(modified_at) AS modified_at FROM workbook_files GROUP BY file_id) ON file_id = __f"
    return f"""SELECT *, coalesce(__team, 'Other / Unassigned') AS team FROM ({q}) {team} {files}"""


def _round(x: str) -> str:
    return f"round_even(round({x}, 6), 2)"


def _num(x: str) -> str:
    return f"CAST({_round(x)} AS DOUBLE)"


def _text(x: str) -> str:
    return f"CAST(CAST({_round(x)} AS DECIMAL(38,2)) AS VARCHAR)"


def _report(spec: LogSpec, keys: list[str], breakdown: bool, order: str) -> str:
    k = ", ".join(keys)
    inner = list(dict.fromkeys([*keys, "team"]))
    ik = ", ".join(inner)
    cols = [f"s.{c}" for c in keys]
    bd = ""
    if breakdown:
        lines = [f"'Total: ' || {_text('tot')} || ' hrs'"]
        for team, prefix in (("cso", "  ├ CSO: "), ("gchip", "  ├ Gchip: "), ("other", "  └ Other: ")):
            lines.append(f"CASE WHEN round({team}, 6) > 0 THEN '{prefix}' || {_text(team)} || ' hrs' END")
        bd = f", concat_ws({_NL}, {', '.join(lines)}) AS breakdown"
    ordering = k if order == "keys" else f"hours DESC, {k}"
    return f"""
    WITH f AS ({_facts(spec, keys)}),
    l1 AS (SELECT {ik}, task_details, sum(CAST(share AS DECIMAL(32,14))) AS h,
                  min({{'t': modified_at, 'f': file_id, 'r': row_seq}}) AS seen
           FROM f GROUP BY {ik}, task_details),
    sums AS (SELECT {k}, sum(h) AS tot,
                    coalesce(sum(h) FILTER (WHERE team = 'CSO'), 0) AS cso,
                    coalesce(sum(h) FILTER (WHERE team = 'Gchip'), 0) AS gchip,
                    coalesce(sum(h) FILTER (WHERE team = 'Other / Unassigned'), 0) AS other
             FROM l1 GROUP BY {k}),
    notes AS (SELECT {ik}, string_agg('  • ' || {_trim('task_details')}, {_NL} ORDER BY seen) AS bullets
              FROM l1 WHERE nullif({_trim('task_details')}, '') IS NOT NULL GROUP BY {ik}),
    secs AS (SELECT {k}, string_agg('🏢 [' || team || '] Task Details:' || {_NL} || bullets, {_SEP}
                    ORDER BY CASE team WHEN 'CSO' THEN 1 WHEN 'Gchip' THEN 2 ELSE 3 END) AS txt
             FROM notes GROUP BY {k})
    SELECT {", ".join(cols)}, {_num('tot')} AS hours{bd},
           coalesce(secs.txt, 'No details provided (N/A)') AS task_details
    FROM sums s LEFT JOIN secs USING ({k})
    ORDER BY {ordering}"""


CLEAN_TESTER_LOG_SQL = _clean(TESTER)
CLEAN_ENGINEER_LOG_SQL = _clean(ENGINEER)

TESTER_HOURS_BY_MONTH_TESTER_SQL = _report(TESTER, ["month", "tester"], True, "keys")
ENG_HOURS_BY_MONTH_ENGINEER_SQL = _report(ENGINEER, ["month", "engineer"], True, "keys")
TESTER_HOURS_BY_TEAM_SQL = _report(TESTER, ["team"], False, "hours")
ENG_HOURS_BY_REQUESTOR_SQL = _report(ENGINEER, ["requestor"], False, "hours")

MONTH_DOMAIN_SQL = f"""
SELECT DISTINCT month FROM (SELECT month FROM ({_clean(TESTER)}) UNION ALL SELECT month FROM ({_clean(ENGINEER)}))
ORDER BY month"""

TEAM_MONTH_HOURS_SQL = f"""
WITH u AS (SELECT month, team, 't' AS log, CAST(share AS DECIMAL(32,14)) AS h FROM ({_facts(TESTER, [])})
           UNION ALL
           SELECT month, team, 'e' AS log, CAST(share AS DECIMAL(32,14)) AS h FROM ({_facts(ENGINEER, [])}))
SELECT month, team,
       {_num("coalesce(sum(h) FILTER (WHERE log = 't'), 0)")} AS tester_hours,
       {_num("coalesce(sum(h) FILTER (WHERE log = 'e'), 0)")} AS engineer_hours
FROM u GROUP BY month, team ORDER BY month, team"""

KPI_SUMMARY_SQL = f"""
WITH tc AS ({_clean(TESTER)}), ec AS ({_clean(ENGINEER)}),
dom AS (SELECT month FROM tc UNION SELECT month FROM ec),
tf AS (SELECT unnest({_tokens('tester')}) AS tok, hours / len({_tokens('tester')}) AS share FROM tc),
top AS (SELECT tok FROM (SELECT tok, round(sum(CAST(share AS DECIMAL(32,14))), 6) AS s FROM tf GROUP BY tok)
        ORDER BY s DESC, tok LIMIT 1),
k AS (SELECT coalesce((SELECT sum(day(last_day(strptime(month || '-01', '%Y-%m-%d')))) FROM dom), 30) AS days,
             round(coalesce((SELECT sum(CAST(hours AS DECIMAL(32,14))) FROM tc), 0), 6) AS th,
             round(coalesce((SELECT sum(CAST(hours AS DECIMAL(32,14))) FROM ec), 0), 6) AS eh)
SELECT CAST(days AS INT) AS days, CAST(th AS DOUBLE) AS tester_hours, CAST(days * 24 * 10 * 0.5 AS DOUBLE) AS target,
       CAST(th - days * 24 * 10 * 0.5 AS DOUBLE) AS delta, CAST(eh AS DOUBLE) AS engineer_hours,
       coalesce((SELECT tok FROM top), 'N/A') AS top_tester
FROM k"""


def _missing(sheet: str, cols_col: str, required: tuple[str, ...]) -> str:
    req = "[" + ", ".join("'" + c + "'" for c in required) + "]"
    return (f"CASE WHEN list_contains(sheet_names, '{sheet}') THEN list_transform(list_filter({req}, "
            f"lambda c: NOT list_contains(coalesce({cols_col}, []), c)), lambda c: '{sheet}: ' || c) "
            f"ELSE [] END")


VALIDATE_WORKBOOKS_SQL = f"""
SELECT file_id, path,
       CASE WHEN sheet_names IS NULL THEN 'unreadable'
            WHEN NOT (list_contains(sheet_names, '{TESTER.sheet}') AND list_contains(sheet_names, '{ENGINEER.sheet}'))
              THEN 'missing_sheet'
            WHEN len(m) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       m AS missing_columns
FROM (SELECT *, list_sort(list_concat({_missing(TESTER.sheet, 'tester_columns', TESTER.columns)},
                                      {_missing(ENGINEER.sheet, 'engineer_columns', ENGINEER.columns)})) AS m
      FROM workbook_files)
ORDER BY file_id"""
