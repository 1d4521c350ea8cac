"""Queries over a made-up log against the same results worked out row by row in Python.

The log is drawn from cells whose meaning is written down here, so nothing of the
library's parsing is repeated: dates, hours and labels, each with odd forms.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from types import SimpleNamespace

import pytest
from conftest import write_small_tables

from loghours.plans import advanced, analytics
from loghours.plans.facts import load

DATES = {"2024-01-05": (2024, 1, 5), "2024/1/31": (2024, 1, 31), "2/29/2024": (2024, 2, 29), "2023-11-02 08:30:00": (2023, 11, 2),
         "2024-02-30": None, "2024-01-05\n": None, "45101": None, "TBD": None, "N/A": None, None: None}
HOURS = {"8": 8, "7.25": 7.25, " 3 ": 3, "20": 20, "2e0": 2, "-1.5": -1.5, "1,200": 0, "2h": 0, "NaN": 0, None: 0}
TESTERS = {"T1": ["T1"], "T1/T2": ["T1", "T2"], " T2 ;;\tT3": ["T2", "T3"], "T4/T4/nan": ["T4", "T4", "nan"], "t1": ["t1"], "N/A": ["Unknown"], None: ["Unknown"]}
TEMPERATURES = {"25": ["25"], "25,85": ["25", "85"], "-40": ["-40"], None: ["Unknown"]}
PEOPLE = {"Ana": ["Ana"], "Ana;Bo": ["Ana", "Bo"], "ana": ["ana"], "Cy  Lin": ["Cy  Lin"], "cy lin/Dee": ["cy lin", "Dee"], " / ": ["Unknown"], None: ["Unknown"]}
NOTES = {"Lot A": "Lot A", "Lot A ": "Lot A", "校正": "校正", "  ": None, "NULL": None, None: None}
MISSING = {None, "N/A", "NaN", "NULL"}
ROSTER = [("Ana", "CSO", 1), ("Ana", "Gchip", 2), ("Bo", "Gchip", 2), ("Zed", "CSO", 1)]
TEAM = {"Ana": "CSO", "Bo": "Gchip"}
OTHER = "Other / Unassigned"
# Files 1 and 3 are versions of one workbook; file 4 has no rows.
FILES = {1: ("/up/a.xlsx", dt.datetime(2024, 1, 9)), 2: ("/up/b.xlsx", dt.datetime(2024, 3, 2)),
         3: ("/up/a.xlsx", dt.datetime(2024, 4, 1)), 4: ("/up/c.xlsx", dt.datetime(2024, 4, 1))}


def draw(seed: int, subjects: dict, thirds: dict) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for file_id, n in ((1, 60), (2, 80), (3, 50)):
        for seq in range(5, 5 + n):
            rows.append((file_id, seq, *(rng.choice(list(c)) for c in (DATES, subjects, HOURS, thirds, PEOPLE, NOTES))))
    rows += [(3, 500 + i, *r[2:]) for i, r in enumerate(rows[:20])]  # entries that another file has as well
    return rows + rng.sample(rows, 12)  # delivered twice


def read(rows: list[tuple], subjects: dict, thirds: dict) -> tuple[list, list]:
    """The kept entries, and the dropped rows with their reason."""
    kept, dropped = [], []
    for row in sorted(set(rows), key=lambda r: r[:2]):
        file_id, seq, date, subject, hours, third, person, note = row
        if {date, subject, hours} <= MISSING:
            dropped.append((file_id, seq, "blank", *row[2:]))
        elif DATES[date] is None:
            dropped.append((file_id, seq, "bad_date", *row[2:]))
        else:
            day = dt.date(*DATES[date])
            kept.append(SimpleNamespace(file_id=file_id, seq=seq, day=day, month=f"{day:%Y-%m}", hours=Fraction(HOURS[hours]), bad=hours in (
                "1,200", "2h", "NaN", None), subject=subjects[subject], third=thirds[third], people=PEOPLE[person], note=NOTES[note]))
    return kept, dropped


def shares(entries: list) -> list:
    """Each entry's hours dealt out over all combinations of its labels."""
    out = []
    for e in entries:
        combos = list(product(e.subject, e.third, e.people))
        out += [SimpleNamespace(entry=(e.file_id, e.seq), day=e.day, month=e.month, subject=s, third=t, person=p, note=e.note,
                                team=TEAM.get(p, OTHER), hours=e.hours / len(combos)) for s, t, p in combos]
    return out


TESTER_ROWS, ENGINEER_ROWS = draw(1, TESTERS, TEMPERATURES), draw(2, {"Eve": ["Eve"], "Eve/Fay": ["Eve", "Fay"], None: ["Unknown"]}, TESTERS)
T_KEPT, T_DROPPED = read(TESTER_ROWS, TESTERS, TEMPERATURES)
E_KEPT, E_DROPPED = read(ENGINEER_ROWS, {"Eve": ["Eve"], "Eve/Fay": ["Eve", "Fay"], None: ["Unknown"]}, TESTERS)
T, E = shares(T_KEPT), shares(E_KEPT)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    files = [(i, path, at, 1, None, None, None, None) for i, (path, at) in FILES.items()]
    return write_small_tables(spark, str(tmp_path_factory.mktemp("drawn")), TESTER_ROWS, ENGINEER_ROWS, ROSTER, files)


def r2(x: Fraction | int) -> float:
    """Two decimals, ties to even."""
    return float(round(Fraction(x), 2))


def sums(facts: list, *keys: str) -> dict[tuple, Fraction]:
    out: dict[tuple, Fraction] = defaultdict(Fraction)
    for f in facts:
        out[tuple(getattr(f, k) for k in keys)] += f.hours
    return out


def both(tester: dict, engineer: dict) -> list[tuple]:
    return [(*k, r2(tester.get(k, 0)), r2(engineer.get(k, 0))) for k in sorted({*tester, *engineer})]


def lag(month: str, later: str) -> int:
    return 12 * (int(later[:4]) - int(month[:4])) + int(later[5:]) - int(month[5:])


def arrival(file_id: int) -> str:
    return f"{FILES[file_id][1]:%Y-%m}"


def days(month: str) -> int:
    return {"2023-11": 30, "2024-01": 31, "2024-02": 29}[month]
ORDERED = {"team_subtotals", "crosscheck", "requestor_months", "team_months", "unassigned", "variants", "temperatures", "utilization", "engineer_load",
           "overbooked", "ranking", "notes", "late", "revisions", "months", "people", "candidates", "machines", "chart", "latest_months"}


def rounded(row: tuple) -> tuple:
    return tuple(round(x, 7) + 0.0 if isinstance(x, float) else x for x in row)


def test_machines_that_took_a_share_of_a_month(spark, folder):
    month, hours = sums(T, "month"), sums(T, "month", "subject")
    got = {(r.month, r.tester): r.hours for r in advanced.approx_top_testers_by_month(spark, folder).collect()}
    share = {k: h / month[k[:1]] for k, h in hours.items()}
    assert {k for k, s in share.items() if s >= 0.05} <= set(got) <= {k for k, s in share.items() if s >= 0.04}
    assert all(abs(h - float(hours[k])) <= 0.01 * month[k[:1]] for k, h in got.items())


def test_quantiles_of_shares(spark, folder):
    for r in advanced.approx_entry_hours_quantiles(spark, folder).collect():
        own = sorted(float(f.hours) for f in T if f.subject == r.tester)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            below, upto = sum(h < value - 1e-9 for h in own), sum(h <= value + 1e-9 for h in own)
            assert below <= q * len(own) + 1 and upto >= q * len(own) - 1


def test_machines_booked_together(spark, folder):
    got = {r.tester: (r.group_root, r.group_size) for r in advanced.tester_share_groups(spark, folder).collect()}
    assert got == {**dict.fromkeys(("T1", "T2", "T3"), ("T1", 3)), **dict.fromkeys(("T4", "nan"), ("T4", 2)),
                   "t1": ("t1", 1), "Unknown": ("Unknown", 1)}


def test_plain_task_lists(spark, folder):
    first = {}
    for f in sorted(T, key=lambda f: (FILES[f.entry[0]][1], f.entry)):
        first.setdefault((f.month, f.subject), Counter())[f.note] += 1
    for r in analytics.plain_task_list(spark, folder).collect():
        notes = [line.removeprefix("  • ") for line in r.task_details.split("\n")]
        own = [n for n in first[r.month, r.tester] if n]
        assert list(dict.fromkeys(notes)) == (own or ["No details provided (N/A)"])
