"""Grouped hour reports: exact sums, a per-team breakdown text and first-seen task lists.

The whole report is three aggregations and no join:

1. group by (keys, team, raw note): the exact hour sum and the first sighting of that
   note, i.e. the least (modified_at, file_id, row_seq). Repeated notes collapse here,
   map-side first, so a hot key ships one row per distinct note and not one per fact.
2. group by (keys, team, span of files): the sum, and the notes first seen in these files, in
   order, as one piece of text. So the notes of a hot group are sorted and joined by many tasks.
3. group by keys: the total, the sums per team, and the pieces put in order, which are few.

Notes are distinct before trimming and printed trimmed, so two notes that differ only by
a trailing space print twice. A group's task text necessarily holds all its distinct notes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loghours.functions import (
    amount_text,
    amount_to6,
    amount_value,
    clean_note,
    hours_of,
    sum_amounts,
)
from loghours.operators.teams import CSO, GCHIP, TEAM_ORDER, UNASSIGNED


@dataclass(frozen=True)
class Wording:
    """Fixed text that appears inside report results, per language."""

    total: str
    no_details: str
    header: str  # with {team}


# Report wording in English and in Traditional Chinese.
WORDING = {
    "en": Wording("Total", "No details provided (N/A)", "🏢 [{team}] Task Details:"),
    "zh": Wording("總計", "無詳細說明 (N/A)", "🏢 【{team}】 任務明細："),
}

# Breakdown line prefixes per team; the glyph belongs to the team, not to the position.
BREAKDOWN_LINES = ((CSO, "  ├ CSO: "), (GCHIP, "  ├ Gchip: "), (UNASSIGNED, "  └ Other: "))

BULLET = "  • "
# Stands between the sections of two teams, on lines of its own.
RULE = "\n" + "-" * 40 + "\n"


def wording(locale: str) -> Wording:
    key = (locale or "en").lower()
    if key.startswith("zh") or key in ("chinese", "tw", "traditional"):
        return WORDING["zh"]
    return WORDING["en"]


# Files whose landing time is unknown sort after every known file.
_UNKNOWN_FILE_RANK = 2**63 - 1
# `seen` is the rank of a file times this, plus the sheet row number.
_FILE_STEP = 10**19
# So many files, one after another in order of landing, share a piece of a group's text.
FILES_PER_PIECE = 32


def known_rank(rank: str = "file_rank") -> Column:
    return F.coalesce(F.col(rank), F.lit(_UNKNOWN_FILE_RANK))


def first_seen(rank: str = "file_rank") -> Column:
    """Order of first appearance of a sheet row as one fixed-width number.

    file_rank orders files by landing time and file_id (see plans.facts.file_order); the
    sheet row number breaks ties inside a file. A decimal(38,0) keeps the minimum on the
    hash-aggregation path, where a struct would force a sort-based aggregation.
    """
    r = known_rank(rank).cast("decimal(38,0)")
    return (r * F.lit(str(_FILE_STEP)).cast("decimal(38,0)") + F.col("row_seq").cast("decimal(38,0)")).cast(
        "decimal(38,0)"
    )


def _lines(pieces: Column, team: str | None = None) -> Column:
    """The texts of pieces, of one team if given, as an array."""
    own = pieces if team is None else F.filter(pieces, lambda x: x["team"] == team)
    return F.transform(own, lambda x: x["text"])


def _section(lines: Column, header: Column) -> Column:
    """A rule, the header and the lines; nothing where there are no lines."""
    return F.when(F.size(lines) > 0, F.concat(F.array(F.lit(RULE), header), lines)).otherwise(F.array().cast("array<string>"))


def summarize_hours(facts: DataFrame, keys: Sequence[str], *, breakdown: bool = True,
                    sectioned: bool = True, locale: str = "en", order: str = "hours",
                    hours_name: str = "hours") -> DataFrame:
    """A report over allocated facts.

    facts: columns keys, hours (doubles, or amounts that were summed before), task_details,
        `file_rank` and `seen` (see first_seen); `team` too unless sectioned is False.
    breakdown: add 'Total: H hrs' plus a line per team whose subtotal (exact to 6
        decimals) is above 0.
    sectioned: task lists in per-team sections (CSO, Gchip, Other / Unassigned); else
        plain bullets over all teams.
    order: 'hours' (rounded hours descending, then keys) or 'keys'.
    Output columns: keys, hours, [breakdown], task_details. No rows in, no rows out.
    """
    keys = list(keys)
    w = wording(locale)
    by_team = sectioned or breakdown
    inner_keys = keys + (["team"] if by_team and "team" not in keys else []) + ["task_details"]

    level1 = facts.groupBy(*inner_keys).agg(
        sum_amounts(hours_of(facts)).alias("__h"),
        F.min("seen").alias("__seen"),
        # That of the first sighting, as sightings are in the order of files.
        F.min("file_rank").alias("__rank"),
    )
    own_team = sectioned and "team" not in keys
    # Lines are made before they are gathered, where each is worked out once.
    line = F.concat(F.lit(BULLET), clean_note("task_details"))
    lines = level1.select(*keys, *["team"] * (by_team and "team" not in keys), "__h", F.call_function("div", "__rank", F.lit(FILES_PER_PIECE)).alias("__span"),
                          "__seen", line.alias("__line"))
    # sort_array uses the natural struct order (first-seen key first); array_sort would
    # compare through an interpreted lambda, slow on many notes.
    notes = F.sort_array(F.collect_list(
        F.when(F.col("__line").isNotNull(), F.struct(F.col("__seen").alias("seen"), F.col("__line").alias("line")))))
    parts = lines.groupBy(*keys, *["team"] * own_team, "__span").agg(
        sum_amounts("__h").alias("__h"), notes.alias("__notes"),
        *[sum_amounts(F.when(F.col("team") == t, F.col("__h"))).alias(f"__part{i}")
          for i, (t, _) in enumerate(BREAKDOWN_LINES) if breakdown])
    piece = F.struct(*["team"] * own_team, F.col("__span").alias("span"),
                     F.array_join(F.col("__notes")["line"], "\n").alias("text"))
    parts = parts.withColumn("__piece", F.when(F.size("__notes") > 0, piece)).drop("__notes")
    groups = parts.groupBy(*keys).agg(
        sum_amounts("__h").alias("__total"), F.sort_array(F.collect_list("__piece")).alias("__pieces"),
        *[sum_amounts(f"__part{i}").alias(f"__part{i}") for i in range(len(BREAKDOWN_LINES)) if breakdown])

    before, after = w.header.split("{team}")
    pieces = F.col("__pieces")
    if own_team:
        texts = F.concat(*[_section(_lines(pieces, t), F.lit(before + t + after)) for t in TEAM_ORDER])
    elif sectioned:
        texts = _section(_lines(pieces), F.concat(F.lit(before), F.col("team"), F.lit(after)))
    else:
        texts = _lines(pieces)
    # The whole text, which can be very long, is put together once; no rule stands above the first section.
    text = F.array_join(F.slice(texts, 2, F.greatest(F.size(texts) - 1, F.lit(0))) if sectioned else texts, "\n")

    out = [*keys, amount_value(F.col("__total")).alias(hours_name)]
    if breakdown:
        lines = [F.concat(F.lit(w.total + ": "), amount_text(F.col("__total")), F.lit(" hrs"))]
        for i, (_, prefix) in enumerate(BREAKDOWN_LINES):
            part = F.col(f"__part{i}")
            lines.append(F.when(amount_to6(part) > 0, F.concat(F.lit(prefix), amount_text(part), F.lit(" hrs"))))
        out.append(F.concat_ws("\n", *lines).alias("breakdown"))
    out.append(F.when(F.size(texts) > 0, text).otherwise(F.lit(w.no_details)).alias("task_details"))
    report = groups.select(*out)
    return order_report(report, keys, order, hours_name)


def order_report(report: DataFrame, keys: Sequence[str], order: str = "hours",
                 hours_name: str = "hours") -> DataFrame:
    """Rounded hours descending then keys ascending, or keys ascending (code point order)."""
    if order == "keys":
        return report.orderBy(*[F.col(k).asc() for k in keys])
    return report.orderBy(F.col(hours_name).desc(), *[F.col(k).asc() for k in keys])


def plain_task_list(facts: DataFrame, keys: Sequence[str], locale: str = "en") -> DataFrame:
    """Distinct notes per group as plain bullets in first-seen order, teams ignored."""
    rep = summarize_hours(facts, keys, breakdown=False, sectioned=False, locale=locale, order="keys")
    return rep.select(*keys, "task_details")


def team_subtotals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total hours and the CSO, Gchip and Other / Unassigned parts of each group, as numbers."""
    hours = hours_of(facts)
    parts = {"total_hours": hours} | {
        name: F.when(F.col("team") == team, hours)
        for name, team in (("cso_hours", CSO), ("gchip_hours", GCHIP), ("other_hours", UNASSIGNED))}
    sums = facts.groupBy(*keys).agg(*[sum_amounts(c).alias(name) for name, c in parts.items()])
    return sums.select(*keys, *[amount_value(F.col(name)).alias(name) for name in parts])
