"""Teams: assigning each requestor token a team, and the roster views built on it.

The roster is reduced to one team per requestor (lowest priority wins when a name is
listed twice), so the join never duplicates facts. Matching is exact: case and spaces
count. Names not in the roster belong to 'Other / Unassigned'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.operators.joins import join_lookup

CSO = "CSO"
GCHIP = "Gchip"
UNASSIGNED = "Other / Unassigned"
# Teams in report order.
TEAM_ORDER = (CSO, GCHIP, UNASSIGNED)


def team_lookup(roster: DataFrame) -> DataFrame:
    """One row per roster requestor: (requestor, team) with the lowest priority."""
    return (
        roster.where(F.col("requestor").isNotNull() & F.col("team").isNotNull())
        .groupBy("requestor")
        .agg(F.min(F.struct("priority", "team"))["team"].alias("__team"))
    )


def assign_team(facts: DataFrame, roster: DataFrame, requestor: str = "requestor") -> DataFrame:
    """Add `team` for each row's requestor token; the row count never changes."""
    lookup = team_lookup(roster).withColumnRenamed("requestor", "__requestor")
    joined = join_lookup(facts, lookup, F.col(requestor) == F.col("__requestor"), "left")
    return joined.withColumn("team", F.coalesce(F.col("__team"), F.lit(UNASSIGNED))).drop(
        "__team", "__requestor"
    )


def with_team_column(facts: DataFrame, roster: DataFrame, columns: Sequence[str]) -> DataFrame:
    """assign_team, then the given column order."""
    return assign_team(facts, roster).select(*columns)


def requestor_tokens(*facts: DataFrame) -> DataFrame:
    """Distinct requestor tokens of one or more fact tables."""
    out = None
    for f in facts:
        r = f.select("requestor")
        out = r if out is None else out.unionByName(r)
    return out.distinct()


def active_roster(roster: DataFrame, tokens: DataFrame) -> DataFrame:
    """Roster rows whose requestor occurs among the tokens (a name in two teams gives two rows)."""
    return roster.distinct().join(tokens, "requestor", "left_semi").select("requestor", "team", "priority")


def roster_candidates(roster: DataFrame, tokens: DataFrame) -> DataFrame:
    """For 'CSO', every token not listed under 'Gchip'; for 'Gchip', every token not under 'CSO'."""
    parts = []
    for team, other in ((CSO, GCHIP), (GCHIP, CSO)):
        claimed = roster.where(F.col("team") == other).select("requestor").distinct()
        parts.append(
            tokens.join(claimed, "requestor", "left_anti").select(F.lit(team).alias("team"), "requestor")
        )
    return parts[0].unionByName(parts[1])
