"""Incident feed codes and expressions for classifying incident rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

# The last character of a feed code identifies the side.
SIDE_SUFFIXES = {"home": "1", "away": "2"}
SIDES = tuple(SIDE_SUFFIXES)

# Counted statistic -> feed code stem.
STATISTIC_STEMS = {
    "goals": "GOAL",
    "corners": "CR",
    "shots_on_target": "SHG",
    "fouls": "F",
    "offsides": "O",
    "penalties": "PEN",
    "shots_blocked": "BLOCKED",
    "goal_kicks": "GK",
    "shots_off_target": "SHB",
    "throw_ins": "TI",
    "shots_woodwork": "SHW",
}

# Counter column -> feed code, for instance home_goals -> GOAL1.
COUNTER_CODES = {
    f"{side}_{statistic}": stem + suffix
    for statistic, stem in STATISTIC_STEMS.items()
    for side, suffix in SIDE_SUFFIXES.items()
}

SHOT_STATISTICS = (
    "goals",
    "shots_on_target",
    "shots_off_target",
    "shots_blocked",
    "shots_woodwork",
)
GOAL_STEMS = ("GOAL",)
ATTACK_STEMS = ("GOAL", "SHG", "SHB", "SHW", "BLOCKED", "CR")
POSSESSION_STEMS = ("BUILDUP", "PRESS", "BOX")
INJURY_STEMS = ("PHYSIO",)
CALLED_OFF = "Match called off"


def is_in_play() -> Column:
    """Check whether the incident occurred after kick-off. Null if ``match_minute`` is null."""
    return col("match_minute") > 0


def is_incident(stems: Iterable[str], side: str | None = None) -> Column:
    """Check whether the incident code exactly matches one of ``stems`` for ``side`` (either side by default)."""
    sides = SIDES if side is None else (side,)
    return col("incident").isin(
        [stem + SIDE_SUFFIXES[s] for stem in stems for s in sides]
    )


def is_counted(incident: Column) -> Column:
    """Check whether this exact incident code maps to a counter column in the match table."""
    return incident.isin(list(COUNTER_CODES.values()))


def counter_name(incident: Column) -> Column:
    """Return the counter column name for an incident code, or null if it has none."""
    code_to_counter = map_from_arrays(
        lit(list(COUNTER_CODES.values())), lit(list(COUNTER_CODES))
    )
    return try_element_at(code_to_counter, incident)
