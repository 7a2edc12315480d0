"""Goal threat: the probability that a team's play leads to a goal, estimated from its recent incident sequences.

Each of a team's incidents is a state. It transitions to the state of the match's next incident if that belongs
to the same team, and to lost possession otherwise. Transition frequencies over a set of matches define
a Markov chain with goal and lost possession as absorbing states. Solving a small linear system gives each
state's probability of ending in a goal, and the threat is the mean of these over the team's incidents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    flatten,
    lit,
    shiftright,
    stack,
    when,
)

from touchline.functions.incidents import (
    GOAL_STEMS,
    POSSESSION_STEMS,
    SIDE_SUFFIXES,
    SIDES,
    STATISTIC_STEMS,
    is_incident,
)
from touchline.operators.features import FORM_MATCHES
from touchline.operators.matches import (
    KICKOFF_ORDER,
    LEAGUE_TEAM,
    MATCH_ID,
    SCORE_COLUMNS,
    extract_match_events,
    unpivot_team_sides,
)
from touchline.operators.ordered import build_ordered_groups
from touchline.operators.skew import group_limit, get_max_group_size
from touchline.session import materialize

# State order is these stems, goal, lost possession. A transition's flat matrix index (cell) is from * N_STATES + to.
NON_GOAL_STEMS = tuple(
    stem
    for stem in (*STATISTIC_STEMS.values(), *POSSESSION_STEMS)
    if stem not in GOAL_STEMS
)
GOAL, LOST, N_STATES = range(len(NON_GOAL_STEMS), len(NON_GOAL_STEMS) + 3)
N_CELLS = GOAL * N_STATES
_STEMS = (*NON_GOAL_STEMS, *GOAL_STEMS)
THREAT_FEATURES = {
    f"{side}_{name}": (side, name)
    for side in SIDES
    for name in ("goal_threat", "threat_allowed")
}


def count_match_transitions(incidents: DataFrame) -> DataFrame:
    """Count state transitions per match and side, omitting matches that have none.

    ``home_transitions`` and ``away_transitions`` are arrays of values packed as ``count * N_CELLS + cell``.

    Incidents are ordered by time, number (nulls last) and code. If any match is too large for one task, incidents
    that tie on all three are pre-aggregated into one row, since all but the last are self-transitions.
    """
    events = extract_match_events(incidents.filter(is_incident(_STEMS)))
    events = events.select(*MATCH_ID, "event_ts", "incident_number", "incident")
    size_stats = (
        events.groupBy(*MATCH_ID).count().agg(F.max("count"), F.sum("count")).first()
    )
    max_group_size, n_events = (size or 0 for size in size_stats)
    fits_in_task = max_group_size <= group_limit(incidents.sparkSession)
    event_counts = (
        events.withColumn("count", lit(1).cast("bigint"))
        if fits_in_task
        else events.groupBy(*events.columns).count()
    )
    # Null-timestamp incidents never follow a timed one, so they can be dropped later; filtering first would parse twice.
    latest_first = [
        desc_nulls_last("event_ts"),
        desc_nulls_first("incident_number"),
        desc("incident"),
    ]
    codes = lit([stem + suffix for stem in _STEMS for suffix in SIDE_SUFFIXES.values()])
    encoded_events = event_counts.withColumn(
        "code", array_position(codes, col("incident")).cast("int") - 1
    )
    ordered_events = build_ordered_groups(
        encoded_events, MATCH_ID, latest_first, max_group_size
    ).bounded(n_events)
    with_next_code = ordered_events.trailing(1, {"next": F.max("code")}).rows()

    state = shiftright("code", 1)
    side = col("code") % 2
    next_state = when(col("next") % 2 == side, shiftright("next", 1)).otherwise(LOST)
    transitions = stack(
        lit(2), next_state, lit(1).cast("bigint"), state, col("count") - 1
    ).alias("to", "times")
    transition_counts = (
        with_next_code.filter(col("event_ts").isNotNull() & (state != GOAL))
        .select(*MATCH_ID, side.alias("side"), state.alias("from"), transitions)
        .filter(col("times") > 0)
        .groupBy(*MATCH_ID, "side", (col("from") * N_STATES + col("to")).alias("cell"))
        .agg(F.sum("times").alias("count"))
    )
    packed = col("count") * N_CELLS + col("cell")
    side_arrays = (
        collect_list(when(col("side") == side_idx, packed))
        for side_idx in range(len(SIDES))
    )
    return transition_counts.groupBy(*MATCH_ID).agg(
        *(expr.alias(f"{name}_transitions") for expr, name in zip(side_arrays, SIDES))
    )


def goal_threat_features(
    incidents: DataFrame, usable_matches: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Compute goal threat per usable match and side, using only the team's previous ``window_size`` matches.

    ``transitions`` counts the team's own transitions, ``goal_threat`` is the threat derived from them, and
    ``threat_allowed`` is its opponents' threat in those matches. A threat is null if there are no transitions.
    """
    usable_matches = materialize(usable_matches.select(*SCORE_COLUMNS))
    max_group_size = get_max_group_size(unpivot_team_sides(usable_matches), LEAGUE_TEAM)
    match_transitions = usable_matches.join(
        count_match_transitions(incidents).hint("merge"), list(MATCH_ID), "left"
    )
    sides = unpivot_team_sides(match_transitions, ["transitions"]).select(
        *MATCH_ID,
        "side",
        "team",
        "kickoff_ts",
        "transitions_for",
        "transitions_against",
    )
    aggregates = {
        "own": collect_list("transitions_for"),
        "allowed": collect_list("transitions_against"),
    }
    recent_transitions = (
        build_ordered_groups(sides, LEAGUE_TEAM, KICKOFF_ORDER, max_group_size)
        .trailing(window_size, aggregates)
        .rows()
    )
    solve_udf = arrow_udf(_solve_markov_chains, "transitions bigint, threat double")
    return recent_transitions.withColumns(
        {name: solve_udf(flatten(name)) for name in aggregates}
    ).select(
        *(*MATCH_ID, "side", "team", "own.transitions"),
        col("own.threat").alias("goal_threat"),
        col("allowed.threat").alias("threat_allowed"),
    )


def pivot_threat_features(threats: DataFrame) -> DataFrame:
    """Pivot the output of ``goal_threat_features`` into one row of ``THREAT_FEATURES`` per match for model input."""
    feature_exprs = {
        feature: when(col("side") == side, col(name))
        for feature, (side, name) in THREAT_FEATURES.items()
    }
    return threats.groupBy(*MATCH_ID).agg(
        *(F.max(expr).alias(feature) for feature, expr in feature_exprs.items())
    )


def _solve_markov_chains(chains: pa.Array) -> pa.Array:
    """Compute the transition count and goal threat of each chain.

    Matches are finite, so every visited state reaches an absorbing state and the systems are never singular.
    """
    cell_counts, cell_idx = np.divmod(chains.flatten().to_numpy(), N_CELLS)
    chain_idx = np.repeat(np.arange(len(chains)), chains.value_lengths().to_numpy())
    counts = np.bincount(
        chain_idx * N_CELLS + cell_idx, cell_counts, len(chains) * N_CELLS
    ).reshape(-1, GOAL, N_STATES)
    visits = counts.sum(2)
    system = np.maximum(visits, 1)[:, :, None] * np.eye(GOAL) - counts[:, :, :GOAL]
    goal_probabilities = np.linalg.solve(system, counts[:, :, [GOAL]])[:, :, 0].clip(
        0, 1
    )
    n_transitions = visits.sum(1)
    threat = pa.array(
        (visits * goal_probabilities).sum(1) / np.maximum(n_transitions, 1),
        mask=n_transitions == 0,
    )
    return pa.StructArray.from_arrays(
        [n_transitions.astype(np.int64), threat], ["transitions", "threat"]
    )
