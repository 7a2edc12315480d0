"""In-match statistics derived from the incident log: goal timing, leads and possession."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.incidents import (
    GOAL_STEMS,
    INJURY_STEMS,
    POSSESSION_STEMS,
    SIDES,
    STATISTIC_STEMS,
    is_incident,
)
from touchline.functions.numeric import safe_divide
from touchline.functions.time import time_bucket, season_end_year, season_label
from touchline.operators.matches import LEAGUE_SEASON, MATCH_ID, extract_match_events
from touchline.operators.ordered import build_ordered_groups

BAND_MINUTES, BANDS = 15, 6
HALF_TIME_MINUTE = 45
MINUTE_MARKS = (15, 30, 45, 60, 75)
LEAD_STATISTICS = ("goals", "shots_on_target", "corners")
MAX_POSSESSION_SECONDS = 60
_NULLS_LAST_SENTINEL = 2**31


def _filter_timed_events(incidents: DataFrame, stems: tuple[str, ...]) -> DataFrame:
    return extract_match_events(incidents.filter(is_incident(stems))).filter(
        col("event_ts").isNotNull()
    )


def _event_tiebreaker(stems: tuple[str, ...]) -> Column:
    """Build a sort key for events in the same second: incident number (nulls last), then home first.

    Odd values denote the away side.
    """
    incident_number = coalesce(
        col("incident_number").cast("bigint"), lit(_NULLS_LAST_SENTINEL)
    )
    return 2 * incident_number + is_incident(stems, "away").cast("int")


def _side_from_tiebreaker(tiebreaker: Column) -> Column:
    return get(lit(list(SIDES)), pmod(tiebreaker, 2).cast("int"))


def goal_timing(incidents: DataFrame) -> DataFrame:
    """Count goals per league, season and 15-minute band. The last band includes added time."""
    band = least(ceil(col("match_minute") / BAND_MINUTES), lit(BANDS))
    band_counts = (
        struct(
            lit(n).alias("band"),
            *(
                count_if((col("band") == n) & (col("scorer") == side)).alias(
                    f"{side}_goals"
                )
                for side in SIDES
            ),
        )
        for n in range(1, BANDS + 1)
    )
    scoring_side = when(is_incident(GOAL_STEMS, "home"), "home").when(
        is_incident(GOAL_STEMS, "away"), "away"
    )
    season_goals = (
        extract_match_events(incidents)
        .withColumns({"band": band, "scorer": scoring_side})
        .groupBy("league", season_end_year(col("event_ts")))
        .agg(
            season_label(F.min("event_ts")).alias("season"),
            count("scorer").alias("goals"),
            array(*band_counts).alias("bands"),
        )
        .filter(col("season").isNotNull())
    )
    return (
        season_goals.select(*LEAGUE_SEASON, inline("bands"), "goals")
        .withColumn(
            "goal_share",
            safe_divide(col("home_goals") + col("away_goals"), col("goals")),
        )
        .drop("goals")
    )


def score_progression(incidents: DataFrame, usable_matches: DataFrame) -> DataFrame:
    """Summarise each usable match's score progression: first goal, half-time lead, largest leads and comeback."""
    sort_keys = ["match_minute", "event_ts", "turn"]
    goals = _filter_timed_events(incidents, GOAL_STEMS).withColumn(
        "turn", _event_tiebreaker(GOAL_STEMS)
    )
    # Goals with equal sort keys belong to the same side and are aggregated into a single change in the lead.
    sign = when(_side_from_tiebreaker(col("turn")) == "home", 1).otherwise(-1)
    lead_deltas = (
        goals.groupBy(*MATCH_ID, *sort_keys)
        .count()
        .withColumn("swing", col("count") * sign)
    )
    running_scores = (
        build_ordered_groups(lead_deltas, MATCH_ID, sort_keys)
        .running({"lead": col("swing"), "scored": col("count")})
        .rows()
    )

    lead_after = col("lead")
    lead_before = col("lead") - col("swing")
    first_delta = F.max(when(col("scored") == col("count"), col("swing")))
    lead_metrics = {
        "half_time_lead": F.sum(
            when(col("match_minute") <= HALF_TIME_MINUTE, col("swing"))
        ),
        "max_home_lead": greatest(F.max(lead_after), lit(0)),
        "max_away_lead": greatest(F.max(-lead_after), lit(0)),
        "equalisers": count_if(
            ((lead_before < 0) & (lead_after >= 0))
            | ((lead_before > 0) & (lead_after <= 0))
        ),
    }
    match_summaries = running_scores.groupBy(*MATCH_ID).agg(
        when(first_delta > 0, "home").otherwise("away").alias("first_scorer"),
        F.min("match_minute").alias("first_goal_minute"),
        *(expr.alias(name) for name, expr in lead_metrics.items()),
    )
    result = col("result")
    is_comeback = ((result == "H") & (col("max_away_lead") > 0)) | (
        (result == "A") & (col("max_home_lead") > 0)
    )
    matches = usable_matches.select(*MATCH_ID, "result").join(
        match_summaries, list(MATCH_ID), "left"
    )
    return (
        matches.fillna(0, list(lead_metrics))
        .withColumn("comeback", is_comeback)
        .drop("result")
    )


def match_states(incidents: DataFrame, usable_matches: DataFrame) -> DataFrame:
    """Expand each match to one row per ``minute_mark``, adding the home lead in ``LEAD_STATISTICS`` at that minute."""
    stems = {f"{name}_lead": (STATISTIC_STEMS[name],) for name in LEAD_STATISTICS}

    def compute_home_lead(stem: tuple[str], minute: int) -> Column:
        home, away = (
            count_if(is_incident(stem, side) & (col("match_minute") <= minute))
            for side in SIDES
        )
        return home - away

    events = _filter_timed_events(
        incidents.filter(col("match_minute") <= max(MINUTE_MARKS)),
        sum(stems.values(), ()),
    )
    leads = events.groupBy(*MATCH_ID).agg(
        *(
            array(*(compute_home_lead(stem, minute) for minute in MINUTE_MARKS)).alias(
                name
            )
            for name, stem in stems.items()
        )
    )
    minute_marks = posexplode(lit(list(MINUTE_MARKS))).alias("place", "minute_mark")
    snapshots = usable_matches.join(leads, list(MATCH_ID), "left").select(
        "*", minute_marks
    )
    return snapshots.withColumns(
        {name: zeroifnull(get(name, "place")) for name in stems}
    ).drop("place")


def possession_and_injuries(
    incidents: DataFrame, usable_matches: DataFrame
) -> DataFrame:
    """Compute possession seconds, home possession share and injury counts for each usable match.

    A possession event credits its side with the time until the next one, capped at a minute. Only the last such
    event in each second can have a non-zero duration, so the log is first aggregated to one row per second.
    """
    injury_columns = [f"{side}_injuries" for side in SIDES]
    last_tiebreaker = F.max(
        when(is_incident(POSSESSION_STEMS), _event_tiebreaker(POSSESSION_STEMS))
    )
    events_by_second = (
        _filter_timed_events(incidents, POSSESSION_STEMS + INJURY_STEMS)
        .groupBy(*MATCH_ID, (-time_bucket(col("event_ts"), 1)).alias("age"))
        .agg(
            _side_from_tiebreaker(last_tiebreaker).alias("holder"),
            *(
                count_if(is_incident(INJURY_STEMS, side)).alias(name)
                for side, name in zip(SIDES, injury_columns)
            ),
        )
    )
    # Sorting by age is reverse chronological, so the next possession event has the maximum age among preceding rows.
    possession_age = when(col("holder").isNotNull(), col("age"))
    with_next_age = (
        build_ordered_groups(events_by_second, MATCH_ID, ["age"])
        .running(maxima={"next_age": possession_age}, include_current=False)
        .rows()
    )

    duration = least(
        zeroifnull(col("age") - col("next_age")), lit(MAX_POSSESSION_SECONDS)
    )
    totals = with_next_age.groupBy(*MATCH_ID).agg(
        *(
            F.sum(when(col("holder") == side, duration)).alias(f"{side}_seconds")
            for side in SIDES
        ),
        *(F.sum(name).alias(name) for name in injury_columns),
    )
    home = col("home_seconds")
    away = col("away_seconds")
    matches = (
        usable_matches.select(*MATCH_ID).join(totals, list(MATCH_ID), "left").fillna(0)
    )
    return matches.select(
        *MATCH_ID,
        home,
        away,
        safe_divide(home, home + away).alias("home_possession"),
        *injury_columns,
    )
