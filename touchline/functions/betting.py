"""Safe-bet selection rules and per-bet calculations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, min_by, struct, when

from touchline.functions.numeric import round_for_comparison
from touchline.functions.outcomes import OUTCOMES

# "value" selects bookmaker odds above the model's fair odds, where the expected value is positive.
# "as_written" is the literal house rule, model odds >= threshold x bookmaker odds, which selects
# the opposite side of the market. Both are kept so that a backtest can compare them.
BET_RULES = ("value", "as_written")
SAFE_BET_THRESHOLD = 1.10


def candidate_bet_rule(model_odds: Column, book_odds: Column) -> Column:
    """Return the only rule these odds could satisfy at a threshold above 1."""
    return when(book_odds >= model_odds, "value").otherwise("as_written")


def odds_gap_ratio(model_odds: Column, book_odds: Column) -> Column:
    """Return the ratio of the higher odds to the lower, rounded for comparison with a threshold."""
    return round_for_comparison(
        greatest(book_odds / model_odds, model_odds / book_odds)
    )


def validate_bet_rules(threshold: float, rules: Sequence[str]) -> None:
    """Raise ``ValueError`` for unknown rules or a threshold at which the same odds could satisfy both rules."""
    if not threshold > 1:
        raise ValueError(f"The safe-bet threshold must exceed 1, got {threshold}")
    unknown = sorted(set(rules) - set(BET_RULES))
    if unknown:
        raise ValueError(f"Unknown bet rules {unknown}; choose from {BET_RULES}")


def best_offer(*extra_columns: str) -> Column:
    """Aggregate to the row with the highest ``book_odds``, breaking ties by ascending ``bookmaker``.

    Returns a struct of ``bookmaker``, ``book_odds`` and ``extra_columns``.
    """
    sort_key = struct((-col("book_odds")).alias("price"), "bookmaker")
    return min_by(struct("bookmaker", "book_odds", *extra_columns), sort_key)


def unit_profit(won: Column, odds: Column) -> Column:
    """Return the profit on a stake of 1."""
    return when(won, odds - 1.0).otherwise(-1.0)


def is_accepted_bet() -> Column:
    """Check whether the bookmaker accepted the bet. Never null."""
    return col("bet_status").eqNullSafe("accepted")


def is_well_formed_bet() -> Column:
    """Check whether a ledger row has a match key, a valid outcome, a positive stake and odds above 1. Never null."""
    well_formed = (
        col("league").isNotNull()
        & col("match_id").isNotNull()
        & col("outcome").isin(*OUTCOMES)
        & (col("stake") > 0)
        & (col("taken_odds") > 1)
    )
    return well_formed.eqNullSafe(True)
