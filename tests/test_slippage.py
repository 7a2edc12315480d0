from decimal import Decimal

from tests.builders import make_df, make_quote
from touchline.operators.odds import PRICE_LINE
from touchline.operators.slippage import bet_slippage, aggregate_slippage_by_bookmaker


def make_bet_change(
    update_id, bet_id, minute, odds, stake=10, status="accepted", **quote_overrides
):
    quote = make_quote(0, 2.0, minute, **quote_overrides)
    bet_fields = {
        "stake": Decimal(stake),
        "taken_odds": Decimal(odds),
        "bet_status": status,
    }
    update_fields = {
        "update_id": update_id,
        "bet_id": bet_id,
        "updated_at": quote["quoted_at"],
    }
    return {name: quote[name] for name in PRICE_LINE} | bet_fields | update_fields


def test_each_bet_joins_to_quote_as_of_first_acceptance(spark):
    quotes = [
        make_quote(1, 2.0, -50),
        make_quote(2, 9.0, -30),
        make_quote(3, 4.0, -30),
        make_quote(3, 4.0, -30),
        make_quote(4, 1.0, -25),
    ]
    updates = [
        *(
            make_bet_change(1, 1, -55, "2", status="requested"),
            make_bet_change(3, 1, -40, "1.5", 30),
            make_bet_change(2, 1, -20, "3"),
        ),
        *(make_bet_change(4, 2, -30, "5"), make_bet_change(4, 2, -30, "5")),
        make_bet_change(5, 3, -20, "4", 40),
        make_bet_change(6, 4, -51, "2"),
        make_bet_change(7, 5, -20, "2", outcome=None),
        *(
            make_bet_change(8, 6, -20, "2", status="rejected"),
            make_bet_change(9, 7, -20, "2", 0),
            make_bet_change(10, 8, -20, "1"),
        ),
    ]
    slippage_df = bet_slippage(
        make_df(spark, "bet_updates", updates), make_df(spark, "odds_quotes", quotes)
    )
    assert sorted(
        slippage_df.select(
            "bet_id", "quote_id", "quote_age_seconds", "slippage"
        ).collect()
    ) == [
        (1, 1, 600, -0.25),
        (2, 3, 0, 0.25),
        (3, 3, 600, 0),
        (4, None, None, None),
        (5, None, None, None),
    ]
    assert aggregate_slippage_by_bookmaker(slippage_df).drop("bookmaker").collect() == [
        (5, 3, 1, -5 / 80)
    ]
