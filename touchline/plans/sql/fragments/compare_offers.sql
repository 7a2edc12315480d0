-- Fragment: the caller's `offers` beside the model's price, with the rule passed at their `threshold`.
SELECT *, CASE outcome WHEN 'H' THEN p_home WHEN 'D' THEN p_draw ELSE p_away END AS p_model, 1 / p_model AS model_odds,
    1 / book_odds AS p_implied, p_model * book_odds - 1 AS edge,
    CASE
        WHEN round(book_odds / model_odds, 9) >= threshold THEN 'value'
        WHEN round(model_odds / book_odds, 9) >= threshold THEN 'as_written'
    END AS bet_rule
FROM offers
WHERE p_model > 0
