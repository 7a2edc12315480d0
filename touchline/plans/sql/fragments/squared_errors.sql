-- Fragment: one match's Brier score.
(p_home - (result = 'H')::INT) ** 2 + (p_draw - (result = 'D')::INT) ** 2 + (p_away - (result = 'A')::INT) ** 2
