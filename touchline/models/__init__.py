"""MLlib models that predict home win, draw or away win from the pre-match features."""
