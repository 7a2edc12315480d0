"""Reconcile the incident feed with the quote feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from touchline.operators.matches import MATCH_ID


def quote_coverage(
    matches: DataFrame, quotes: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Return counts, timestamps and a ``coverage`` status per league and match id in ``matches`` or ``quotes``.

    The status is ``quoted`` for a match with quotes and ``unquoted`` for one without. Quotes without a match are
    ``fixture`` if scheduled, otherwise ``unknown``. Matches with multiple rows are aggregated first to avoid
    double-counting quotes. Every step uses the match key, so tables bucketed by it need no shuffle.
    """
    join_keys = list(MATCH_ID)
    match_stats = matches.groupBy(join_keys).agg(
        count("*").alias("match_rows"), F.min("kickoff_ts").alias("kickoff_ts")
    )
    quote_stats = (
        quotes.join(match_stats, join_keys, "left")
        .groupBy(join_keys)
        .agg(
            count("*").alias("quotes"),
            count_distinct("bookmaker").alias("bookmakers"),
            count_if(col("quoted_at") < col("kickoff_ts")).alias("prematch_quotes"),
            F.min("quoted_at").alias("first_quoted_at"),
            F.max("quoted_at").alias("last_quoted_at"),
        )
        .join(
            fixtures.select(*join_keys, lit(True).alias("scheduled"))
            .distinct()
            .hint("merge"),
            join_keys,
            "left",
        )
    )
    coverage = (
        when(col("quotes") == 0, "unquoted")
        .when(col("match_rows") > 0, "quoted")
        .when(col("scheduled"), "fixture")
        .otherwise("unknown")
    )
    joined = match_stats.join(quote_stats, join_keys, "full").fillna(
        0, ["match_rows", "quotes", "bookmakers", "prematch_quotes"]
    )
    return joined.withColumn("coverage", coverage).drop("scheduled")
