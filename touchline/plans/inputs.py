"""Access to a job's input tables and the derived tables shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.operators.matches import (
    MATCH_ID,
    RESULT_COLUMNS,
    SCORE_COLUMNS,
    match_table,
    filter_usable_matches,
)
from touchline.operators.pricing import kickoff_prices, price_fixtures
from touchline.operators.ratings import with_elo_ratings
from touchline.session import create_literal_dataframe
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.sinks import restore_league
from touchline.sources.tables import SCHEMAS, to_ddl, read_table

MATCH_TABLE_SETTING = "spark.touchline.matchTable"

Leagues = Sequence[str] | None


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    tables_dir: str
    leagues: Leagues = None

    def table(self, name: str) -> DataFrame:
        return read_table(
            self.spark,
            self.tables_dir,
            name,
            self.leagues if "league" in SCHEMAS[name] else None,
        )

    def matches(self) -> DataFrame:
        """Read the match table configured by ``MATCH_TABLE_SETTING``, or build it from the incident log if unset."""
        path = self.spark.conf.get(MATCH_TABLE_SETTING, None)
        if not path:
            return match_table(self.table("incidents"))
        schema = match_table(
            create_literal_dataframe(self.spark, [], to_ddl(SCHEMAS["incidents"]))
        ).schema
        if KeyedTable(self.spark, path, MATCH_ID, schema).exists():
            stored_df = KeyedTable.open(self.spark, path).read()
        else:
            stored_df = restore_league(
                self.spark.read.schema(schema).parquet(path)
            ).select(*schema.names)
        return (
            stored_df
            if self.leagues is None
            else stored_df.filter(col("league").isin(list(self.leagues)))
        )

    def usable(self) -> DataFrame:
        return filter_usable_matches(self.matches())

    def usable_scores(self) -> DataFrame:
        """Return the usable matches with goals as their only statistics, which is all that most jobs need."""
        return filter_usable_matches(self.matches().select(*SCORE_COLUMNS))

    def rated(self, params: EloParams = DEFAULT_ELO) -> DataFrame:
        """Return results with pre-match Elo ratings, computed in season and match ID order."""
        return with_elo_ratings(self.matches().select(*RESULT_COLUMNS), params)

    def kickoff_prices(self, params: EloParams = DEFAULT_ELO) -> DataFrame:
        return kickoff_prices(self.usable_scores(), params)

    def fixture_prices(self, params: EloParams = DEFAULT_ELO) -> DataFrame:
        return price_fixtures(self.table("fixtures"), self.usable_scores(), params)


def split_by_arrival_order(
    df: DataFrame, arrival_col: Column, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of roughly equal size by a numeric, non-null ``arrival_col``."""
    quantiles = df.select(arrival_col.alias("arrival")).approxQuantile(
        "arrival", [n / n_batches for n in range(1, n_batches)], 0.01
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        df.filter((arrival_col > low) & (arrival_col <= high))
        for low, high in pairwise(bounds)
    ]
