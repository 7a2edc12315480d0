"""Brute-force DuckDB SQL reference implementations of the exact jobs, used to verify the operators independently."""

from pathlib import Path


def get_corpus_sql(name: str) -> str:
    """Return the SQL query that computes the result ``name`` from the corpus tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
