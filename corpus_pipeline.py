"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of ``docs``.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from touchline.cli import main
from touchline.llm.bpe import encode_documents
from touchline.llm.corpus import read_corpus_table
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jobs import WORD_TOKENIZER
from touchline.llm.near_dedup import drop_near_duplicates
from touchline.llm.quality import drop_low_quality, get_trusted_doc_ids
from touchline.llm.substring_dedup import drop_repeats
from touchline.session import save_step, scratch_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or unlike the trusted documents in ``labels``."""
    return drop_low_quality(
        docs, get_trusted_doc_ids(read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group; rows with a null ID or no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower ID.

    Rows consisting entirely of such passages are dropped. Rows with a null ID or no words are unchanged.
    """
    return drop_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps ``benchmark``; rows with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``token_ids`` for each row; null or empty text yields no tokens."""
    return encode_documents(docs, WORD_TOKENIZER)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared directory and read back. It is deleted as soon as
    the next output is fully written, so the directory never holds more than two versions of the corpus.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as scratch_stack:
        for stage in cleaning_stages:
            with scratch_stack.pop_all():
                materialize = scratch_stack.enter_context(scratch_steps(spark))
                docs = materialize(stage(spark, docs, sf_dir))
        return save_step(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    main(jobs={"run": run})
