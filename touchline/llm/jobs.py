"""Runnable jobs: each applies one operator to the whole ``documents`` table, and most report a row per document.

Texts and token ids are reported as digests, so that two runs are cheap to compare. The underlying operators
return the full texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from touchline.llm.bpe import decode_documents, encode_documents
from touchline.llm.context_mixing import MixingParams, fit_and_score
from touchline.llm.corpus import (
    ROW_KEY,
    held_out,
    join_by_row_key,
    read_corpus_table,
    split_words,
)
from touchline.llm.decontamination import ContaminationRule, find_contamination
from touchline.llm.divergence import DivergenceRule, audit_sources
from touchline.llm.language_id import fit_language_model, predict_languages
from touchline.llm.merkle import (
    TreeLayout,
    build_manifest,
    diff_against_manifest,
    hexadecimal,
    proof_digest,
    recompute_root,
    verify_documents,
)
from touchline.llm.near_dedup import group_near_duplicates
from touchline.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    get_trusted_doc_ids,
)
from touchline.llm.sharding import assign_shards, write_shards
from touchline.llm.shingles import SimilarityConfig
from touchline.llm.substring_dedup import RepeatRule, remove_repeats
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.toxicity import (
    ContextRule,
    LexiconRule,
    fit_toxicity,
    score_toxicity,
)
from touchline.llm.unigram import unigram_scores
from touchline.llm.warc import convert_arc, list_archives
from touchline.session import resolve_output_dir
from touchline.sources.sinks import write_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
ROW_OVERHEAD_BYTES = 16


def shard_documents(
    spark: SparkSession,
    tables_dir: str,
    n_shards: int = 40,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Shuffle the documents deterministically into shards with equal row counts.

    Returns each document's shard, slot, size and checksum. The shards are written only if ``output_dir``
    is set; otherwise the texts are not shuffled. Shards are balanced by row count, so ``grown_shard``
    (the assignment after adding one shard) is always null.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    text = coalesce("text", lit("")).cast("binary")
    metrics = {
        "size": length(text).cast("bigint") + ROW_OVERHEAD_BYTES,
        "text_crc32": crc32(text),
    }
    if output_dir:
        sharded_docs = assign_shards(docs, n_shards, seed)
        write_shards(sharded_docs, output_dir)
        assignments = sharded_docs.withColumns(metrics)
    else:
        assignments = assign_shards(
            docs.withColumns(metrics), n_shards, seed, ["doc_id", *metrics]
        )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", *metrics, strategy, "shard", "slot", grown_shard
    )


def export_token_files(
    spark: SparkSession,
    tables_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary token files, then read them back and report each document's position."""
    tokens_dir = resolve_output_dir(spark, output_dir, "tokens")
    write_token_files(
        read_corpus_table(spark, tables_dir, "documents"), tokens_dir, tokenizer, end_id
    )
    stored = read_token_files(spark, tokens_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def score_documents(
    spark: SparkSession,
    tables_dir: str,
    folds: int = 10,
    mixing: MixingParams = MixingParams(),
) -> DataFrame:
    """Compute each document's log10 probability under a context-mixing model and under a unigram baseline.

    Both models are trained with one of ``folds`` folds held out.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    baseline = unigram_scores(docs, ~held_out(folds))
    scores = fit_and_score(docs, ~held_out(folds), mixing)
    return join_by_row_key(baseline, scores.dropDuplicates(list(ROW_KEY))).select(
        "doc_id",
        held_out(folds).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def report_contamination(
    spark: SparkSession,
    tables_dir: str,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure each document's text overlap with the ``benchmark`` table."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(
        docs, benchmark, ContaminationRule(window_words, min_hit_percent)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def report_repeated_passages(
    spark: SparkSession, tables_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and report on the remaining text."""
    rule = RepeatRule(min_words, min(min_words, RepeatRule.seed_words))
    deduplicated = remove_repeats(
        read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), rule
    )
    remaining_text = array_join(split_words(coalesce("text", lit(""))), " ")
    return deduplicated.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_text, 256).alias("kept_sha256"),
    )


def identify_languages(
    spark: SparkSession, tables_dir: str, folds: int = 5
) -> DataFrame:
    """Predict each document's language from its text, training with one of ``folds`` folds held out."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    predictions = predict_languages(
        docs, fit_language_model(docs.filter(~held_out(folds)))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out(folds).alias("held_out"), "lang_pred", "score", n_spans
    )


def encode_and_decode(
    spark: SparkSession, tables_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Round-trip each document through BPE, reporting digests of the token ids and the decoded text."""
    encoded = encode_documents(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer
    )
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def report_near_duplicates(
    spark: SparkSession, tables_dir: str, shingle_words: int = 4, min_percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents into connected components, and mark the first of each as ``kept``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    components = group_near_duplicates(
        docs, SimilarityConfig(shingle_words, min_percent)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def report_quality(
    spark: SparkSession, tables_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document's quality by heuristics and by similarity to the trusted documents in ``labels``."""
    docs, labels = (
        read_corpus_table(spark, tables_dir, table) for table in ("documents", "labels")
    )
    return evaluate_quality(
        docs, fit_log_ratios(docs, get_trusted_doc_ids(labels), rules), rules
    ).drop("text_key")


def report_toxicity(
    spark: SparkSession,
    tables_dir: str,
    folds: int = 3,
    held_out_fold: int = 1,
    threshold: float = 0.7,
    lexicon: LexiconRule = LexiconRule(),
    context: ContextRule = ContextRule(),
) -> DataFrame:
    """Score each document for toxicity, training on ``labels`` with one of ``folds`` folds held out."""
    docs, labels = (
        read_corpus_table(spark, tables_dir, table) for table in ("documents", "labels")
    )
    is_held_out = held_out(folds, held_out_fold)
    return score_toxicity(
        docs, fit_toxicity(docs, labels.filter(~is_held_out), lexicon, context)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def report_source_divergence(
    spark: SparkSession, tables_dir: str, rule: DivergenceRule = DivergenceRule()
) -> DataFrame:
    """For each language and source, rank the most divergent other sources and the most overrepresented terms."""
    return audit_sources(read_corpus_table(spark, tables_dir, "documents"), rule)


def write_manifest(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Write the documents' Merkle manifest as ``manifest.parquet``, and return the root to publish."""
    manifest = build_manifest(read_corpus_table(spark, tables_dir, "documents"), layout)
    stored = write_table(
        manifest,
        f"{resolve_output_dir(spark, output_dir, 'manifest')}/manifest.parquet",
    )
    return stored.groupBy(hexadecimal("root").alias("root")).agg(
        count("*").alias("n_documents")
    )


def check_manifest(
    spark: SparkSession,
    tables_dir: str,
    manifest_dir: str | None = None,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Verify each document against the manifest, which is read from ``tables_dir`` by default."""
    manifest = read_corpus_table(spark, manifest_dir or tables_dir, "manifest")
    return verification_report(
        read_corpus_table(spark, tables_dir, "documents"), manifest, layout
    )


def report_changes(
    spark: SparkSession,
    tables_dir: str,
    manifest_dir: str | None = None,
    published_root: str | None = None,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """List the documents that were removed, added or modified since the manifest was written.

    Raises ``ValueError`` if ``published_root`` is set and differs from the root recomputed from the manifest's leaves.
    """
    manifest = read_corpus_table(spark, manifest_dir or tables_dir, "manifest")
    if (
        published_root is not None
        and recompute_root(manifest, layout) != published_root.lower()
    ):
        raise ValueError(f"The manifest does not have the root {published_root}")
    return diff_against_manifest(
        read_corpus_table(spark, tables_dir, "documents"), manifest, layout
    )


def verification_report(
    docs: DataFrame, manifest: DataFrame, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Run ``verify_documents``, hex-encoding the hashes and replacing each proof with its digest."""
    return (
        verify_documents(docs, manifest, layout)
        .withColumn("proof_sha256", proof_digest(col("proof")))
        .select(
            "doc_id",
            *(
                hexadecimal(name).alias(name)
                for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")
            ),
            "verified",
        )
    )


def convert_archives(
    spark: SparkSession,
    data_dir: str,
    min_revisit_bytes: int = 1000,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert all ARC files under ``data_dir`` to WARC, and list the files written."""
    return convert_arc(
        list_archives(spark, data_dir),
        resolve_output_dir(spark, output_dir, "warc"),
        min_revisit_bytes,
    )
