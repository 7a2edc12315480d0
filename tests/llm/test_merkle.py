import hashlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, table, with_conflicting_columns
from touchline.llm import jobs, merkle
from touchline.llm.merkle import TreeLayout, build_manifest, verify_documents
from touchline.session import save_step

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
    "text": pa.string(),
}


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each digest's inclusion proof (its left and right siblings at each level)."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (parent, offset) in zip(
            proofs, (divmod(index, fan_out) for index in indices)
        ):
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, indices = [digest(*group) for group in groups], [
            index // fan_out for index in indices
        ]
    return nodes[0], proofs


def reference_report(rows, fan_out=8, transform_row=lambda row: row):
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
    rows_by_lang = [[row for row in rows if row[2] == lang] for lang in languages]
    trees = [
        reference_merkle_tree(list(map(leaf_of, lang_rows)), fan_out)
        for lang_rows in rows_by_lang
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for lang_rows, (subroot, proofs), subroot_proof in zip(
        rows_by_lang, trees, subroot_proofs
    ):
        for row, proof in zip(lang_rows, proofs):
            node_hash = leaf_of(transform_row(row))
            for left, right in proof + subroot_proof:
                node_hash = digest(left, node_hash, right)
            yield row[0], leaf_of(row), subroot, root, digest(
                *map("".join, proof + subroot_proof)
            ), node_hash, node_hash == root


def make_documents(spark, rows):
    return with_conflicting_columns(table(spark, rows, **DOCUMENT_SCHEMA))


@pytest.mark.parametrize("fan_out", [8, 3])
def test_manifest_matches_reference_tree(spark, monkeypatch, configure, fan_out):
    monkeypatch.setattr(merkle, "RUNS_PER_WINDOW", 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lang_counts = {
        None: 9,
        "": 1,
        "en": 130,
        "EN": 8,
        "é": 64,
        "Ｚ": 65,
        "\U0001f600": 2,
        "a": 1,
        "b": 7,
    }
    languages = [lang for lang, count in lang_counts.items() for _ in range(count)]
    rows = [
        (n * 7919 % 1000 + 1000, "web", lang, n, f"Text {n % 5}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (doc_id, None, "en", None, text)
        for doc_id, text in [*EDGE_CASE_ROWS, (1, "Long é " * 200_000)]
    ]
    manifest = build_manifest(make_documents(spark, rows), TreeLayout(fan_out=fan_out))
    computed_root = merkle.compute_root_from_proof(col("leaf"), col("proof"))
    digests = map(
        merkle.hexadecimal,
        ("leaf", "subroot", "root", merkle.proof_digest(col("proof")), computed_root),
    )
    assert sort_rows(
        manifest.select("doc_id", *digests, lit(True)).collect()
    ) == sort_rows(reference_report(rows, fan_out))


def test_only_rows_in_manifest_pass_verification(spark):
    rows = [(doc_id, "web", "en", 5, text) for doc_id, text in EDGE_CASE_ROWS]
    manifest = save_step(build_manifest(make_documents(spark, rows)))
    altered = [
        (900, "web", "en", 5, ""),
        (903, "web", "de", 5, "one"),
        (None, "we", "ben", 5, None),
    ]
    actual = verify_documents(
        make_documents(spark, [*rows, *altered, (77, *rows[3][1:])]), manifest
    ).collect()
    assert sort_rows(
        (row.doc_id, row.verified, row.folded_root is not None) for row in actual
    ) == sort_rows(
        [
            *((row[0], True, True) for row in rows),
            *((row[0], False, True) for row in altered),
            (77, False, False),
        ]
    )


def test_saved_manifest_verifies_later_snapshot(spark, tmp_path):
    row = (1, "web", "en", 4, "Text")
    for name, rows in {"now": [row], "later": [row, (*row[:4], "text")]}.items():
        make_documents(spark, rows).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
    assert jobs.write_manifest(
        spark, str(tmp_path / "now"), str(tmp_path)
    ).collect() == [(leaf_of(row), 1)]
    actual = jobs.check_manifest(spark, str(tmp_path / "later"), str(tmp_path)).select(
        "verified", "proof_sha256"
    )
    assert sorted(actual.collect()) == [(False, digest()), (True, digest())]


def test_reports_removed_added_and_altered_rows_and_rejects_incomplete_manifest(
    spark, tmp_path
):
    rows = [
        (doc_id, "web", lang, 4, "Text")
        for doc_id, lang in [(1, "en"), (2, None), (3, "en"), (None, "en")]
    ]
    original_rows = [*rows, rows[2]]
    layout = TreeLayout()
    updated_rows = [rows[0], rows[0], rows[2], (*rows[3][:4], None), (9, *rows[0][1:])]
    manifest = save_step(build_manifest(make_documents(spark, original_rows)))
    root = next(reference_report(original_rows))[3]
    make_documents(spark, updated_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest.write.parquet(str(tmp_path / "manifest.parquet"))
    manifest.filter("doc_id IS DISTINCT FROM 2").write.parquet(
        str(tmp_path / "cut" / "manifest.parquet")
    )

    assert sort_rows(
        jobs.report_changes(spark, str(tmp_path), published_root=root).collect()
    ) == sort_rows(
        [
            (1, 0, 1, "added"),
            (2, 1, 0, "removed"),
            (3, 1, 0, "removed"),
            (9, 0, 1, "added"),
            (None, 1, 1, "altered"),
        ]
    )
    assert (
        merkle.diff_against_manifest(
            make_documents(spark, original_rows), manifest, layout
        ).collect()
        == []
    )
    assert (
        sum(
            row.n_missing
            for row in merkle.diff_against_manifest(
                make_documents(spark, []), manifest, layout
            ).collect()
        )
        == 5
    )
    with pytest.raises(ValueError, match="does not have the root"):
        jobs.report_changes(spark, str(tmp_path), str(tmp_path / "cut"), root)


def test_empty_input_returns_no_rows(spark):
    empty_docs = make_documents(spark, [])
    assert verify_documents(empty_docs, build_manifest(empty_docs)).collect() == []
