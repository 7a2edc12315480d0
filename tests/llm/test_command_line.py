import pyarrow as pa
import pytest

from tests.llm.corpora import make_corpus, table
from touchline import cli
from touchline.llm import jobs

JOBS = cli.discover_jobs([jobs], "tables_dir")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    make_corpus(spark, [(1, "two words"), (2, "just three words")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = table(
        spark, [], doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    def run_job(job, *options):
        cli.main(
            [job, str(tmp_path), *options, "--save-to", str(tmp_path / "out")], JOBS
        )
        return spark.read.parquet(str(tmp_path / "out")).orderBy("doc_id").collect()

    return run_job


def test_quality_thresholds_are_configurable(run):
    assert [row.kept for row in run("report_quality", "--min-words", "3")] == [
        False,
        True,
    ]


def test_rejects_out_of_range_context_orders(run):
    with pytest.raises(ValueError, match="Orders must lie between"):
        run("score_documents", "--orders", "2", "99")
