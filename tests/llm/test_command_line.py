from starmart.cli import main
from starmart.llm.jobs import JOBS
from tests.llm.support import write_corpus
from tests.support import collect_rows


def test_corpus_job_accepts_options_and_persists_output_files(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[(1, "http://example.org/", "<p>")])
    archive_dir = tmp_path / "archives"
    output_dir = str(tmp_path / "result")
    main(
        [
            "archive_pages",
            data_dir,
            "--target",
            str(archive_dir),
            "--output",
            output_dir,
        ],
        JOBS,
    )
    assert collect_rows(spark.read.parquet(output_dir), "page_id", "payload_bytes") == [
        (1, 3)
    ]
    assert [file.suffixes for file in archive_dir.iterdir()] == [[".warc", ".gz"]]
