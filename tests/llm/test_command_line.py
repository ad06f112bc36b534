from pathlib import Path

from filingdesk.llm import __main__ as command_line
from filingdesk.llm.shards import iter_training_sequences


def test_query_publishes_result_and_files(
    spark, sample_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["training_shards", "--data", sample_dir, "--output", str(tmp_path)]
    )
    version_dir = capsys.readouterr().out.strip()
    n_written = len(list(iter_training_sequences(f"file:{version_dir}/files")))
    assert spark.read.parquet(f"{version_dir}/result").count() == n_written > 0


def test_readme_lists_all_queries():
    readme = (
        Path(command_line.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    assert [name for name in command_line.QUERIES if f"`{name}`" not in readme] == []
