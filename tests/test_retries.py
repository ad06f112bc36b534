"""Check that tasks retried after a partial failure produce the same output as a clean run."""

from pathlib import Path

from pyspark import TaskContext

from filingdesk import filing_report
from filingdesk.plans import reports
from filingdesk.sinks import workbooks
from filingdesk.sources.tables import read_items
from filingdesk.storage.editions import Editions
from tests.spreadsheets import read_sheets
from tests.support import assert_same_rows, values


def test_report_is_deterministic_when_retried_tasks_reorder_rows(
    spark, odd_dir, tmp_path
):
    failure_marker = tmp_path / "lost"

    def reorder_and_fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            offset = task_context.taskAttemptId() % len(batch)
            yield batch.slice(offset)
            if task_context.attemptNumber() == 0:
                failure_marker.touch()
                raise InterruptedError
            yield batch.slice(0, offset)

    items = read_items(spark, odd_dir)
    flaky_df = items.repartition(3).mapInArrow(
        reorder_and_fail_first_attempt, items.schema
    )
    assert_same_rows(
        reports.publish_report(flaky_df, tmp_path / "out"), filing_report(items)
    )
    assert failure_marker.exists()


def test_retries_leave_no_partial_or_duplicate_workbooks(
    spark, odd_dir, tmp_path, monkeypatch
):
    items = read_items(spark, odd_dir)
    original_write = workbooks.write_whole

    def write_and_fail_first_attempt(filesystem, staging_dir, path, content):
        original_write(filesystem, staging_dir, path, content)
        if TaskContext.get().attemptNumber() == 0:
            Path(staging_dir, "half-written").write_bytes(content[:50])
            raise InterruptedError

    def publish_and_read_back():
        manifest = reports.publish_workbooks(items, tmp_path, rows_per_sheet=50)
        folder = Path(Editions(spark, tmp_path).current().folder)
        sheets_by_file = {
            path.name: read_sheets(path) for path in (folder / "workbooks").iterdir()
        }
        return values(manifest), sheets_by_file

    expected = publish_and_read_back()
    monkeypatch.setattr(workbooks, "write_whole", write_and_fail_first_attempt)
    assert publish_and_read_back() == expected
    assert list(tmp_path.glob("*/_staging/half-written"))
