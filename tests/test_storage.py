from types import SimpleNamespace

import pytest

from filingdesk.storage import upserts
from filingdesk.storage.editions import PART, WHOLE, Editions, current_folder
from filingdesk.storage.files import HadoopPath
from filingdesk.storage.scratch import materialize, checkpoint_folder
from filingdesk.storage.upserts import REMOVED, UpsertTable
from tests.support import values


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "año 1, [b]"
    names = ["a, b", "c]", "envío 5%"]
    assert HadoopPath(spark, str(folder)).names() == []
    folder.mkdir()
    assert HadoopPath(spark, str(folder)).names() == []
    for name in names:
        (folder / name).mkdir()
    assert sorted(HadoopPath(spark, str(folder)).names()) == names


def test_only_published_versions_are_visible(spark, tmp_path):
    output = Editions(spark, tmp_path / "out")
    assert output.current() is None
    with output.writing(run="first") as version:
        version.append("rows", spark.range(2))
    with pytest.raises(RuntimeError), output.writing(run="stopped") as version:
        version.append("rows", spark.range(10, 12))
        raise RuntimeError
    assert output.current().note["run"] == "first"

    with output.writing(run="third") as version:
        version.append("rows", spark.range(20, 21))
    assert [version.note["run"] for version in output.published()] == ["third", "first"]
    assert values(output.appended("rows", "id bigint")) == [(0,), (1,), (20,)]


def test_compaction_preserves_rows_and_metadata_and_supersedes_parts(spark, tmp_path):
    output = Editions(spark, tmp_path, {"job": "test"})
    for batch_id in range(3):
        with output.writing(batch_id=batch_id) as version:
            version.append("rows", spark.range(batch_id, batch_id + 1))
    for _ in range(2):
        Editions(spark, tmp_path).compact()
    assert output.current().note["batch_id"] == 2 and len(output.superseded()) == 3
    with output.writing(batch_id=3) as version:
        version.append("rows", spark.range(3, 4))
    assert values(output.appended("rows", "id bigint")) == [(0,), (1,), (2,), (3,)]


def test_batch_write_does_not_list_previous_versions(spark, tmp_path, monkeypatch):
    with Editions(spark, tmp_path).writing():
        pass
    monkeypatch.delattr(HadoopPath, "names")
    Editions(spark, tmp_path).begin()
    with Editions(spark, tmp_path).writing():
        pass
    assert Editions(spark, tmp_path).current().folder.endswith("000003")


def test_only_unreferenced_versions_are_superseded(spark, tmp_path):
    output = Editions(spark, tmp_path)

    def publish_and_list_superseded(**tables):
        with output.writing() as version:
            version.tables.update(tables)
        return [int(folder[-6:]) for folder in output.superseded()]

    assert output.superseded() == [] and publish_and_list_superseded() == []
    output.begin()
    assert output.superseded() == []
    assert publish_and_list_superseded(a=WHOLE, b=WHOLE) == [1, 2]
    assert publish_and_list_superseded(a=PART, log=PART) == [1, 2]
    assert publish_and_list_superseded(a=PART) == [1, 2]
    assert publish_and_list_superseded(a=WHOLE) == [1, 2, 5]
    assert publish_and_list_superseded(b=WHOLE) == [1, 2, 3, 5]


def test_current_pointer_target_is_never_superseded(spark, tmp_path, monkeypatch):
    output = Editions(spark, tmp_path)
    output.publish(output.begin())
    with monkeypatch.context() as patch:
        patch.setattr(HadoopPath, "replace_text", lambda *_: None)
        output.publish(output.begin())
    assert current_folder(tmp_path).endswith("000001") and output.superseded() == []
    output.publish(output.begin())
    assert current_folder(tmp_path).endswith("000003") and len(output.superseded()) == 2


def test_pointer_can_be_replaced_on_viewfs(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.test.link./out", f"file://{tmp_path}")
    pointer = HadoopPath(spark, "viewfs://test/out/CURRENT")
    for text in ("first", "second"):
        pointer.replace_text(text)
        assert pointer.read_text() == text


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for _ in range(2):
        with Editions(spark, tmp_path).writing():
            pass
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("max_deltas", [1, 16])
def test_upserts_match_dict_reference_model(spark, tmp_path, monkeypatch, max_deltas):
    monkeypatch.setattr(upserts, "MAX_DELTAS", max_deltas)
    output = Editions(spark, tmp_path)
    expected = {None: 0, "a": 0, "b": 0}
    with output.writing() as version:
        initial_df = spark.createDataFrame(
            list(expected.items()), "key string, value int"
        )
        UpsertTable(output, "t", ["key"]).replace(version, initial_df)

    for batch in [
        {"a": 1, "c": 1},
        {None: None, "c": None},
        {},
        {None: 3, "a": 3, "z": None},
    ]:
        table = UpsertTable(Editions(spark, tmp_path), "t", ["key"])
        rows = [(key, value, value is None) for key, value in batch.items()]
        changes_df = spark.createDataFrame(
            rows, f"key string, value int, {REMOVED} boolean"
        )
        with output.writing() as version:
            table.upsert(version, changes_df)
            assert dict(values(table.read())) == expected
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert (
            len(actual := values(table.read())) == len(expected)
            and dict(actual) == expected
        )


def test_only_current_excludes_superseded_rows_after_filter(spark, tmp_path):
    output = Editions(spark, tmp_path)
    table = UpsertTable(output, "t", ["key"])
    initial_rows = [("a", 0), ("b", 0)]
    upsert_rows = [("a", 1), ("c", 0)]
    for write, rows in [(table.replace, initial_rows), (table.upsert, upsert_rows)]:
        with output.writing() as version:
            write(version, spark.createDataFrame(rows, "key string, value int"))
    assert values(table.only_current(table.versions().filter("value = 0"))) == [
        ("b", 0),
        ("c", 0),
    ]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        UpsertTable(Editions(spark, tmp_path), "t", ["key"]).read()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
