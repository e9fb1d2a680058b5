from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staysift.errors import InvalidSettingsError, MissingInputError
from staysift.frames import create_local_dataframe
from staysift.session import get_shared_folder
from staysift.sources import files, key_ranges
from staysift.sources.stored import StoredTable
from tests.support import collect_sorted_rows


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, value string")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select((F.col("id") % (99 - F.col("id"))).alias("id"))
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_replace_preserves_existing_snapshots_and_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(spark, (1, "old")))
    snapshot_df = table.read()
    table.replace(pairs(spark), partition_by=["value"])
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [],
    )
    assert table.superseded() == [list(table.history())[-1].folder]
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for tag in ("batch0", "batch0", "batch1"):
        table.append(pairs(spark, (1, tag)), tag)
    assert collect_sorted_rows(table.read()) == [(1, "batch0"), (1, "batch1")]


def test_upserts_keep_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), ["key"])
    for i in range(1, 6):
        table.upsert(pairs(spark, (0, f"v{i}"), (i, "once")))
    assert len(table.current()) == 2
    reader = StoredTable(spark, str(tmp_path))
    assert collect_sorted_rows(reader.read()) == [
        (0, "v5"),
        *((key, "once") for key in range(1, 6)),
    ]
    assert collect_sorted_rows(
        reader.read(only=pairs(spark, (0, ""), (9, "")).select("key"))
    ) == [(0, "v5")]


def test_small_upsert_reads_and_rewrites_only_affected_key_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MAX_CHANGE_SETS", 1)
    table = StoredTable(spark, str(tmp_path), ["key"], range_rows=100)
    table.upsert(pairs(spark))
    assert table.read().isEmpty()
    table.upsert(pairs(spark, *((key, "old") for key in range(1_000))))
    for value in ("new", "newer"):
        table.upsert(pairs(spark, (500, value)))
    compacted_path = table.latest().folder
    assert 1 < spark.read.parquet(compacted_path).count() <= 120

    matched_df = table.read(only=pairs(spark, (500, "")).select("key"))
    assert collect_sorted_rows(matched_df) == [(500, "newer")]
    assert all(compacted_path in path for path in matched_df.inputFiles())
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("newer", 1),
        ("old", 999),
    ]


def test_latest_commit_lookup_does_not_list_full_history(spark, monkeypatch):
    entries_by_folder, listed_names = {}, []

    def fake_create(_, path):
        while "/" in path:
            path, _, name = path.rpartition("/")
            entries_by_folder.setdefault(path, set()).add(name)

    def fake_names_in(_, folder):
        listed_names.extend(names := sorted(entries_by_folder.get(folder, ())))
        return names

    monkeypatch.setattr(files, "create", fake_create)
    monkeypatch.setattr(files, "names_in", fake_names_in)
    table = StoredTable(spark, "table")
    for _ in range(5_000):
        with table.new_version():
            pass
    listed_names.clear()
    assert table.latest().number == 4_999 and len(listed_names) < 100
    assert [version.number for version in table.history()] == list(
        reversed(range(5_000))
    )


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
