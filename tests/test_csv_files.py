import bz2
import gzip
import lzma
import random
import zipfile
import zlib
from unittest.mock import Mock

import pytest

from staysift.errors import MissingInputError, UnusableDataError
from staysift.frames import create_local_dataframe
from staysift.operators import cleaning, columns, csv_parsing, datasets
from staysift.plans.ingest import RawTable, load_deliveries, load_exports, parse_folder
from staysift.session import session_defaults
from staysift.sources.deliveries import unpack_archive
from staysift.sources.files import read_text, walk
from staysift.sources.stored import StoredTable
from tests import brute_force
from tests.support import collect_sorted_rows

# All files in this module are synthetic test data, and many are intentionally malformed.


def create_files_df(spark, files):
    """Create a DataFrame from (dataset, content) pairs, with file IDs starting at 0."""
    rows = [
        (i, f"{i}.csv", dataset, content) for i, (dataset, content) in enumerate(files)
    ]
    schema = "file_id bigint, file_name string, dataset string, csv_text string"
    return create_local_dataframe(spark, rows, schema)


def check(spark, files, header=None):
    return datasets.with_status(
        csv_parsing.parse_archive(create_files_df(spark, files)), header
    )


@pytest.mark.parametrize("whole_file_bytes", [csv_parsing.MAX_WHOLE_FILE_BYTES, 0])
def test_parser_matches_reference_reader_on_random_documents(
    spark, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_parsing, "MAX_WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(csv_parsing, "LINES_PER_PIECE", 2)
    rng = random.Random(11)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        "\\",
        "\ufeff",
    ]
    documents = [
        rng.choice(["", "\ufeff", "\n"])
        + "x,y,z\n"
        + "".join(rng.choices(tokens, k=size % 14))
        for size in range(3_000)
    ]
    validated_df = check(spark, [("d", text) for text in documents], "xyz")
    expected_statuses, expected_records = [], []
    for file_id, document in enumerate(documents):
        rows = brute_force.read_csv(document)
        if rows is None:
            status = "open_quote"
        else:
            status = "ok" if max(map(len, rows)) == 3 else "extra_fields"
        expected_statuses.append((file_id, status))
        if status == "ok":
            expected_records += [
                (file_id, *(f or None for f in [*row, "", ""][:3])) for row in rows[1:]
            ]
    assert (
        collect_sorted_rows(validated_df.select("file_id", "status").distinct())
        == expected_statuses
    )
    actual = collect_sorted_rows(
        datasets.records(validated_df, "xyz", keep=["file_id"])
    )
    assert sorted(actual, key=repr) == sorted(expected_records, key=repr)


def test_chunked_parsing_of_large_files_matches_whole_file_parsing(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    fields = [
        "plain",
        'an "inch',
        '"a,\n\n""b""\r\n"',
        '"\n"tail',
        '"\n,\n"',
        "\ufeff",
        "",
    ]

    def generate_body():
        records = (
            ",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(300)
        )
        return "".join(
            record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records
        )

    documents = [
        "\ufeff" + "\n" * 9 + "x,y,z\n" + generate_body(),
        "x,y,z\n" + generate_body() + "no final line break",
        "x,y,z\n" + generate_body() + '"cut off\n' + "a,b\n" * 50,
        "x,y,z\n" + generate_body() + "1,2,3,4\n" + generate_body(),
        "z,y,x\n" + generate_body(),
        "\n" * 200,
        "x,y,z\nsmall\n",
    ]
    files = [("d", text) for text in documents]
    expected = collect_sorted_rows(
        datasets.records(check(spark, files, "xyz"), "xyz", ["file_id"])
    )
    monkeypatch.setattr(csv_parsing, "MAX_WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_parsing, "LINES_PER_PIECE", 3)
    landing_dir = unpack_archive(create_files_df(spark, files), str(tmp_path / "files"))
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        from_folder_df = datasets.with_status(parse_folder(spark, landing_dir), "xyz")

    expected_reasons = [
        (2, "open_quote"),
        (3, "extra_fields"),
        (4, "other_header"),
        (5, "empty"),
    ]
    for chunked_df in (from_folder_df, check(spark, files, "xyz")):
        assert chunked_df.where("file_id = 0").count() > 50
        assert (
            collect_sorted_rows(
                datasets.get_rejected_files(chunked_df).select("file_id", "reason")
            )
            == expected_reasons
        )
        assert (
            collect_sorted_rows(datasets.records(chunked_df, "xyz", ["file_id"]))
            == expected
        )


def test_parsed_records_are_independent_of_file_size_and_compression(
    spark, tmp_path, monkeypatch
):
    bodies = [
        "1,NA\r",
        "1,NA\r\n",
        "1,x\n\r",
        "1,x\n\r\n",
        '1,"x\r\n"',
        "1,é\n\n",
        "\ufeff,",
    ]
    documents = [
        f"{bom}a,b\r\n{body}".encode() for bom in ("", "\ufeff") for body in bodies
    ]
    compressors = {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
        ".XZ": lzma.compress,
    }
    for file_id, document in enumerate(documents):
        for extension, compress in compressors.items():
            (tmp_path / f"{file_id}.csv{extension}").write_bytes(compress(document))
        with zipfile.ZipFile(tmp_path / f"{file_id}.csv.zip", "w") as archive:
            archive.writestr("only.csv", document)
    whole_file_df = check(
        spark, [("d", document.decode()) for document in documents], "ab"
    )
    expected = [
        row
        for row in collect_sorted_rows(
            datasets.records(whole_file_df, "ab", ["file_id"])
        )
        for _ in range(5)
    ]
    assert expected[0] == (0, "1", "NA\r") and expected[5] == (1, "1", None)

    monkeypatch.setattr(csv_parsing, "MAX_WHOLE_FILE_BYTES", 0)
    validated_df = datasets.with_status(parse_folder(spark, str(tmp_path)), "ab")
    assert (
        collect_sorted_rows(datasets.records(validated_df, "ab", ["file_id"]))
        == expected
    )


def test_each_file_gets_first_matching_status(spark):
    files = [
        ("d", 'a,b\n1,2,3\n"never closed'),
        ("d", "\ufeff\r\n\n"),
        ("d", "b,a\n1,2,3\n"),
        ("d", '"a","b"\r\n\r\n1\n"two\nlines",""""\n'),
        ("d", "A,b\n1,2\n"),
        ("d", "a,b"),
        ("other", ""),
    ]
    counts_df = datasets.record_counts(
        csv_parsing.parse_archive(create_files_df(spark, files))
    )
    assert collect_sorted_rows(counts_df.drop("dataset")) == [
        (0, "open_quote", None, None),
        (1, "empty", None, None),
        (2, "extra_fields", None, None),
        (3, "ok", 2, 1),
        (4, "other_header", None, None),
        (5, "ok", 0, 0),
        (6, "empty", None, None),
    ]


def test_large_field_and_many_records_do_not_overflow_regex_matcher(spark):
    content = 'a,b\n"' + 'say ""hi""\n' * 100_000 + '",x\n' + "1,2\n" * 100_000
    parsed_df = csv_parsing.parse_archive(create_files_df(spark, [("d", content)]))
    assert collect_sorted_rows(datasets.record_counts(parsed_df)) == [
        (0, "d", "ok", 100_001, 0)
    ]


def test_type_inference_uses_all_records_in_all_files(spark):
    header = "whole,huge,real,flag,day,void,misfit\n"
    files = [
        ("d", header + ' +7 ,1,1.,TRUE,2025-01-01,"NA",1\n-9223372036854775808\n'),
        ("d", header + "n/a,9223372036854775808,-.5E+3,false,2025-01-02,,1 2\n"),
        ("headers only", "lonely\n"),
    ]
    types_df = datasets.column_types(check(spark, files))
    assert collect_sorted_rows(types_df) == [
        ("d", 0, "whole", "bigint", 3, 1),
        ("d", 1, "huge", "double", 3, 1),
        ("d", 2, "real", "double", 3, 1),
        ("d", 3, "flag", "boolean", 3, 1),
        ("d", 4, "day", "string", 3, 1),
        ("d", 5, "void", "double", 3, 3),
        ("d", 6, "misfit", "string", 3, 1),
        ("headers only", 0, "lonely", "double", 0, 0),
    ]


def test_role_resolution_falls_back_to_profile_or_position(spark):
    files = [
        ("named", "Opinion,text,Target,label\na,b,c,d\n"),
        (
            "unnamed",
            "n,flag,body\n" + "".join(f"{i},{i % 2},long text {i}\n" for i in range(6)),
        ),
        ("no label", "n,body\n" + "".join(f"{i},long text {i}\n" for i in range(6))),
        ("no records", "first,second\n"),
        ("one column", "body\nlong text\n"),
    ]
    cells_df = datasets.cells(check(spark, files))
    roles_df = columns.resolve_roles(columns.profile_datasets(cells_df))
    name_exprs = ["text.column_name AS text", "label.column_name AS label"]
    assert collect_sorted_rows(
        roles_df.selectExpr("dataset", "fallback", *name_exprs, "status")
    ) == [
        ("named", "position", "Opinion", "Target", "ok"),
        ("named", "profile", "Opinion", "Target", "ok"),
        ("no label", "position", "n", "body", "ok"),
        ("no label", "profile", "body", None, "no_label"),
        ("no records", "position", "first", "second", "ok"),
        ("no records", "profile", "first", "first", "same_column"),
        ("one column", "position", "body", None, "no_label"),
        ("one column", "profile", "body", "body", "same_column"),
        ("unnamed", "position", "n", "flag", "ok"),
        ("unnamed", "profile", "body", "flag", "ok"),
    ]


def test_labels_are_encoded_only_if_dataset_matches_one_label_pair(spark):
    files = [
        ("pair", "t,l\nx,Deceptive\nx,TRUTHFUL\nNA,stray\nx,\n"),
        ("mixed", "t,l\nx,Deceptive\nx,Real\n"),
        ("padded", "t,l\nx,fake \nx,real\nx,real\n"),
    ]
    indexes = [(dataset, 0, 1) for dataset, _ in files]
    roles_df = create_local_dataframe(
        spark, indexes, "dataset string, text_index int, label_index int"
    )
    mappings_df = datasets.label_mappings(check(spark, files, "tl"), roles_df)
    assert collect_sorted_rows(mappings_df) == [
        ("mixed", "Deceptive", "deceptive", False, 1),
        ("mixed", "Real", "real", False, 1),
        ("padded", "fake ", "fake ", False, 1),
        ("padded", "real", "real", False, 2),
        ("pair", "Deceptive", "1", True, 1),
        ("pair", "TRUTHFUL", "0", True, 1),
    ]


@pytest.fixture(params=["mounted", "remote"])
def storage(request, spark, tmp_path):
    """Return a local directory or a Hadoop-only URI that simulates cluster storage."""
    if request.param == "mounted":
        return str(tmp_path)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    return "viewfs://lake/data"


def test_load_quarantines_malformed_files_and_overwrites_previous_load(spark, storage):
    output_path = f"{storage}/out"
    files = [
        ("d", "a,b\n1,NULL\n1,NULL\n"),
        ("d", 'a,b\n"open'),
        ("d", ""),
        ("d", "b,a\n1,2\n"),
    ]
    landing_dir = unpack_archive(
        create_files_df(spark, files), f"{storage}/first delivery"
    )
    assert load_deliveries(spark, landing_dir, output_path, ["a", "b"]) == 2
    assert (
        collect_sorted_rows(StoredTable(spark, f"{output_path}/records").read())
        == [(0, "1", None)] * 2
    )
    quarantine_table = StoredTable(spark, f"{output_path}/quarantine")
    reasons = collect_sorted_rows(quarantine_table.read().select("file_id", "reason"))
    assert reasons == [(1, "open_quote"), (2, "empty"), (3, "other_header")]

    landing_dir = unpack_archive(
        create_files_df(spark, [("d", "a,b\n3,4")]), f"{storage}/second"
    )
    assert load_deliveries(spark, landing_dir, output_path, ["a", "b"]) == 1
    assert collect_sorted_rows(StoredTable(spark, f"{output_path}/records").read()) == [
        (0, "3", "4")
    ]
    assert quarantine_table.read().isEmpty()


def test_unpacked_files_preserve_content_and_ids_on_any_filesystem(spark, storage):
    rows = [(1, "a\né"), (2, ""), (None, "a\nx\r"), (-4, "a\ny\n"), (5, None)]
    landing_dir = unpack_archive(
        create_local_dataframe(spark, rows, "file_id bigint, csv_text string"),
        f"{storage}/all",
    )
    unpacked_paths = [
        path for path, _ in walk(spark, landing_dir) if not path.endswith("_SUCCESS")
    ]
    contents = sorted(read_text(spark, path) for path in unpacked_paths)
    assert contents == ["", "a\nx\r\r\n", "a\ny\n\r\n", "a\né\r\n"]
    assert {row.file_id for row in parse_folder(spark, landing_dir).collect()} == {
        1,
        2,
        None,
        -4,
    }


def test_mounted_storage_avoids_per_file_directories_and_jvm_calls(
    spark, tmp_path, monkeypatch
):
    archive_df = spark.range(2_000).selectExpr(
        "id div 2 AS file_id", "'a,b' AS csv_text"
    )
    landing_dir = unpack_archive(archive_df, str(tmp_path / "many files"))
    assert sum(path.is_dir() for path in tmp_path.rglob("*")) < 1_000

    client = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(client, "send_command", Mock(wraps=client.send_command))
    listed_files = sorted(walk(spark, landing_dir))
    assert (
        sum(call.args[0].startswith("c") for call in client.send_command.call_args_list)
        < 100
    )
    assert len(listed_files) == 2_000
    assert listed_files == sorted(
        (f"file:{path}", 5) for path in tmp_path.rglob("*.csv")
    )


def test_quarantines_files_spark_skips_or_cannot_decompress(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    valid_csv = b"a,b\n1,2\n"
    (landing_dir / "_old").mkdir(parents=True)
    contents = {
        "1.csv": valid_csv,
        "2.csv": b"",
        "_3.csv": valid_csv,
        "_old/4.csv": valid_csv,
        "_SUCCESS": b"",
    }
    for name, content in (
        contents | {"5.csv.gz": gzip.compress(valid_csv)[:-9]}
    ).items():
        (landing_dir / name).write_bytes(content)
    assert (
        load_deliveries(spark, str(landing_dir), str(tmp_path / "out"), ["a", "b"]) == 1
    )
    quarantine_df = StoredTable(spark, str(tmp_path / "out" / "quarantine")).read()
    assert collect_sorted_rows(quarantine_df.select("file_name", "reason")) == [
        ("2.csv", "empty"),
        ("4.csv", "hidden_name"),
        ("5.csv.gz", "unreadable"),
        ("_3.csv", "hidden_name"),
    ]
    with pytest.raises(UnusableDataError, match="unreadable"):
        load_exports(
            spark, str(landing_dir / "5.csv.gz"), str(tmp_path / "export"), ["a", "b"]
        )


def test_compressed_file_with_duplicate_column_names_uses_first_occurrence(
    spark, tmp_path
):
    path = tmp_path / "reviews.csv.gz"
    path.write_bytes(
        gzip.compress(b"Text,text,label,label\nfirst,NA,Fake,7\nNA,second,real,8\n")
    )
    df = RawTable(str(path)).read(spark)
    assert df.columns == ["Text", "text.1", "label", "label.1"]
    assert collect_sorted_rows(cleaning.extract_encoded_pairs(df)) == [
        ("first", "1", 0, 2)
    ]


def test_missing_directory_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        load_deliveries(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_reads_single_file_with_inferred_schema(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text(
        'nights.paid,staff notes,verified\n 2 ,"He said ""fine""\n",True\nNA,None\n'
    )
    df = RawTable(str(path)).read(spark)
    assert df.dtypes == [
        ("nights.paid", "bigint"),
        ("staff notes", "string"),
        ("verified", "boolean"),
    ]
    assert collect_sorted_rows(df) == [
        (None, None, None),
        (2, 'He said "fine"\n', True),
    ]


def test_malformed_file_raises_without_quarantine(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text("a\n1,2\n")
    with pytest.raises(UnusableDataError, match="extra_fields"):
        RawTable(str(path)).read(spark)


def test_small_files_bypass_codecs_unless_an_extension_suggests_compression(
    spark, tmp_path
):
    csv_with_bom = '﻿a,b\r\n"é\n",\0\r'.encode()
    contents = [b"a,b\n1,2", csv_with_bom, b"a,b\n\xff,2\n", b'a\n"', b""]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id} 100%.csv").write_bytes(content)

    def parse_and_inspect_plan():
        parsed_df = parse_folder(spark, str(tmp_path))
        plan = parsed_df._jdf.queryExecution().executedPlan().toString()
        return "FileScan text" in plan, {
            row.file_name: row for row in parsed_df.collect()
        }

    uses_codecs, uncompressed_files = parse_and_inspect_plan()
    assert not uses_codecs and len(uncompressed_files) == len(contents)
    (tmp_path / "packed.csv.deflate").write_bytes(zlib.compress(b"a,b\n3,4\n"))
    uses_codecs, mixed_files = parse_and_inspect_plan()
    assert uses_codecs and mixed_files.pop("packed.csv.deflate").records == [["3", "4"]]
    assert mixed_files == uncompressed_files
