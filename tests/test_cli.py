import json

from staysift.cli import main
from staysift.sources.models import load_model
from staysift.sources.stored import StoredTable
from staysift.streaming.ingest import read_ingested_corpus
from tests.support import collect_sorted_rows


def test_train_evaluate_and_check_from_csv(spark, tmp_path, capsys):
    data_path = tmp_path / "reviews.csv"
    settings_path = tmp_path / "run.json"
    model_path = str(tmp_path / "model")
    data_path.write_text(
        "deceptive,text\n" + "deceptive,an amazing dream\ntruthful,a small room\n" * 10
    )
    settings_path.write_text(json.dumps({"train": {"ngram_max": 1, "test_size": 0.5}}))

    assert (
        main(["train", str(data_path), model_path, "--settings", str(settings_path)])
        == 0
    )
    terms = load_model(spark, model_path).vocabulary.terms.to_pylist()
    assert terms == ["amazing", "dream", "room", "small"]
    assert (
        main(
            [
                "evaluate",
                str(data_path),
                model_path,
                str(tmp_path / "out"),
                "--test-size",
                "0.5",
            ]
        )
        == 0
    )
    assert "|accuracy|all|1.0|1.0|1.0|10|" in capsys.readouterr().out.replace(" ", "")
    assert main(["check", model_path, "What an amazing place"]) == 0
    assert "Deceptive / Fake" in capsys.readouterr().out


def test_stages_can_be_run_individually(spark, small_tables, tmp_path, capsys):
    split_path, model_path, log_path, output_path = (
        str(tmp_path / name) for name in ("split", "model", "log", "out")
    )
    reviews_path, feed_path = (
        f"{small_tables}/{name}.parquet" for name in ("hotel_reviews", "review_feed")
    )
    stop_words_args = ["--stop-words", f"{small_tables}/stop_words.parquet"]
    commands = [
        (["profile", reviews_path], "is_label"),
        (
            ["preprocess", reviews_path, split_path, "--id-column", "review_id"],
            "truthful",
        ),
        (
            [
                "train-recorded",
                split_path,
                model_path,
                log_path,
                "--run-name",
                "by hand",
                *stop_words_args,
            ],
            "by hand",
        ),
        (
            ["evaluate-split", split_path, model_path, f"{output_path}/evaluation"],
            "weighted",
        ),
        (
            ["score", feed_path, model_path, f"{output_path}/verdicts"],
            "Truthful / Real",
        ),
        (["score-load", feed_path, model_path, f"{output_path}/posts"], "Updated"),
        (
            ["stream-scores", small_tables, model_path, f"{output_path}/stream"],
            "Caught up",
        ),
    ]
    for command, expected in commands:
        assert main(command) == 0
        assert expected in capsys.readouterr().out


def test_loads_deliveries_in_batch_and_streaming_modes(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    header_args = ["--header", "label", "text"]
    landing_dir.mkdir()
    (landing_dir / "7.csv").write_text("label,text\nreal,a small room\n")
    assert main(["load", str(landing_dir), str(tmp_path / "loaded"), *header_args]) == 0
    assert "Loaded 1 rows" in capsys.readouterr().out
    assert (
        main(
            ["stream-files", str(landing_dir), str(tmp_path / "streamed"), *header_args]
        )
        == 0
    )
    corpus_df = read_ingested_corpus(spark, str(tmp_path / "streamed"))
    assert collect_sorted_rows(corpus_df) == [(7, "a small room", "real")]


def test_drift_compares_csv_samples_with_explicit_bin_edges(spark, tmp_path):
    baseline_path, current_path, output_path = (
        str(tmp_path / name) for name in ("before.csv", "after.csv", "out")
    )
    (tmp_path / "before.csv").write_text("price,channel\n10,web\n60,web\n")
    (tmp_path / "after.csv").write_text("price,channel\n20,web\n99,web\n500,web\n")
    options = ["--columns", "price", "channel", "--bins", "price=0,50,100"]
    assert main(["drift", baseline_path, current_path, output_path, *options]) == 0
    report_df = (
        StoredTable(spark, output_path)
        .read()
        .select("column_name", "n_out_of_range", "psi")
    )
    assert collect_sorted_rows(report_df) == [("channel", None, 0.0), ("price", 1, 0.0)]


def test_runs_predefined_query_by_name(spark, small_tables, capsys):
    assert main(["query", "cleaning_losses", small_tables]) == 0
    assert "n_scorable" in capsys.readouterr().out


def test_reports_missing_model_without_traceback(spark, tmp_path, capsys):
    assert main(["check", str(tmp_path), "any text"]) == 1
    assert "no saved model" in capsys.readouterr().err
