"""Model training queries."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysift.frames import create_local_dataframe, materialize, rebalance_scan
from staysift.functions.labels import binary_label
from staysift.operators.columns import filter_usable_roles
from staysift.operators.datasets import extract_labelled_records
from staysift.operators.evaluation import count_label_pairs
from staysift.operators.scoring import classify, class_probability, predict_binary
from staysift.operators.splitting import TRAIN
from staysift.operators.training import build_coefficient_table, train
from staysift.plans import (
    evaluation,
    pooling,
    retraining,
    splits,
    staged,
    training,
    validation,
)
from staysift.plans.drift_retraining import DriftRetrainingJob
from staysift.plans.ingest import RawTable
from staysift.queries.inputs import (
    select_binary_reviews,
    checked_files,
    resolve_column_roles,
    load_live_model,
    unpack_main_deliveries,
    load_moderated_examples,
    raw_reviews_source,
)
from staysift.session import run_concurrently, new_scratch_path
from staysift.settings import SplitSettings, TrainSettings
from staysift.sources.deliveries import REVIEW_HEADER
from staysift.sources.models import load_model, save_model
from staysift.sources.runs import RunLog
from staysift.sources.warehouse import Warehouse

RETRAINING_CUT = date(2025, 4, 1)


def fit_binary(spark: SparkSession, root: str) -> DataFrame:
    """Fit a deception classifier on the full labelled corpus and return its term coefficients."""
    warehouse = Warehouse(spark, root)
    model = train(
        select_binary_reviews(warehouse.table("hotel_reviews")), warehouse.stop_words()
    )
    return build_coefficient_table(spark, model).select(
        "term", "coef", F.exp("coef").alias("odds_ratio")
    )


def fit_multinomial(spark: SparkSession, root: str) -> DataFrame:
    """Fit a softmax model on the moderated reviews and return its term coefficients per class."""
    warehouse = Warehouse(spark, root)
    model = train(load_moderated_examples(warehouse), warehouse.stop_words())
    return build_coefficient_table(spark, model).select(
        F.get(F.lit(list(model.classes)), "class_index").alias("label"),
        "term",
        "class_index",
        "coef",
        F.exp("coef").alias("exp_coef"),
    )


def train_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the default model, then reload it and score the train and test splits."""
    model_path = new_scratch_path(spark, "model")
    stop_words = Warehouse(spark, root).stop_words()
    corpus = training.train_baseline(
        spark, raw_reviews_source(spark, root), model_path, stop_words
    )
    model = load_model(spark, model_path)
    return classify(rebalance_scan(corpus), model).select(
        "review_id",
        "label",
        "split",
        F.col("predicted").alias("prediction"),
        class_probability(model, F.col("label")).alias("p_label"),
    )


def train_recorded(spark: SparkSession, root: str) -> DataFrame:
    """Train the ``unigrams`` and ``tiny`` runs on the same saved split and return the run log."""
    warehouse = Warehouse(spark, root)
    output_dir = new_scratch_path(spark, "runs")
    split_path = f"{output_dir}/split"
    run_log = RunLog(spark, f"{output_dir}/run_log")
    splits.preprocess(spark, raw_reviews_source(spark, root), split_path)
    runs = warehouse.run_settings("unigrams", "tiny")
    stop_words = warehouse.stop_words()
    job = partial(
        training.train_recorded,
        spark,
        split_path,
        f"{output_dir}/model",
        run_log,
        stop_words,
    )
    run_concurrently(
        spark, [partial(job, TrainSettings.of(runs[name]), name) for name in runs]
    )
    param_cols = ["ngram_min", "ngram_max", "max_features", "max_iter"]
    metric_cols = ["n_train", "n_classes", "n_terms", "train_log_loss"]
    return run_log.read().select("run_name", "run_id", *param_cols, *metric_cols)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Train and log one run per settings row, then rank the runs on the stored test split."""
    warehouse = Warehouse(spark, root)
    ranked_runs = training.compare_runs(
        select_binary_reviews(warehouse.table("hotel_reviews")),
        warehouse.table("holdout_reviews"),
        warehouse.run_settings(),
        RunLog(spark, new_scratch_path(spark, "runs")),
        warehouse.stop_words(),
    )
    return ranked_runs.select(
        "run_name", "status", "n_terms", "log_loss", "accuracy", "run_rank"
    )


def staged_run(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess, train and evaluate with the ``standard`` settings, and return the report."""
    warehouse = Warehouse(spark, root)
    output_dir = new_scratch_path(spark, "stages")
    run_config = warehouse.run_settings("standard")["standard"]
    settings = SplitSettings.of(run_config), TrainSettings.of(run_config)
    source = raw_reviews_source(spark, root)
    staged.run_stages(
        spark,
        source,
        output_dir,
        warehouse.stop_words(),
        *settings,
        run_name="standard",
    )
    return staged.read_staged_report(spark, output_dir)


def train_evaluate_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Train a model from CSV files and return its evaluation report.

    The training and evaluation steps share only the input files and the saved model.
    """
    output_dir = new_scratch_path(spark, "from-files")
    source = RawTable(
        unpack_main_deliveries(spark, root),
        is_csv=True,
        header=REVIEW_HEADER,
        quarantine=f"{output_dir}/quarantine",
    )
    training.train_baseline(
        spark, source, f"{output_dir}/model", Warehouse(spark, root).stop_words()
    )
    return evaluation.evaluate_raw(
        spark, source, f"{output_dir}/model", f"{output_dir}/evaluation"
    )


def train_evaluate_multiclass(spark: SparkSession, root: str) -> DataFrame:
    """Train a multiclass model on the moderated reviews and evaluate it on the held-out split."""
    warehouse = Warehouse(spark, root)
    output_dir = new_scratch_path(spark, "kinds")
    split_path = f"{output_dir}/split"
    model_path = f"{output_dir}/model"
    splits.preprocess(spark, RawTable(warehouse.path("moderated_reviews")), split_path)
    save_model(
        spark,
        train(splits.read_split(spark, split_path, TRAIN), warehouse.stop_words()),
        model_path,
    )
    return evaluation.evaluate_split(
        spark, split_path, model_path, f"{output_dir}/evaluation"
    )


def cross_source_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Score the partner reviews with a model trained only on the in-house corpus."""
    warehouse = Warehouse(spark, root)
    model = train(
        select_binary_reviews(warehouse.table("hotel_reviews")), warehouse.stop_words()
    )
    partner_reviews = warehouse.texts("partner_reviews").select(
        "row_no",
        binary_label("verdict", "fake").alias("label"),
        F.col("body").alias("text"),
    )
    scored = predict_binary(partner_reviews.dropna(), model)
    predictions = materialize(
        scored.select("row_no", "label", "p_deceptive", "prediction")
    )
    label_pairs = predictions.selectExpr(
        "string(label) AS actual", "string(prediction) AS predicted"
    )
    evaluation.store_evaluation(
        count_label_pairs(label_pairs), new_scratch_path(spark, "evaluation")
    )
    return predictions


def cross_validate_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Return out-of-fold predictions for the labelled reviews, with folds grouped by hotel."""
    warehouse = Warehouse(spark, root)
    output_dir = new_scratch_path(spark, "cross-validation")
    reviews = select_binary_reviews(warehouse.texts("hotel_reviews"))
    corpus = reviews.select("review_id", "hotel", "text", "label")
    scored = validation.cross_validate(
        corpus, "hotel", warehouse.stop_words(), output_dir
    )
    prediction = (F.col("p_deceptive") > 0.5).cast("int").alias("prediction")
    return scored.select("review_id", "fold", "label", "p_deceptive", prediction)


def train_on_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Train one model on the pooled labelled tables and CSV datasets; return loss per source."""
    warehouse = Warehouse(spark, root)
    files = checked_files(spark, root)

    def read_source(table_name: str, text_col: str, label_col: str) -> DataFrame:
        df = warehouse.texts(table_name).select(
            F.col(text_col).alias("text"), F.col(label_col).alias("label")
        )
        placeholder_row = create_local_dataframe(spark, [(False,)], "is_record boolean")
        records = df.withColumn("is_record", F.lit(True))
        # The placeholder keeps the source in the result even if its table is empty.
        padded = records.unionByName(placeholder_row, allowMissingColumns=True)
        return padded.withColumn("source_name", F.lit(table_name))

    csv_records = extract_labelled_records(
        files, filter_usable_roles(resolve_column_roles(files))
    )
    pooled = pooling.binarize_word_labels(
        csv_records.withColumn("source_name", F.concat(F.lit("files/"), "dataset"))
        .drop("dataset")
        .unionByName(read_source("hotel_reviews", "text", "deceptive"))
        .unionByName(read_source("partner_reviews", "body", "verdict"))
    )
    model = pooling.train_pooled(
        pooled, warehouse.stop_words(), new_scratch_path(spark, "model")
    )
    return pooling.compute_loss_by_source(
        pooled.unionByName(read_source("holdout_reviews", "text", "label")), model
    )


def retrain_on_audits(spark: SparkSession, root: str) -> DataFrame:
    """Retrain on audits before the cutoff and compare with the live model on the later audits."""
    warehouse = Warehouse(spark, root)
    model_path = new_scratch_path(spark, "model")
    audits = warehouse.table("review_audits")
    feed = warehouse.table("review_feed")
    examples = retraining.build_audit_examples(audits, feed)
    return retraining.retrain_on_audits(
        examples, RETRAINING_CUT, load_live_model(spark, root), model_path
    )


def retrain_on_drift(spark: SparkSession, root: str) -> DataFrame:
    """Report each week's drift, whether it triggered retraining, and which model served next."""
    warehouse = Warehouse(spark, root)
    job = DriftRetrainingJob(
        feed=warehouse.table("review_feed"),
        audits=warehouse.table("review_audits"),
        corpus=select_binary_reviews(warehouse.table("hotel_reviews")),
        holdout=warehouse.table("holdout_reviews"),
        output=new_scratch_path(spark, "retraining"),
    )
    return job.catch_up(load_live_model(spark, root))
