"""Compare queries with their reference SQL on a synthetic feed of boundary values and ties."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from staysift.frames import create_local_dataframe
from staysift.queries.catalog import all_queries
from staysift.sources.warehouse import SCHEMAS
from tests.support import assert_same_rows, run_sql, get_reference_sql

ONE_MICROSECOND = timedelta(microseconds=1)

TEXTS = [
    None,
    "",
    "\N{IDEOGRAPHIC SPACE}\x1f",
    "!?",
    "the and",
    "My husband and I had the most luxurious, amazing vacation!",
    "MY HUSBAND AND I HAD THE MOST LUXURIOUS, AMAZING VACATION!",
    "Room 12 on the 2nd floor was small. The station is 3 blocks down the street.",
    "ホテル 😀 café café café",
]

QUERIES = [
    "score_upsert_latest",
    "score_by_release",
    "top_suspects_per_hotel",
    "explain_verdicts",
    "evaluate_on_audits",
    "weekly_report_summary",
    "baseline_histogram",
    "psi_explicit_edges",
    "psi_by_hotel",
    "drift_week_over_week",
    "score_drift",
    "token_drift",
    "vocabulary_coverage",
    "stream_evaluate_audits",
    "stream_psi_numeric",
]


def write_edge_case_tables(spark, source_dir: str, folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return (
            datetime(2025, 2, 3)
            + timedelta(days=choice([-28, -7, 0, 2, 7, 14, 35]))
            + random_jitter()
        )

    def random_jitter():
        return choice([-1, 0, 0, 1]) * ONE_MICROSECOND

    def random_post_id():
        return choice([0, rng.randrange(-5, 40)])

    def make_submission(submission_id):
        submitted_at = random_timestamp()
        return (
            submission_id,
            random_post_id(),
            choice([submitted_at] * 9 + [None]),
            submitted_at + timedelta(hours=choice([-1, 0, 0, 48])) + random_jitter(),
            choice(["Grand", "Grand", "grand", "", None, f"Inn {rng.randrange(20)}"]),
            choice(["web", "Web", None]),
            choice(["north", None]) if submitted_at < datetime(2025, 2, 10) else None,
            choice([True, False, None]),
            choice([1, 11, 21, None]),
            choice(
                [
                    -1.0,
                    -0.0,
                    0.0,
                    50.0,
                    499.99,
                    500.0,
                    501.0,
                    float("nan"),
                    float("inf"),
                    None,
                ]
            ),
            choice([1, 3, 5, None]),
            choice([0.1, 0.2, 0.3, 0.7, None]),
            3 if submitted_at < datetime(2025, 2, 17) else 4,
            choice(TEXTS),
        )

    def make_audit(audit_id):
        labels = (
            choice(["deceptive", "truthful", "Deceptive", "all", None])
            for _ in range(2)
        )
        return (
            audit_id,
            random_post_id(),
            choice(["rules", "", None]),
            *labels,
            choice([random_timestamp()] * 9 + [None]),
        )

    for name, make_row in {
        "review_feed": make_submission,
        "review_audits": make_audit,
    }.items():
        rows = [make_row(row_id) for row_id in range(-10, 200)]
        rows += rng.choices(rows, k=30) + [choice(rows)] * 100
        rng.shuffle(rows)
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    for table_path in Path(source_dir).glob("*.parquet"):
        if not (folder / table_path.name).exists():
            shutil.copyfile(table_path, folder / table_path.name)
    return str(folder)


@pytest.fixture(scope="module")
def awkward_tables(spark, small_tables, tmp_path_factory):
    return write_edge_case_tables(
        spark, small_tables, tmp_path_factory.mktemp("awkward"), seed=1
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, awkward_tables, name):
    query = all_queries()[name]
    assert_same_rows(
        query(spark, awkward_tables), run_sql(awkward_tables, get_reference_sql(query))
    )
