import pytest

from staysift.frames import create_local_dataframe
from staysift.llm import decontamination
from staysift.llm.decontamination import drop_contaminated, flag_contaminated
from staysift.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    get_executed_plan,
    prose,
)

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the old mill and then {1} walks {4} {3} along the river. "
    "How much farther does {5} walk than {6} before the rain starts?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Maria", "Tom", 12, "miles", 7, "Maria", "Tom"
)
SHORT_BENCHMARK_ITEM = "name the largest moon of Saturn"
# Synthetic questions that consist mostly of slots, as (question, variant, token count).
NUMBER_HEAVY_CASES = [
    (
        "What is the mean of 12, 15, 18, 21, 24, 27 and 30?",
        "What is the mean of 41, 42, 43, 44, 45, 46 and 47?",
        13,
    ),
    (
        "Tom is 150 cm, Ann 140 cm and Bob 160 cm. Who is the tallest of them?",
        "Ali is 59 inches, Eva 55 inches and Zoe 63 inches. Who is the tallest of them?",
        17,
    ),
    (
        "Ann 3 kg, Bob 4 kg, Tom 5 kg, Eva 6 kg, Joe 7 kg: total weight?",
        "Ali 8 lb, Zoe 9 lb, Ben 10 lb, Mia 11 lb, Kim 12 lb: total weight?",
        17,
    ),
    ("What is 12 + 15 + 18?", "What is 7 + 8 + 9?", 5),
    ("sort 9, 4, 7, 1, 8, 2, 6, 3, 5", "sort 19, 14, 17, 11, 18, 12, 16, 13, 15", 10),
]


def benchmark(spark, *items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_flags_copies_and_consistent_variants(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        f"{prose(0)} {BENCHMARK_ITEM} {prose(1)}",
        BENCHMARK_ITEM.upper().replace(" ", " | "),
        QUESTION_TEMPLATE.format("Zoë", "Ali", "1,250.5", "km", "nine", "Zoë", "Ali"),
        f"quiz: {SHORT_BENCHMARK_ITEM}!",
        "Maria walks 12 miles to the old mill and rests",
        prose(2),
    ]
    benchmark_df = benchmark(
        spark,
        (7, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (8, SHORT_BENCHMARK_ITEM),
        (1, "the"),
        (2, None),
        (None, ""),
    )
    flagged_df = flag_contaminated(documents(spark, texts), benchmark_df)
    assert "Python" not in get_executed_plan(
        flagged_df
    ) and "Arrow" not in get_executed_plan(flagged_df)
    result_df = flagged_df.orderBy("doc_id").select(
        "contaminated", "item_id", "coverage", "changed_slots"
    )
    assert list(map(tuple, result_df.collect())) == [
        (True, 7, 1.0, 0),
        (True, 7, 1.0, 0),
        (True, 7, 1.0, 8),
        (True, 8, 1.0, 0),
        *[(False, None, None, None)] * 2,
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_flags_slot_heavy_questions_with_substituted_values(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items, variants, token_counts = zip(*NUMBER_HEAVY_CASES)
    docs_df = documents(
        spark, [*variants, *(f"{prose(0)} {text} {prose(1)}" for text in variants)]
    )
    flagged_df = flag_contaminated(
        docs_df, benchmark(spark, *enumerate(items))
    ).orderBy("doc_id")
    actual = [
        (row.item_id, row.matched_tokens, row.coverage) for row in flagged_df.collect()
    ]
    assert (
        actual
        == [(item_id, n_tokens, 1.0) for item_id, n_tokens in enumerate(token_counts)]
        * 2
    )


def test_slot_heavy_spans_require_consistent_values_and_literal_tokens(spark):
    heights = (
        "Tom is 150 cm, Ann 140 cm, Bob 160 cm and Joe 170 cm, Kim 130 cm or Ben 120 cm"
    )
    variant = "Ali is 1 ft, Eva 2 ft, Zoe 3 ft and Mia 4 ft, Lee 5 ft or Max 6 ft"
    items = [
        f"{prose(0, 20)} {heights} {prose(1, 20)}",
        " ".join(map(str, range(20))) + " and 20",
    ]
    texts = [
        variant,
        variant.replace("Eva", "Zoe"),
        " ".join(map(str, [*range(8), *range(50, 62)])),
        " ".join(map(str, range(50, 64))) + " and 64",
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, *enumerate(items))
    )
    actual = [row.matched_tokens for row in flagged_df.orderBy("doc_id").collect()]
    assert actual == [21, None, None, None]


def test_flags_questions_in_scripts_without_spaces(spark):
    # These questions and sentences are synthetic test data.
    items = [
        "小明有12个苹果，吃了3个，还剩几个？",
        "日本で一番高いタワーは何ですか？",
        "เมืองหลวงของไทยคืออะไร",
    ]
    texts = [
        *(f"练习{item}答案见下" for item in items),
        "小明有40个苹果，吃了7个，还剩几个？",
        "小明今天去公园散步，日本で一番好きな食べ物は寿司です。",
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, *enumerate(items))
    )
    result_df = flagged_df.orderBy("doc_id").select(
        "item_id", "coverage", "changed_slots"
    )
    assert list(map(tuple, result_df.collect())) == [
        *((item_id, 1.0, 0) for item_id in range(3)),
        (0, 1.0, 2),
        (None, None, None),
    ]


def test_keeps_documents_with_inconsistent_slot_values(spark):
    texts = [
        QUESTION_TEMPLATE.format("Zoe", "Ali", 3, "km", 4, "Ben", "Eva"),
        QUESTION_TEMPLATE.format("Zoe", "Zoe", 3, "km", 4, "Zoe", "Zoe"),
        " ".join(map(str, range(100, 120))),
        " ".join(map(str, range(20))),
    ]
    benchmark_df = benchmark(spark, (0, BENCHMARK_ITEM), (1, texts[-1]))
    clean_df = drop_contaminated(documents(spark, texts), benchmark_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2]


def test_flags_exact_match_next_to_inconsistent_slot(spark):
    passage = prose("quoted", 40)
    benchmark_df = benchmark(spark, (0, f"she buys 3 apples and 3 pears {passage}"))
    docs_df = documents(spark, [f"she buys 4 apples and 5 pears {passage}"])
    row = flag_contaminated(docs_df, benchmark_df).first()
    assert (row.contaminated, row.matched_tokens, row.changed_slots) == (True, 41, 0)


def test_numeric_sequences_match_only_exact_copies(spark):
    numeric_texts = [
        " ".join(map(str, range(start, start + 100))) for start in range(0, 2_000, 100)
    ]
    docs_df = documents(spark, numeric_texts[9:])
    benchmark_df = benchmark(spark, *enumerate(numeric_texts[:10]))
    windows = decontamination._item_windows(benchmark_df, window=8, shortest_item=5)
    assert decontamination._match_windows(docs_df, windows, window=8).count() == 93
    contaminated_rows = (
        flag_contaminated(docs_df, benchmark_df).where("contaminated").collect()
    )
    assert [(row.doc_id, row.item_id, row.coverage) for row in contaminated_rows] == [
        (0, 9, 1.0)
    ]


def test_edge_case_rows_are_flagged_independently(spark):
    docs_df = create_edge_case_documents(spark)
    leaked_texts = [
        prose("long", 60_000)[-200:],
        prose("twice"),
        prose("one of two"),
        prose("no id"),
    ]
    benchmark_df = benchmark(spark, *((None, text) for text in leaked_texts))
    rows = flag_contaminated(docs_df, benchmark_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.contaminated == any(t in (row.text or "") for t in leaked_texts)
        for row in rows
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_ROWS) - 5,
    )


def test_empty_tables(spark):
    assert (
        not flag_contaminated(documents(spark, [BENCHMARK_ITEM]), benchmark(spark))
        .first()
        .contaminated
    )
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, (0, BENCHMARK_ITEM))
    ).isEmpty()
