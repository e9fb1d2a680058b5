"""Small test corpora. All text is synthetic."""

import random

from staysift.frames import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# For each synthetic language: its common words and the syllables used to generate other words.
LANGUAGES = {
    "en": ("the of and to in is", "th er on an re he in ed nd ha st ing"),
    "fi": ("ja on ei se kun myös", "kä lla ssa yy ku mi ää nen pu vä ko tti"),
    "ru": ("и в не на что с", "ст но то на ен ов ни ра во ко ли пр"),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key key_ row copies copy turn salt size draw score words spans fingerprint features label
    accepted kept position prediction probability contaminated n_words window fold
""".split()


def prose(seed, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    common_words, syllables = map(str.split, LANGUAGES[lang])
    words = (
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def documents(spark, rows):
    """Create a DataFrame from texts (numbered from 0) or (doc_id, text, lang, source) tuples."""
    records = (
        row if isinstance(row, tuple) else (i, row, "en", "web")
        for i, row in enumerate(rows)
    )
    records_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in records
    ]
    return create_local_dataframe(spark, records_with_length, SCHEMA)


# Nulls in every column, blank and very long texts, a duplicate row, and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \n\t", None, None),
    (4, prose("long", 60_000), "en", "books"),
    (5, prose("twice"), "en", "web"),
    (5, prose("twice"), "en", "web"),
    (6, prose("one of two"), None, None),
    (6, prose("other of two"), "en", "books"),
    (None, prose("no id"), "en", "web"),
    (None, None, None, None),
    (-7, "12 345 😀 \x00", "en", "web"),
]


def create_edge_case_documents(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names conflict or need quoting."""
    extra_columns = (
        f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )
    return documents(spark, EDGE_CASE_ROWS).selectExpr("*", *extra_columns)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
