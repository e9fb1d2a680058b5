"""Clean a raw table and split it into a corpus of id, ``text``, ``label`` and ``split``.

A ``row_id`` is generated if no id column is given. The two pipelines produce different corpora:

=================  =====================  ======================
step               :func:`prepare`        :func:`preprocess`
=================  =====================  ======================
role fallback      inferred by profile    inferred by position
rows dropped       null text or label     a null in any column
text               unchanged              stripped
labels             lower-cased, encoded   unchanged
=================  =====================  ======================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staysift.frames import named
from staysift.functions.labels import (
    encode_paired_label,
    get_label_pair_mapping,
    is_single_label_pair,
)
from staysift.functions.text import has_content, strip_whitespace
from staysift.operators.columns import (
    ColumnRoles,
    infer_roles_by_position,
    infer_roles_by_profile,
)
from staysift.operators.splitting import (
    ROW_ID,
    count_rows_per_class,
    stratified_split,
    with_row_ids,
)
from staysift.settings import SplitSettings


def prepare(
    raw_df: DataFrame,
    id_column: str | None = None,
    settings: SplitSettings = SplitSettings(),
    labels_as_text: bool = False,
) -> DataFrame:
    """Apply lenient cleaning, then a stratified split.

    Labels are encoded as ``'1'`` and ``'0'`` if they all belong to one known label pair.
    Non-string labels keep their type and sort order unless ``labels_as_text`` is set.
    """
    corpus = extract_labelled_pairs(
        raw_df, infer_roles_by_profile(raw_df), [id_column] if id_column else []
    )
    if isinstance(corpus.schema["label"].dataType, StringType):
        corpus = corpus.withColumn("label", F.lower("label"))
    elif labels_as_text:
        corpus = corpus.withColumn("label", F.col("label").cast("string"))
    if not id_column:
        corpus = with_row_ids(corpus)
    class_counts = count_rows_per_class(corpus)
    if label_mapping := get_label_pair_mapping(class_counts):
        corpus = corpus.withColumn("label", encode_paired_label(F.col("label")))
        class_counts = {
            label_mapping[label]: count for label, count in class_counts.items()
        }
    return stratified_split(corpus, id_column or ROW_ID, settings, class_counts)


def preprocess(
    raw_df: DataFrame,
    id_column: str | None = None,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Apply strict cleaning, then a stratified split."""
    corpus = (
        clean_strictly(raw_df, [id_column])
        if id_column
        else with_row_ids(clean_strictly(raw_df))
    )
    return stratified_split(corpus, id_column or ROW_ID, settings)


def clean_strictly(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows with any missing value and return the stripped ``text`` and the ``label``.

    Texts that are empty after stripping are retained. Columns in ``keep`` are passed through and
    excluded from cleaning.
    """
    content_df = raw_df.drop(*keep)
    roles = infer_roles_by_position(content_df)
    return raw_df.where(all_non_missing(raw_df, content_df.columns)).select(
        *map(named, keep),
        strip_whitespace(named(roles.text).cast("string")).alias("text"),
        named(roles.label).alias("label"),
    )


def extract_labelled_pairs(
    raw_df: DataFrame, roles: ColumnRoles, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, ``text`` and ``label``, dropping rows missing text or label."""
    return raw_df.where(all_non_missing(raw_df, roles)).select(
        *map(named, keep),
        named(roles.text).cast("string").alias("text"),
        named(roles.label).alias("label"),
    )


def extract_encoded_pairs(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the pre-split rows of :func:`prepare`, with ``text_index`` and ``label_index``.

    The indexes are the zero-based positions of the inferred text and label columns.
    """
    roles = infer_roles_by_profile(raw_df)
    corpus = extract_labelled_pairs(raw_df, roles, keep)
    label = F.lower(F.col("label").cast("string"))
    is_pair = corpus.agg(is_single_label_pair(label)).first()[0]
    indexes = {
        f"{role}_index": F.lit(raw_df.columns.index(name))
        for role, name in roles._asdict().items()
    }
    return corpus.withColumns(
        {"label": encode_paired_label(label) if is_pair else label, **indexes}
    )


def all_non_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that is true when none of the given columns is null or NaN."""
    dtypes = dict(df.dtypes)
    condition = F.lit(True)
    for name in columns:
        condition &= named(name).isNotNull()
        if dtypes[name] in ("double", "float"):
            condition &= ~F.isnan(named(name))
    return condition


def compute_cleaning_stats(
    raw_df: DataFrame, roles: ColumnRoles, keys: Sequence[str]
) -> DataFrame:
    """Count the rows that each cleaning rule retains or modifies, per group."""
    text = named(roles.text)
    is_complete = all_non_missing(raw_df, raw_df.columns)
    return raw_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(all_non_missing(raw_df, roles)).alias("n_pair"),
        F.count_if(is_complete).alias("n_complete"),
        F.count_if(is_complete & (strip_whitespace(text) != text)).alias("n_stripped"),
        F.count_if(is_complete & ~has_content(text)).alias("n_empty"),
        F.count_if(has_content(text)).alias("n_scorable"),
    )
