"""Shared projection, materialization, broadcast and skew join helpers for the corpus operators."""

import pickle
import string
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
    when,
)

from emberline.operators.relational import mark_candidates
from emberline.runtime import materialize, new_scratch_path

MAX_HOT_KEYS_SETTING = "spark.emberline.maxHotKeys"
DEFAULT_MAX_HOT_KEYS = 50_000


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def nest_rows(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct so that new columns cannot collide with them."""
    return docs.select(struct("*").alias("doc"))


def unnest_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct and replace its ``text``.

    ``n_chars``, if present, is recomputed when the text changes.
    """
    df = df.select("doc", text.alias("text"))
    doc = col("doc").withField("text", col("text"))
    doc_schema = df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length("text").cast(doc_schema["n_chars"].dataType)
        is_changed = col("text") != col("doc.text")
        doc = doc.withField(
            "n_chars", when(is_changed, length).otherwise(col("doc.n_chars"))
        )
    return df.select(doc.alias("doc")).select("doc.*")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    Like a checkpoint, the result survives executor loss. Later scans benefit from column pruning.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize_parquet``, but add a stable ``row_id``, unique even for duplicate rows."""
    return materialize_parquet(
        df.withColumn("row_id", monotonically_increasing_id()), label
    )


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size using cloudpickle, since executors may lack its code."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str | None = None,
    how: str = "inner",
    is_sparse: bool = False,
) -> DataFrame:
    """Perform an inner or left join that tolerates arbitrary join key skew in ``df``.

    ``count_col`` is the column of ``lookup`` holding the number of ``df`` rows per key; if omitted,
    the counts are computed here. With K = ``spark.emberline.maxHotKeys``, fewer than K lookup rows
    can each account for more than 1/K of all matches. These hot keys are broadcast, and only the
    rest are shuffled. ``df`` is read more than once.

    Set ``is_sparse`` if most rows have no match. Those rows are then identified by a bitmap of the
    lookup keys and skip the shuffle. This requires the same key types on both sides.
    """
    keys, lookup_cols = list(keys), lookup.columns
    if count_col is None:
        count_col = "_matches"
        lookup = lookup.join(df.groupBy(*keys).agg(count("*").alias(count_col)), keys)
    lookup = materialize(lookup)
    max_hot_keys = int(
        df.sparkSession.conf.get(MAX_HOT_KEYS_SETTING, str(DEFAULT_MAX_HOT_KEYS))
    )
    n_lookup_rows, n_matches = lookup.agg(count("*"), F.sum(count_col)).first()
    if n_lookup_rows <= max_hot_keys:
        return df.join(broadcast(lookup.select(lookup_cols)), keys, how)
    hot_lookup = lookup.filter(col(count_col) > n_matches / max_hot_keys).select(
        lookup_cols
    )
    cold_rows = df.join(broadcast(hot_lookup.select(keys)), keys, "left_anti")
    unshuffled = df.join(broadcast(hot_lookup), keys)
    if is_sparse:
        marked = mark_candidates(
            cold_rows, lookup, f"xxhash64({', '.join(keys)})", n_lookup_rows
        )
        cold_rows = marked.filter("_is_candidate").select(df.columns)
        if how == "left":
            unmatched = marked.filter("NOT _is_candidate").select(df.columns)
            unshuffled = unshuffled.unionByName(unmatched, allowMissingColumns=True)
    return unshuffled.unionByName(cold_rows.join(lookup.select(lookup_cols), keys, how))
