"""Row numbers and order statistics for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberline.functions.windows import SeriesWindow
from emberline.operators.relational import aggregate, with_columns, explode_cases
from emberline.runtime import broadcast_if_small, materialize, get_shuffle_partitions


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_groups: int | None = None,
) -> DataFrame:
    """Add the 0-based row number within each group (``_position``) and group size (``_length``).

    Range partitioning spreads large groups across tasks. Rows are numbered within each partition,
    then adjusted using a small table of offsets. ``order_by`` should avoid large ties, because tied
    rows go to the same partition. The offsets are broadcast if ``n_groups``, an optional upper
    bound on the number of groups, is small enough.
    """
    group_key = f"struct({', '.join(keys)})"
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the IDs to keep both downstream plans consistent.
    indexed = materialize(
        with_columns(
            sorted_df,
            _piece="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    indexed = with_columns(indexed, _group=group_key)
    group_window = SeriesWindow(("_group",), "_piece")
    offsets = aggregate(
        indexed, group_window.columns, _n="count(*)", _first="min(_serial)"
    ).selectExpr(
        *group_window.columns,
        f"{group_window.so_far('sum(_n)')} - _n - _first AS _offset",
        f"{group_window.whole('sum(_n)')} AS _length",
    )
    n_offsets = (
        None if n_groups is None else n_groups + get_shuffle_partitions(df.sparkSession)
    )
    return indexed.join(
        broadcast_if_small(offsets, n_offsets), list(group_window.columns)
    ).selectExpr(*df.columns, "_serial + _offset AS _position", "_length")


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreakers: Sequence[str],
    n_groups: int | None = None,
    **measures: str,
) -> DataFrame:
    """Aggregate ``measures`` per group, together with the exact ``median`` of a non-null column.

    Unlike Spark's built-in ``median``, this never collects a group's values into a single buffer.
    ``tiebreakers`` distinguish rows with equal values, so that a heavily repeated value is also
    split across partitions.
    """
    numbered = number_rows(df, keys, [value, *tiebreakers], n_groups)
    median = (
        f"avg({value}) FILTER (WHERE _position IN ((_length - 1) DIV 2, _length DIV 2))"
    )
    return aggregate(numbered, keys, median=median, **measures)


def roc_auc(
    df: DataFrame, keys: Sequence[str], score: str, labels: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC per group and 0/1 label column, counting ties as one half.

    Returns ``target``, ``n_positive``, ``n_negative`` and ``auc``. Rows are counted per distinct
    score and range-partitioned. Concordant pairs are then counted within and across partitions,
    so no task has to sort an entire group.
    """
    count_exprs = {}
    for label in labels:
        count_exprs[f"_{label}_1"] = f"count_if({label} = 1 AND {score} IS NOT NULL)"
        count_exprs[f"_{label}_0"] = f"count_if({label} = 0 AND {score} IS NOT NULL)"
    score_counts = aggregate(df, [*keys, score], **count_exprs)
    partitioned = with_columns(
        score_counts.repartitionByRange(*keys, score), _range="spark_partition_id()"
    )

    partition_window = SeriesWindow((*keys, "_range"), score)
    concordant_exprs = {
        f"_{label}_wins": f"_{label}_1 * ({partition_window.so_far(f'sum(_{label}_0)')} - _{label}_0 / 2)"
        for label in labels
    }
    sum_exprs = {name: f"sum({name})" for name in (*count_exprs, *concordant_exprs)}
    cases = {
        label: {
            "positive": f"_{label}_1",
            "negative": f"_{label}_0",
            "wins": f"_{label}_wins",
        }
        for label in labels
    }
    partition_totals = aggregate(
        with_columns(partitioned, **concordant_exprs),
        partition_window.keys,
        **sum_exprs,
    )
    partition_totals = explode_cases(
        partition_totals, partition_window.keys, "target", cases
    )

    group_window = SeriesWindow((*keys, "target"), "_range")
    return aggregate(
        with_columns(
            partition_totals,
            beaten=f"double({group_window.so_far('sum(negative)')} - negative)",
        ),
        group_window.keys,
        n_positive="sum(positive)",
        n_negative="sum(negative)",
        auc="try_divide(sum(wins + positive * beaten), double(sum(positive)) * sum(negative))",
    )
