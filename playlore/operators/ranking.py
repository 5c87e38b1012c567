"""Ranking without a single-partition sort: deduplication, top-k, row numbers and list lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, row_number, struct

from playlore.operators.joins import lookup_join, get_shuffle_partitions
from playlore.scratch import materialize

SortOrder = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by``.

    ``copies`` holds the key's original row count, and null keys form one group. Using an
    aggregate lets Spark reduce a hot key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("_first"),
        expr("count(*) AS copies"),
    )
    return deduped_df.select(*keys, "_first.*", "copies").select(*df.columns, "copies")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per
    group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n:d}")


def top_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the global top ``n`` rows with a 1-based ``position``."""
    top_df = with_position(df.orderBy(*order_by).limit(n), order_by)
    return top_df.withColumn("position", col("position").cast("int"))


def with_position(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Only one row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_position = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.withColumn(output_col, expr(f"_row + {offset_expr}")).drop(
        "_range", "_row"
    )


def with_rank(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``rank`` within each non-null key. ``order_by`` must have no ties.

    Unlike a window function, this lets one key's rows span multiple partitions.
    """
    if not keys:
        return with_position(df, order_by, "rank")
    numbered_df = with_position(df, [*keys, *order_by], "_position")
    starts_df = numbered_df.groupBy(*keys).agg(expr("min(_position) AS _start"))
    ranked_df = lookup_join(numbered_df, starts_df, keys).withColumn(
        "rank", expr("_position - _start + 1")
    )
    return ranked_df.drop("_position", "_start")


def join_list_prefixes(
    requests_df: DataFrame,
    lists_df: DataFrame,
    keys: Sequence[str],
    page_size: int = 8,
    salt_by: str | None = None,
) -> DataFrame:
    """Join each request to the entries of its ranked list where ``rank <= depth``.

    Lists are paginated and each request joins only the pages it needs, so the cost scales with
    ``depth`` rather than list length. With empty ``keys``, all requests share one list.

    If a few lists serve all requests, set ``salt_by`` to a request column to mitigate skew. The
    leading pages are then replicated, the first once per shuffle partition, and requests are
    hashed across the replicas.
    """
    page_col = expr(f"explode(sequence(0L, (depth - 1) DIV {page_size:d}))")
    page_requests_df = requests_df.filter("depth > 0").withColumn("_page", page_col)
    pages_df = lists_df.withColumn("_page", expr(f"(rank - 1) DIV {page_size:d}"))
    page_keys = ["_page"]
    if salt_by:
        n_salts_expr = f"ceil({get_shuffle_partitions(requests_df)} / (_page + 1))"
        page_requests_df = page_requests_df.withColumn(
            "_copy", expr(f"pmod(xxhash64({salt_by}), {n_salts_expr})")
        )
        pages_df = pages_df.withColumn(
            "_copy", expr(f"explode(sequence(0, {n_salts_expr} - 1))")
        )
        page_keys.append("_copy")
    # Force a sort-merge join: size estimates ignore ``explode``, so broadcasting is unsafe.
    joined_df = page_requests_df.join(pages_df.hint("merge"), [*keys, *page_keys])
    return joined_df.filter("rank <= depth").drop(*page_keys, "depth")


def join_first_unseen(
    requests_df: DataFrame, lists_df: DataFrame, keys: Sequence[str], n: int
) -> DataFrame:
    """Join each request to the first ``n`` unseen entries of its list, numbered by ``position``.

    The array column ``seen`` holds the ranks to exclude. Ranks must be consecutive from 1, so the
    target ranks can be derived from that array alone. They overlap heavily across requests, so
    the requested entries form a small lookup table and the requests need no shuffle.
    """
    unseen_ranks_expr = (
        f"slice(array_except(sequence(1L, size(seen) + {n:d}), seen), 1, {n:d})"
    )
    requests_df = materialize(
        requests_df.withColumn("_wanted", expr(unseen_ranks_expr)).drop("seen")
    )
    exploded_df = requests_df.selectExpr(
        "*", "posexplode(_wanted) AS (position, rank)"
    ).drop("_wanted")
    join_keys = [*keys, "rank"]
    entries_df = materialize(
        lists_df.join(exploded_df.select(join_keys).distinct(), join_keys, "left_semi")
    )
    return lookup_join(exploded_df, entries_df, join_keys).withColumn(
        "position", col("position") + 1
    )


def with_pruning_depth(
    requests_df: DataFrame,
    lists_df: DataFrame,
    keys: Sequence[str],
    threshold_col: str = "bar",
) -> DataFrame:
    """Add the ``depth`` beyond which every ``bound`` in a request's list is below its threshold.

    Each list is summarised by its maximum bound per exponential rank bucket (1, 2-3, 4-7, ...),
    at most 63 values. For lists ranked by bound, the depth is less than twice the minimum needed.
    """
    buckets_df = lists_df.groupBy(*keys, expr("length(bin(rank))")).agg(
        expr("struct(max(bound) AS bound, max(rank) AS last_rank) AS tier")
    )
    summaries_df = buckets_df.groupBy(*keys).agg(expr("collect_list(tier) AS _tiers"))
    if keys:
        requests_df = lookup_join(requests_df, summaries_df, keys)
    else:
        requests_df = requests_df.withColumn("_tiers", summaries_df.scalar())
    depth = expr(
        f"array_max(transform(_tiers, t -> if(t.bound >= {threshold_col}, t.last_rank, 0)))"
    )
    return requests_df.withColumn("depth", depth).drop("_tiers")
