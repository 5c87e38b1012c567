"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    struct,
)

from playlore.operators.catalog import COMPLETE_PLAY
from playlore.operators.listens import ListeningData
from playlore.operators.ranking import top_rows
from playlore.operators.ratings import RATING_COLUMNS

PERMILLES = (10, 250, 500, 750, 900, 990, 999)


def estimate_audience_sizes(data: ListeningData, log2_size: int = 13) -> DataFrame:
    """Estimate the distinct ``listeners`` per artist, per mood and overall; ``n_rows`` is exact.

    Plays are pre-aggregated into one theta sketch per song before the join, and the sketches are
    then merged. A sketch keeps the smallest hashes, so duplicates and row order do not affect it.
    At the default size it is exact up to 8,192 listeners, with a 1.1% standard error above that.
    """
    plays_df = data.plays.filter(COMPLETE_PLAY)
    song_sketches_df = plays_df.groupBy("song_id").agg(
        expr("count(*) AS n_plays"),
        expr(f"theta_sketch_agg(xxhash64(user_id), {log2_size:d}) AS sketch"),
    )
    levels_df = song_sketches_df.join(data.song_moods(), "song_id").selectExpr(
        "stack(3, 'artist', artist_name, 'mood', mood, 'all', 'all') AS (level, name)",
        "n_plays * n_labels AS n_rows",
        "sketch",
    )
    return levels_df.groupBy("level", "name").agg(
        expr("sum(n_rows) AS n_rows"),
        expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {log2_size:d})) AS listeners"
        ),
    )


def estimate_rating_quantiles(
    listens_df: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of each rating, with a relative rank error of about ``1 / accuracy``."""
    probabilities = lit([permille / 1000 for permille in permilles])
    summary_cols = [
        struct(
            lit(rating_col).alias("scheme"),
            count(rating_col).alias("n_values"),
            percentile_approx(rating_col, probabilities, accuracy).alias("estimates"),
        )
        for rating_col in RATING_COLUMNS
    ]
    schemes_df = listens_df.agg(array(*summary_cols).alias("schemes")).selectExpr(
        "inline(schemes)"
    )
    quantiles_df = schemes_df.selectExpr(
        "scheme", "n_values", "posexplode(estimates) AS (index, estimate)"
    )
    permille = lit(list(permilles))[col("index")]
    return quantiles_df.select(
        "scheme", permille.alias("permille"), "n_values", "estimate"
    )


def find_frequent_songs(
    plays_df: DataFrame, n: int = 100, counters: int = 10_000
) -> DataFrame:
    """Estimate the top ``n`` songs by play row count, tracking up to ``counters`` songs per task.

    Each task builds a Misra-Gries heavy-hitters summary over its Arrow batches. ``est_rows`` never
    overestimates, and underestimates by less than the row count divided by ``counters``.
    """
    if counters < n:
        raise ValueError(f"{counters} counters cannot hold {n} songs")

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary_batches: list[pa.RecordBatch] = []
        for batch in batches:
            grouped = pa.Table.from_batches([*summary_batches, batch]).group_by(
                "song_id", use_threads=False
            )
            totals = grouped.aggregate([("n_rows", "sum")]).sort_by(
                [("n_rows_sum", "descending")]
            )
            ids = totals["song_id"]
            counts = totals["n_rows_sum"]
            if len(counts) > counters:
                ids = ids[:counters]
                counts = pc.subtract(counts[:counters], counts[counters])
            summary_batches = pa.table([ids, counts], schema=batch.schema).to_batches()
        yield from summary_batches

    song_rows_df = plays_df.filter("song_id IS NOT NULL").selectExpr(
        "song_id", "1L AS n_rows"
    )
    summaries_df = song_rows_df.mapInArrow(summarize_partition, song_rows_df.schema)
    estimates_df = summaries_df.groupBy("song_id").agg(expr("sum(n_rows) AS est_rows"))
    top_df = top_rows(estimates_df, [desc("est_rows"), "song_id"], n)
    return top_df.select("position", "song_id", "est_rows")
