"""Tests that physical plans are suitable for large and skewed inputs."""

import pytest

from playlore.models import KNNWithMeans
from playlore.operators import catalog, ranking, ratings
from playlore.operators.joins import lookup_join
from playlore.operators.listens import ListeningData, join_plays
from playlore.queries.inputs import load_listening_data
from playlore.scratch import scratch_scope
from playlore.session import configure
from playlore.sources import schemas
from tests.samples import MOODS, SONGS, make_skewed_ratings
from tests.support import assert_rows, make_pairs_df, make_ratings_df, settings, table

# Lower the thresholds so that Spark plans a few thousand rows as it would a few billion.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def with_a_hit(spark) -> ListeningData:
    plays_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id AS seq",
        "md5(string(id)) AS user_id",
        "if(id % 3 = 0, 's1', concat('s', id)) AS song_id",
        "id AS listen_count",
    )
    songs_df = table(spark, SONGS, schemas.SONGS)
    moods_df = table(spark, MOODS, schemas.MOODS)
    return ListeningData(plays_df, songs_df, moods_df)


JOINS = {
    "catalog": lambda data: catalog.join_catalog(data.plays, data.songs),
    "labels": lambda data: join_plays(data.plays, data.labelled_songs()),
    "pair totals": lambda data: ratings.compute_pair_totals(
        data.plays, data.song_weights()
    ),
    "counts": lambda data: lookup_join(
        data.plays, data.plays.groupBy("song_id").count(), ["song_id"]
    ),
}


@pytest.mark.parametrize("join", JOINS)
def test_skewed_join_partition_is_split(spark, with_a_hit, capsys, join):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_final_plan(JOINS[join](with_a_hit), capsys)


def test_large_top_n_applies_partial_limit_before_shuffle(with_a_hit, capsys):
    plan = get_final_plan(
        ranking.top_per_group(with_a_hit.plays, ["song_id"], ["seq"], 2000), capsys
    )
    assert plan.index("Exchange") < plan.index("row_number(), 2000, Partial")


def test_small_batch_filters_similarities_without_shuffling_model(spark, capsys):
    ratings = make_skewed_ratings(1)
    model = KNNWithMeans().fit(make_ratings_df(spark, ratings), (0, 5))
    with settings(spark, LARGE_DATA_SETTINGS):
        filtered_df = model.narrowed_to(make_pairs_df(spark, [("u2", "i0")])).tables[
            "similarities"
        ]
        assert "Exchange hashpartitioning" not in get_final_plan(filtered_df, capsys)
    user_no = model.tables["user"].where("user_id = 'u2'").first().user_no
    assert_rows(filtered_df, model.tables["similarities"].where(f"{user_no} IN (a, b)"))
    assert 0 < filtered_df.count() < model.tables["similarities"].count() / 5
    assert model.narrowed_to(make_pairs_df(spark, ratings)) is model


def test_plays_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_tables, capsys
):
    data = load_listening_data(spark, tiny_tables)
    plan = get_final_plan(
        ratings.compute_pair_totals(data.plays, data.song_weights()), capsys
    )
    [scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "listen_count" in line
    ]
    assert "IsNotNull(listen_count)" in scan
    assert scan.endswith("struct<user_id:string,song_id:string,listen_count:bigint>")


def test_join_key_filter_is_pushed_down_to_both_scans(spark, tiny_tables, capsys):
    data = load_listening_data(spark, tiny_tables)
    catalog.join_catalog(data.plays, data.songs).where("song_id = 'X'").explain()
    assert capsys.readouterr().out.count("EqualTo(song_id,X)") == 2


def test_configure_preserves_user_session_settings(spark):
    with settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        assert configure(spark).conf.get("spark.sql.ui.explainMode") == "formatted"


def test_post_shuffle_aggregation_partitions_scale_with_play_count(
    with_a_hit, capsys, monkeypatch
):
    monkeypatch.setattr(ratings, "PLAYS_PER_TASK", 300)
    totals_df = ratings.compute_pair_totals(with_a_hit.plays, with_a_hit.song_weights())
    plan_above_join = get_final_plan(totals_df, capsys).partition("Join")[0]
    assert plan_above_join.rindex("HashAggregate") < plan_above_join.index("Exchange")
    partition_sizes = (
        totals_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert (
        len(partition_sizes) == 30
        and partition_sizes.max() < 2 * partition_sizes.mean()
    )
