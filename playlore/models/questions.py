"""Convert requested pairs into queries for user-user and item-item predictors."""

from pyspark.sql import DataFrame

from playlore.models.base import BOTH_KNOWN, Model
from playlore.operators import hits
from playlore.operators.matrix import OTHER_SIDE


def build_queries(pairs: DataFrame, side: str) -> DataFrame:
    """Return the distinct ``peer, link, link_size`` of indexed pairs, with ``side`` as the peer."""
    other_side = OTHER_SIDE[side]
    columns = (
        f"{side}_no AS peer",
        f"{other_side}_no AS link",
        f"{other_side}_count AS link_size",
    )
    return pairs.filter(BOTH_KNOWN).selectExpr(*columns).distinct()


def get_affected_profiles(
    model: Model, batch: DataFrame, side: str, members: DataFrame
) -> dict[str, DataFrame]:
    """Implement ``Predictor.reached_keys`` for models that store profiles if there are hot links."""
    if "profiles" not in model.tables:
        return {}
    queries = build_queries(model.identify(batch.select("user_id", "item_id")), side)
    return {
        "profiles": hits.get_required_profile_owners(
            queries, members, model.tables["profiles"]
        )
    }
