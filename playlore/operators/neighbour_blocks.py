"""Executor-side neighbour search for one block of peers; see ``models.neighbours``.

Each task receives the ``peer, link, clique`` queries in ``asked``, the peers' ``partners`` with
their ``similarity``, and one copy of each list that the queries need. Clique 0 means no clique.
"""

import sys
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from playlore.operators.packed_rows import Columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_SCHEMA = "peer bigint, link bigint, neighbour bigint, similarity double"
NEAREST_SCHEMA = f"{CANDIDATE_SCHEMA}, deviation double, position int"

_EMPTY_COLUMNS = defaultdict(lambda: np.zeros(0, np.int64))


@dataclass(frozen=True)
class BlockNeighbourSearch:
    """Finds the top ``k`` neighbours by similarity rounded to ``step``, breaking ties by id."""

    k: int
    step: float

    def nearest(
        self, asked=_EMPTY_COLUMNS, partners=_EMPTY_COLUMNS, members=_EMPTY_COLUMNS
    ) -> Columns:
        """Return the top ``k`` ``members`` of each queried link, with their rank in ``position``."""
        order = np.lexsort((members["neighbour"], members["link"]))
        query_idx, member_idx = _find_matching_rows(
            asked["link"], members["link"][order]
        )
        member_idx = order[member_idx]
        peer = asked["peer"][query_idx]
        neighbour = members["neighbour"][member_idx]
        clique = asked["clique"][query_idx]
        is_self_or_clique = (peer == neighbour) | (clique != 0) & (
            clique == members["clique"][member_idx]
        )
        similarity = is_self_or_clique.astype(float)
        pair_idx = _find_pair_indices(peer, neighbour, partners)
        similarity[pair_idx >= 0] = partners["similarity"][pair_idx[pair_idx >= 0]]

        keys = self._keys(similarity)
        top_idx = np.flatnonzero(keys > 0)
        top_idx = top_idx[np.lexsort((-keys[top_idx], query_idx[top_idx]))]
        position = _row_numbers_per_group(query_idx[top_idx])
        top_idx = top_idx[position <= self.k]
        position = position[position <= self.k]
        return _build_candidates(
            asked, query_idx[top_idx], neighbour[top_idx], similarity[top_idx]
        ) | {
            "deviation": members["deviation"][member_idx[top_idx]].astype(float),
            "position": position.astype(np.int32),
        }

    def candidates(
        self, asked=_EMPTY_COLUMNS, partners=_EMPTY_COLUMNS, heads=_EMPTY_COLUMNS
    ) -> Columns:
        """Return candidate neighbours, which must still be checked for membership of the link.

        Candidates are the first ``k`` non-partners in the clique's head list, which have a cosine
        of 1, plus the peer itself and its partners unless all ``k`` of those rank higher.
        """
        tied_query_idx, non_partners = self._first_strangers(asked, partners, heads)
        is_kth = _row_numbers_per_group(tied_query_idx) == self.k
        cutoff_id = np.zeros(len(asked["peer"]), np.int64)
        cutoff_id[tied_query_idx[is_kth]] = non_partners[is_kth]

        order = np.argsort(partners["peer"], kind="stable")
        query_idx, pair_idx = _find_matching_rows(
            asked["peer"], partners["peer"][order]
        )
        query_idx = np.append(query_idx, np.arange(len(cutoff_id)))
        neighbour = np.append(partners["neighbour"][order[pair_idx]], asked["peer"])
        similarity = np.append(
            partners["similarity"][order[pair_idx]], np.ones(len(cutoff_id))
        )
        keys = self._keys(similarity)
        unit_key = self._keys(1.0)
        cutoff_id = cutoff_id[query_idx]
        is_candidate = np.where(
            cutoff_id == 0,
            keys > 0,
            (keys > unit_key) | (keys == unit_key) & (neighbour < cutoff_id),
        )
        return _build_candidates(
            asked,
            np.append(query_idx[is_candidate], tied_query_idx),
            np.append(neighbour[is_candidate], non_partners),
            np.append(similarity[is_candidate], np.ones(len(tied_query_idx))),
        )

    def _first_strangers(
        self, queries, partners, heads
    ) -> tuple[np.ndarray, np.ndarray]:
        group_keys = np.column_stack(
            [np.append(queries[key], heads[key]) for key in ("link", "clique")]
        )
        _, group_ids = np.unique(group_keys, axis=0, return_inverse=True)
        query_groups, head_groups = np.split(group_ids.ravel(), [len(queries["peer"])])
        order = np.lexsort((heads["neighbour"], head_groups))
        query_idx, head_idx = _find_matching_rows(
            query_groups, head_groups[order], queries["depth"]
        )
        peer = queries["peer"][query_idx]
        neighbour = heads["neighbour"][order[head_idx]]
        rows = np.flatnonzero(
            (peer != neighbour) & (_find_pair_indices(peer, neighbour, partners) < 0)
        )
        rows = rows[_row_numbers_per_group(query_idx[rows]) <= self.k]
        return query_idx[rows], neighbour[rows]

    def _keys(self, similarity: np.ndarray | float) -> np.ndarray:
        """Quantize similarities into sort keys. As in Spark, NaN ranks above every number."""
        return np.nan_to_num(np.rint(similarity * round(1 / self.step)), nan=np.inf)


def _build_candidates(queries: Columns, query_idx, neighbour, similarity) -> Columns:
    key_columns = {name: queries[name][query_idx] for name in ("peer", "link")}
    return key_columns | {"neighbour": neighbour, "similarity": similarity}


def _find_matching_rows(
    query_keys: np.ndarray, sorted_keys: np.ndarray, limit=None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``query_keys`` and ``sorted_keys`` of each match, in query order."""
    starts, stops = (
        np.searchsorted(sorted_keys, query_keys, side) for side in ("left", "right")
    )
    if limit is not None:
        stops = np.minimum(stops, starts + limit)
    query_idx = np.repeat(np.arange(len(query_keys)), stops - starts)
    return (
        query_idx,
        np.arange(len(query_idx)) + (stops - np.cumsum(stops - starts))[query_idx],
    )


def _row_numbers_per_group(groups: np.ndarray) -> np.ndarray:
    """Return 1-based row numbers within each group. ``groups`` must be sorted."""
    sizes = np.bincount(groups)
    return np.arange(1, len(groups) + 1) - (np.cumsum(sizes) - sizes)[groups]


def _find_pair_indices(
    peer: np.ndarray, neighbour: np.ndarray, partners: Columns
) -> np.ndarray:
    """Return the row index of each pair in ``partners``, or -1 if it is missing."""
    stride = max(neighbour.max(initial=0), partners["neighbour"].max(initial=0)) + 1
    partner_keys = pa.array(partners["peer"] * stride + partners["neighbour"])
    return pc.index_in(peer * stride + neighbour, partner_keys).fill_null(-1).to_numpy()
