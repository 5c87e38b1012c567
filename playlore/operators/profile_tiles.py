"""Executor-side comparison of peer profiles against neighbour profiles, one tile at a time."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel ``via`` for a tile whose pairs appear in no other tile. Never a valid link index.
UNINDEXED = 0

_LINKS_PER_BATCH = 512
# Dense matrix multiplication is faster for links shared by more than this fraction of tile pairs.
_DENSITY_THRESHOLD = 0.005


def explode_struct_lists(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices, followed by one array per struct field."""
    lists = lists.combine_chunks()
    return [
        array.to_numpy()
        for array in (pc.list_parent_indices(lists), *lists.flatten().flatten())
    ]


def top_n_mask(keys: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the ``n`` highest keys in each row, breaking ties by lowest column index."""
    if keys.shape[1] <= n:
        return np.ones(keys.shape, bool)
    threshold = np.partition(keys, -n, axis=1)[:, [-n]]
    is_above = keys > threshold
    is_tied = keys == threshold
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= n - is_above.sum(axis=1, keepdims=True)
    )


class Profiles:
    """The flattened entries of a table's ``profile`` column, sorted by link."""

    def __init__(self, table: pa.Table):
        self.size = len(table)
        rows, links, values = explode_struct_lists(table["profile"])
        self._places = np.argsort(links, kind="stable")
        self.rows, self.links, self.values = (
            array[self._places] for array in (rows, links, values)
        )
        self.ones = np.ones(len(links))

    def before(self, tile_link: int) -> np.ndarray:
        """Return 1 for entries that precede ``tile_link`` in their profile, and 0 otherwise."""
        cutoffs = np.zeros(self.size, int)
        is_tile_link = self.links == tile_link
        cutoffs[self.rows[is_tile_link]] = self._places[is_tile_link]
        return (self._places < cutoffs[self.rows]).astype(float)

    def on(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``links`` and the entry index of each entry on those links."""
        starts, stops = (
            np.searchsorted(self.links, links, side) for side in ("left", "right")
        )
        link_idx = np.repeat(np.arange(len(links)), stops - starts)
        return (
            link_idx,
            np.arange(len(link_idx)) + (stops - np.cumsum(stops - starts))[link_idx],
        )

    def dense(self, links: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Build a dense profile-by-link matrix for each row of per-entry values in ``factors``."""
        link_idx, entry_idx = self.on(links)
        matrices = np.zeros((len(factors), self.size, len(links)))
        matrices[:, self.rows[entry_idx], link_idx] = factors[:, entry_idx]
        return matrices


def sum_over_common_links(
    x: Profiles, y: Profiles, *terms: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the dot product of each term's two factors over common links, per pair of profiles."""
    x_factors, y_factors = (np.stack(factors) for factors in zip(*terms))
    sums = np.zeros((len(terms), x.size, y.size))
    (x_links, x_counts), (y_links, y_counts) = (
        np.unique_counts(side.links) for side in (x, y)
    )
    common_links, x_idx, y_idx = np.intersect1d(
        x_links, y_links, assume_unique=True, return_indices=True
    )
    is_dense = x_counts[x_idx] * y_counts[y_idx] > _DENSITY_THRESHOLD * x.size * y.size
    for start in range(0, len(common_links), _LINKS_PER_BATCH):
        batch = slice(start, start + _LINKS_PER_BATCH)
        if len(dense_links := common_links[batch][is_dense[batch]]):
            sums += x.dense(dense_links, x_factors) @ y.dense(dense_links, y_factors).mT
        _, x_entries = x.on(common_links[batch][~is_dense[batch]])
        match_idx, y_entries = y.on(x.links[x_entries])
        flat_idx = x.rows[x_entries[match_idx]] * y.size + y.rows[y_entries]
        for total, products in zip(
            sums, x_factors[:, x_entries[match_idx]] * y_factors[:, y_entries]
        ):
            np.add.at(total.ravel(), flat_idx, products)
    return sums


def compute_similarities(
    x: Profiles, y: Profiles, shrinkage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's number of common links and its cosine over them, with shrinkage."""
    n_common, xy, xx, yy = sum_over_common_links(
        x,
        y,
        (x.ones, y.ones),
        (x.values, y.values),
        (x.values**2, y.ones),
        (x.ones, y.values**2),
    )
    norms = np.sqrt(xx * yy)
    similarity = np.divide(xy, norms, out=np.zeros_like(xy), where=norms > 0)
    if shrinkage:
        similarity *= (n_common - 1) / (n_common - 1 + shrinkage)
    return n_common, similarity


def _get_tile_link(peers: pa.Table) -> int:
    return peers["via"][0].as_py() if len(peers) else UNINDEXED


def _first_common_link_mask(x: Profiles, y: Profiles, tile_link: int) -> np.ndarray:
    """Mark pairs with no common link before ``tile_link``, to deduplicate pairs across tiles."""
    return sum_over_common_links(x, y, (x.before(tile_link), y.ones))[0] == 0


@dataclass(frozen=True)
class TopKNeighbours:
    """Selects each peer's ``k`` most similar neighbours with a positive similarity.

    Similarities are rounded to ``step`` for ranking. Ties break by id, or by ``n_common`` and then
    id if ``by_support`` is set. A ``shrinkage`` of 0 gives the plain cosine. Neighbours in a peer's
    ``known`` list are excluded.
    """

    k: int
    shrinkage: float
    step: float
    min_common: int = 1
    by_support: bool = False

    schema = (
        "peer bigint, link bigint, neighbour bigint, n_common bigint, similarity double"
    )

    @property
    def resolution(self) -> float:
        """The difference above which two cosines over two common links never tie in rank."""
        return 2 * self.step * (1 + self.shrinkage)

    def summarise(self, peers: pa.Table, neighbours: pa.Table) -> pa.Table:
        neighbours = neighbours.sort_by("neighbour")
        x, y = Profiles(peers), Profiles(neighbours)
        n_common, similarity = compute_similarities(x, y, self.shrinkage)
        n_common = n_common.astype(np.int64)
        keys = np.rint(similarity * round(1 / self.step)).astype(np.int64)
        is_eligible = (
            (keys > 0)
            & (n_common >= self.min_common)
            & _first_common_link_mask(x, y, _get_tile_link(peers))
        )

        known = peers["known"].combine_chunks()
        col_idx = pc.index_in(known.flatten(), neighbours["neighbour"])
        row_idx = pc.list_parent_indices(known).filter(col_idx.is_valid())
        is_eligible[row_idx.to_numpy(), col_idx.drop_null().to_numpy()] = False

        if self.by_support:
            keys = keys * (n_common.max(initial=0) + 1) + n_common
        top_idx = np.nonzero(is_eligible & top_n_mask(keys * is_eligible, self.k))
        neighbour_cols = [
            neighbours["neighbour"].take(top_idx[1]),
            n_common[top_idx],
            similarity[top_idx],
        ]
        query_cols = peers.select(["peer", "link"]).take(top_idx[0]).columns
        return pa.table(
            query_cols + neighbour_cols,
            ["peer", "link", "neighbour", "n_common", "similarity"],
        )


class DeviationAggregator:
    """Counts each peer's neighbours with a common link and sums its mean deviation from each.

    The totals for indexed lists already count a pair once per common link, so that contribution
    is subtracted to avoid double counting.
    """

    schema = "peer bigint, link bigint, n_items bigint, total double"

    def summarise(self, peers: pa.Table, neighbours: pa.Table) -> pa.Table:
        x = Profiles(peers)
        y = Profiles(neighbours)
        tile_link = _get_tile_link(peers)
        sums = sum_over_common_links(
            x, y, (x.ones, y.ones), (x.values, y.ones), (x.ones, y.values)
        )
        n_common, x_sum, y_sum = sums * _first_common_link_mask(x, y, tile_link)
        n_items = np.count_nonzero(n_common, axis=1)
        totals = (x_sum - y_sum) / np.maximum(n_common, 1)
        if tile_link != UNINDEXED:
            n_items = n_items - n_common.sum(axis=1).astype(np.int64)
            totals = totals - (x_sum - y_sum)
        columns = [peers["peer"], peers["link"], n_items, totals.sum(axis=1)]
        return pa.table(columns, ["peer", "link", "n_items", "total"])
