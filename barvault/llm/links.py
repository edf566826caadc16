"""Aggregate the links found by a single task into one row per node."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

LINKS_SCHEMA = "node long, other long, links long"


def aggregate_links(
    nodes: pa.Table, matches: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Return each linked `node`, its number of `links` and its component representative (`other`).

    `matches` yields row indices into `nodes` with the indices of their neighbors, listing each pair
    only once. Each link is weighted by the neighbor's `copies`.
    """
    copies = nodes["copies"].to_numpy()
    component = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), dtype=np.int64)
    for row, neighbors in matches:
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        if (component[neighbors] != component[row]).any():
            component[np.isin(component, component[neighbors])] = component[row]
    result = pa.table(
        {
            "node": nodes["node"],
            "other": nodes["node"].take(component),
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)
