"""Named views over a store, for ad hoc SQL."""

from datetime import date, datetime

from barvault.market import indexes, prices, status
from barvault.sources.store import Store
from barvault.tables import BARS, CONSTITUENTS, FACTORS, VERSIONED_TABLES

# View name -> (builder function, *source tables). The builder receives each table's latest rows.
VIEWS = {
    **{f"{table.name}_latest": (lambda df: df, table) for table in VERSIONED_TABLES},
    "daily_bars_adj": (prices.adjusted_bars, BARS, FACTORS),
    "st_periods": (status.st_periods, BARS),
    "suspensions": (status.suspensions, BARS),
    "index_membership": (indexes.membership, CONSTITUENTS),
}


def register_views(
    store: Store,
    known_at: datetime | None = None,
    start: date | None = None,
    end: date | None = None,
) -> list[str]:
    """Register the store's latest and derived views as temp views, and return their names.

    The views are not materialized. They reflect the store at registration time, or as of
    `known_at`; register them again after a load. A view with a missing source table is skipped,
    except that a missing factors table is treated as empty, leaving prices unadjusted.

    `start` and `end` restrict bars to that date range and prune the partitions of other years.
    Factors are never filtered by date, since an old corporate action affects every later price.
    """
    date_filters = {BARS: {"since": start, "until": end}}
    latest_dfs = {
        table: store.latest(
            table, known_at, missing_ok=True, **date_filters.get(table, {})
        )
        for table in VERSIONED_TABLES
        if table is FACTORS or store.has(table)
    }
    registered = []
    for name, (build_view, *tables) in VIEWS.items():
        if all(table in latest_dfs for table in tables):
            build_view(
                *[latest_dfs[table] for table in tables]
            ).createOrReplaceTempView(name)
            registered.append(name)
        else:
            # Drop any stale view registered under this name from another store.
            store.spark.catalog.dropTempView(name)
    return registered
