"""Table rebuild and compaction jobs. Each writes to a separate store instead of in place."""

from barvault.ingest.changes import replay
from barvault.session import run_concurrently
from barvault.sources.feeds import RAW_LISTINGS, Feed, is_stock
from barvault.sources.landing import LandingZone
from barvault.sources.store import Store
from barvault.tables import LEDGER, VERSIONED_TABLES, Table, VersionedTable


def rebuild(landing: LandingZone, feed: Feed, target: Store) -> None:
    """Rebuild a table's history by replaying every landed pull as if it were loaded on arrival."""
    _require_table_absent(target, feed.target)
    raw = landing.read(feed)
    if feed is RAW_LISTINGS:
        raw = raw.filter(is_stock())
    run_concurrently(
        target.spark,
        lambda: target.append(feed.target, replay(feed, raw)),
        lambda: landing.set_aside(feed, raw),
    )


def compact(source: Store, table: VersionedTable, target: Store) -> None:
    """Compact a versioned table's small files into larger ones, dropping duplicate rows.

    All versions are preserved, so query results are unchanged. Readers should keep using `source`
    until this returns.
    """
    _require_table_absent(target, table)
    target.append_without_copies(table, source.read(table))


def compact_store(source: Store, target: Store) -> None:
    """Compact every table in a store. The ledger is written last, after the data it records."""
    _require_table_absent(target, LEDGER)
    for table in VERSIONED_TABLES:
        if source.has(table):
            compact(source, table, target)
    if source.has(LEDGER):
        target.append(LEDGER, source.read(LEDGER).distinct())


def _require_table_absent(target: Store, table: Table) -> None:
    if target.has(table):
        raise FileExistsError(f"the store at {target.root} already has {table.name}")
