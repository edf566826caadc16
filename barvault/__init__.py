"""A point-in-time store of daily A-share market data, built on Apache Spark."""

from barvault.ingest.changes import append_changes
from barvault.ingest.commands import run_ingest
from barvault.ingest.delivery import AlreadyLanded, Extracts, Source, VendorApi
from barvault.ingest.loader import Loader
from barvault.ingest.run import Run
from barvault.market.views import register_views
from barvault.quality.report import save_report
from barvault.sources.store import Store

__all__ = [
    "AlreadyLanded",
    "Extracts",
    "Loader",
    "Run",
    "Source",
    "Store",
    "VendorApi",
    "append_changes",
    "register_views",
    "run_ingest",
    "save_report",
]
