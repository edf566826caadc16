"""Data quality report: aggregated results of all checks on a store, saved as JSON."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.functions.times import to_naive_utc
from barvault.ingest.run import Run
from barvault.market import limits
from barvault.operators.versions import latest
from barvault.quality import bar_tally, completeness, master_data, profile
from barvault.scratch import ScratchTables
from barvault.session import run_concurrently
from barvault.sources import files
from barvault.sources.store import Store
from barvault.tables import (
    BARS,
    CALENDAR,
    CONSTITUENTS,
    FACTORS,
    LEDGER,
    SECURITIES,
    VERSIONED_TABLES,
    VersionedTable,
)

TABLE_MISSING = "table missing"

_METRIC_FIELDS = (
    "metric string, dimension string, metric_value bigint, text_value string"
)


@dataclass(frozen=True)
class SavedReport:
    """A report folder containing `metrics`, `gap_examples` and `breach_examples` as JSON Lines."""

    spark: SparkSession
    path: str

    def metrics(self) -> DataFrame:
        """Read the metrics: one row per table, metric and dimension, with a count or text value."""
        reader = self.spark.read.schema(f"table_name string, {_METRIC_FIELDS}")
        return reader.json(f"{self.path}/metrics")


def save_report(
    store: Store, run: Run, folder: str | None = None, max_examples: int = 15
) -> SavedReport:
    """Audit a store and save the report to its reports folder, named by timestamp and run ID.

    Tables that do not exist are reported as missing, and empty tables get only the base metrics.
    A retried run keeps its earlier reports and adds a numeric suffix to the new one.
    """
    report_name = f"quality_{to_naive_utc(run.time):%Y%m%d_%H%M%S}_{run.run_id}"
    path = f"{folder or store.reports_folder}/{report_name}"
    if files.exists(store.spark, path):
        path += f".{len(files.matching(store.spark, f'{path}.*')) + 2}"
    with ScratchTables() as scratch:
        _QualityAudit(store, scratch, path, max_examples).save()
    return SavedReport(store.spark, path)


class _QualityAudit:
    """Builds the report sections, each a DataFrame with the `_METRIC_FIELDS` schema.

    The bars are scanned three times: latest versions for all value checks, keys for gap detection,
    and the full history for exact duplicates.
    """

    def __init__(
        self, store: Store, scratch: ScratchTables, path: str, max_examples: int
    ):
        self.store = store
        self.scratch = scratch
        self.path = path
        self.max_examples = max_examples
        # List files once so that all sections read the same snapshot of the store.
        self.rows = {
            t: store.read(t, missing_ok=True) for t in (*VERSIONED_TABLES, LEDGER)
        }
        self.latest = {
            table: latest(self.rows[table], table.key) for table in VERSIONED_TABLES
        }

    def save(self) -> None:
        """Write the examples, then write the metrics once all tables have been audited."""
        audits = [partial(self._table_metrics, table) for table in VERSIONED_TABLES]
        metrics = reduce(DataFrame.union, run_concurrently(self.store.spark, *audits))
        sorted_metrics = metrics.hint("rebalance").sortWithinPartitions(
            *metrics.columns
        )
        sorted_metrics.write.json(f"{self.path}/metrics")

    def _table_metrics(self, table: VersionedTable) -> DataFrame:
        if not self.store.has(table):
            metrics = _unpivot_metrics(
                files.create_string_df(self.store.spark, "status", [TABLE_MISSING])
            )
        elif table is BARS:
            metrics = self._bars()
        else:
            metrics = self.scratch.table(self._small_table(table))
        return metrics.select(F.lit(table.name).alias("table_name"), "*")

    def _small_table(self, table: VersionedTable) -> DataFrame:
        base_metrics = self._profile(table).union(
            _unpivot_metrics(self._duplicates(table).drop("versions"))
        )
        table_checks = {
            CALENDAR: self._calendar,
            SECURITIES: self._securities,
            FACTORS: self._factors,
            CONSTITUENTS: self._snapshots,
        }
        return (
            base_metrics
            if self.rows[table].isEmpty()
            else base_metrics.union(table_checks[table]())
        )

    def _profile(self, table: VersionedTable) -> DataFrame:
        stats = profile.statistics(self.rows[table], table)
        return _unpivot_metrics(
            stats.drop("table_name").withColumnRenamed("n_rows", "rows")
        )

    def _duplicates(self, table: VersionedTable) -> DataFrame:
        content_counts = self.rows[table].groupBy(*table.content).count()
        duplicate_count = F.sum(F.col("count") - 1).alias("exact_duplicate_rows")
        return content_counts.agg(F.sum("count").alias("versions"), duplicate_count)

    def _calendar(self) -> DataFrame:
        yearly_counts = master_data.trading_days_by_year(self.latest[CALENDAR])
        return _build_metric_by_dimension(
            yearly_counts, "trading_days_by_year", "event_year", "trading_days"
        )

    def _securities(self) -> DataFrame:
        board_counts = master_data.count_securities_by_board(self.latest[SECURITIES])
        delisted = _unpivot_metrics(
            board_counts.agg(F.sum("delisted").alias("delisted"))
        )
        return _build_metric_by_dimension(
            board_counts, "by_board", "board", "n_securities"
        ).union(delisted)

    def _factors(self) -> DataFrame:
        factor_counts = master_data.count_factors(self.latest[FACTORS])
        non_positive = F.sum("non_positive_factors").alias("non_positive_factors")
        return _unpivot_metrics(
            factor_counts.agg(F.count("*").alias("symbols"), non_positive)
        )

    def _snapshots(self) -> DataFrame:
        snapshots = master_data.index_snapshots(self.rows[CONSTITUENTS])
        mismatches = snapshots.agg(
            F.count_if("wrong_size").alias("snapshots_with_wrong_size")
        )
        counts = snapshots.groupBy("index_code").count()
        return _build_metric_by_dimension(
            counts, "snapshots", "index_code", "count"
        ).union(_unpivot_metrics(mismatches))

    def _bars(self) -> DataFrame:
        securities = self.latest[SECURITIES]
        calendar = self.latest[CALENDAR]
        history = self.rows[BARS]
        ledger = self.rows[LEDGER]
        materialize = self.scratch.table

        def find_gaps() -> DataFrame:
            missing_days = completeness.missing_days(
                history, ledger, securities, calendar
            )
            return completeness.gaps(missing_days)

        bar_counts, stock_gaps, duplicate_metrics = run_concurrently(
            self.store.spark,
            lambda: materialize(
                bar_tally.aggregate_bar_counts(self.latest[BARS], securities, calendar)
            ),
            lambda: materialize(find_gaps()),
            lambda: materialize(_unpivot_metrics(self._duplicates(BARS))),
        )
        base_metrics = duplicate_metrics.union(
            _unpivot_metrics(bar_tally.profile_bars(bar_counts))
        )
        if bar_counts.isEmpty():
            return base_metrics
        breaches = bar_counts.select("unexplained.*", "reason")
        reason_counts = bar_tally.count_breaches_by_reason(bar_counts)
        sections = [
            _unpivot_metrics(bar_tally.summarize_checks(bar_counts)),
            _unpivot_metrics(bar_tally.summarize_limit_audit(bar_counts)),
            _build_metric_by_dimension(
                reason_counts, "price_limit_breaches_by_reason", "reason", "n_bars"
            ),
            _unpivot_metrics(completeness.summarize_gaps(stock_gaps)),
        ]
        examples = {
            "gap_examples": completeness.rank_largest_gaps(
                stock_gaps, self.max_examples
            ),
            "breach_examples": limits.unexplained_examples(breaches, self.max_examples),
        }
        metrics, *_ = run_concurrently(
            self.store.spark,
            lambda: materialize(reduce(DataFrame.union, sections, base_metrics)),
            *[partial(self._save_examples, *item) for item in examples.items()],
        )
        return metrics

    def _save_examples(self, name: str, examples: DataFrame) -> None:
        examples.write.json(f"{self.path}/{name}", ignoreNullFields=False)


def _build_metric_by_dimension(
    df: DataFrame, metric: str, dimension: str, value_col: str
) -> DataFrame:
    """Build one metric row per input row from the given dimension and value columns."""
    entry = _build_metric_struct(
        metric, dimension=F.col(dimension), count=F.col(value_col)
    )
    return df.select(entry.alias("entry")).select("entry.*")


def _unpivot_metrics(stats: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into metrics named after its columns.

    Map columns produce one dimension per key. Null sums from empty inputs are reported as 0.
    """

    def build_entries(name: str, dtype: str) -> Column:
        if dtype.startswith("map"):
            return F.transform(
                F.map_entries(name),
                lambda item: _build_metric_struct(name, item.key, item.value),
            )
        if dtype == "bigint":
            return F.array(_build_metric_struct(name, count=F.coalesce(name, F.lit(0))))
        return F.array(_build_metric_struct(name, text=F.col(name)))

    return stats.select(
        F.inline(F.concat(*[build_entries(*column) for column in stats.dtypes]))
    )


def _build_metric_struct(
    metric: str,
    dimension: Column | str = "",
    count: Column | None = None,
    text: Column | None = None,
) -> Column:
    fields = map(F.lit, (metric, dimension, count, text))
    return F.struct(*fields).cast(f"STRUCT<{_METRIC_FIELDS}>")
