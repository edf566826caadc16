"""Derived series that are updated incrementally and restated when late versions arrive.

Daily tables are partitioned by year and symbol hash, and other tables by symbol hash alone. A
micro-batch reads and writes only the partitions affected by its stocks and dates. See
`SymbolBuckets` for how to choose `buckets`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barvault.market.prices import back_adjusted
from barvault.market.status import st_periods
from barvault.operators.joins import splittable_join
from barvault.operators.versions import latest
from barvault.scratch import materialized
from barvault.streaming.base import KeyedTable, StreamJob
from barvault.streaming.buckets import SymbolBuckets
from barvault.tables import BARS, FACTORS

_VERSION_KEY = [*BARS.key, "ingested_at"]
_VERSION_KEY_SCHEMA = "symbol string, event_date date, ingested_at timestamp_ntz"


class AdjustedCloses(StreamJob):
    """Maintains back-adjusted closes from streams of bar and adjustment factor versions.

    Each micro-batch writes its own bars. It also restates the stored bars of each stock with a
    factor in the batch, from that factor's ex-date onward.
    """

    inputs = (BARS, FACTORS)

    def __init__(self, spark: SparkSession, job_dir: str, buckets: int | None = None):
        super().__init__(spark, job_dir)
        self.buckets = SymbolBuckets(self, buckets)
        symbol_partition = self.buckets.of_symbol()
        daily_partition = self.buckets.of_day()
        factor_schema = f"{_VERSION_KEY_SCHEMA}, back_adj_factor double"
        close_schema = (
            f"{_VERSION_KEY_SCHEMA}, close_price double, factor_date date, "
            "back_adj_factor double, close_hfq double"
        )
        self.factors = KeyedTable(
            self, "factors", factor_schema, BARS.key, ["ingested_at"], symbol_partition
        )
        self.closes = KeyedTable(
            self, "closes", close_schema, BARS.key, ["ingested_at"], daily_partition
        )

    def writer(self, bars_df: DataFrame, factors_df: DataFrame) -> DataStreamWriter:
        tagged_bars_df = bars_df.select(
            *_VERSION_KEY, "close_price", F.lit(False).alias("is_factor")
        )
        tagged_factors_df = factors_df.select(
            *_VERSION_KEY, "back_adj_factor", F.lit(True).alias("is_factor")
        )
        combined_df = tagged_bars_df.unionByName(
            tagged_factors_df, allowMissingColumns=True
        )
        return combined_df.writeStream.foreachBatch(self.restate)

    def result(self) -> DataFrame:
        return self.closes.current().drop("ingested_at")

    def restate(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of bars and factors, restating the affected closes."""
        first_ex_date = F.min(F.when(F.col("is_factor"), F.col("event_date"))).alias(
            "since"
        )
        with materialized(batch_df.groupBy("symbol").agg(first_ex_date)) as stocks_df:
            first_years = self.buckets.first_years(stocks_df)
            if any(year is not None for year in first_years.values()):
                new_factors_df = batch_df.filter("is_factor").select(
                    *_VERSION_KEY, "back_adj_factor"
                )
                self.factors.update(latest(new_factors_df, BARS.key), batch_id)
            factor_updates_df = self.factors.updates(first_years.__contains__)
            factors_df = self.factors.current(
                splittable_join(factor_updates_df, stocks_df, ["symbol"], "semi")
            )

            affected_df = _filter_since(
                self.closes.updates(self.buckets.reached(first_years)), stocks_df
            )
            new_bars_df = batch_df.filter(~F.col("is_factor")).select(
                *_VERSION_KEY, "close_price"
            )
            bars_df = latest(
                new_bars_df.union(affected_df.select(*new_bars_df.columns)), BARS.key
            )
            self.closes.update(back_adjusted(bars_df, factors_df), batch_id)


class StPeriods(StreamJob):
    """Maintains ST (risk-warning) periods from a stream of bar versions.

    A correction can extend, split, merge or remove periods, so each stock's periods are stored in
    a single row. A micro-batch replaces that row if it contains an ST bar or a bar dated on or
    before the end of the last period. Periods are recomputed from the latest one that starts on
    or before the stock's earliest date in the batch.
    """

    inputs = (BARS,)

    def __init__(self, spark: SparkSession, job_dir: str, buckets: int | None = None):
        super().__init__(spark, job_dir)
        self.buckets = SymbolBuckets(self, buckets)
        symbol_partition = self.buckets.of_symbol()
        daily_partition = self.buckets.of_day()
        flag_schema = f"{_VERSION_KEY_SCHEMA}, is_st boolean"
        period_type = "struct<start_date date, end_date date, n_days bigint>"
        periods_schema = f"symbol string, periods array<{period_type}>"
        self.flags = KeyedTable(
            self, "flags", flag_schema, BARS.key, ["ingested_at"], daily_partition
        )
        self.stocks = KeyedTable(
            self, "periods", periods_schema, ["symbol"], part=symbol_partition
        )

    def writer(self, bars_df: DataFrame) -> DataStreamWriter:
        return bars_df.select(*_VERSION_KEY, "is_st").writeStream.foreachBatch(
            self.restate
        )

    def result(self) -> DataFrame:
        return self.stocks.current().select("symbol", F.inline("periods"))

    def restate(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of ST flags and recompute the affected periods."""
        self.flags.update(latest(batch_df, BARS.key), batch_id)
        with materialized(self._affected(batch_df)) as affected_df:
            flag_updates_df = self.flags.updates(
                self.buckets.reached(self.buckets.first_years(affected_df))
            )
            flags_df = self.flags.current(_filter_since(flag_updates_df, affected_df))
            # The collected list is bounded: a stock has fewer periods than calendar days.
            period_list = F.collect_list(
                F.struct("start_date", "end_date", "n_days")
            ).alias("found")
            recomputed_df = st_periods(flags_df).groupBy("symbol").agg(period_list)
            periods = F.flatten(F.array_compact(F.array("settled", "found"))).alias(
                "periods"
            )
            restated_df = affected_df.join(recomputed_df, "symbol", "left").select(
                "symbol", periods
            )
            self.stocks.update(restated_df, batch_id)

    def _affected(self, batch_df: DataFrame) -> DataFrame:
        """Return stocks to restate, with the start date (`since`) and prior periods (`settled`)."""
        buckets_df = batch_df.select(self.buckets.of_symbol()).distinct()
        buckets = {bucket for (bucket,) in buckets_df.collect()}
        stored_df = self.stocks.current(self.stocks.updates(buckets.__contains__))
        batch_summary_df = batch_df.groupBy("symbol").agg(
            F.bool_or("is_st").alias("has_warning"),
            F.min("event_date").alias("first_day"),
        )
        may_affect_periods = F.col("first_day") <= F.array_max("periods.end_date")
        prior_starts = F.filter(
            "periods.start_date", lambda start: start <= F.col("first_day")
        )
        unchanged_periods = F.filter(
            "periods", lambda period: period["start_date"] < F.col("since")
        )
        return (
            batch_summary_df.join(stored_df, "symbol", "left")
            .filter(F.col("has_warning") | may_affect_periods)
            .withColumn("since", F.coalesce(F.array_max(prior_starts), "first_day"))
            .select("symbol", "since", unchanged_periods.alias("settled"))
        )


def _filter_since(daily_df: DataFrame, stocks_df: DataFrame) -> DataFrame:
    """Return the daily rows for each stock in `stocks_df`, on or after its `since` date."""
    return splittable_join(
        daily_df, stocks_df, ["symbol"], "semi", F.expr("event_date >= since")
    )
