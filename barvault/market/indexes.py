"""Index membership history, derived from full constituent snapshots.

A constituent row only records that a stock appeared in a snapshot, so these functions accept
either the full version history or the latest view. Dates are the vendor's snapshot dates: changes
are accurate to about a week, which is fine for universes but too coarse for event studies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.market.prices import returns
from barvault.operators.joins import splittable_join
from barvault.operators.runs import group_consecutive


def membership(constituents: DataFrame) -> DataFrame:
    """Return the membership periods `[first_seen, first_absent)` of each stock in each index.

    `first_absent` is null for ongoing periods.
    """
    return _membership_periods(constituents).select(
        "index_code", "symbol", "first_seen", "first_absent"
    )


def changes(constituents: DataFrame) -> DataFrame:
    """Return the additions and removals between consecutive snapshots of each index."""
    event_schema = "STRUCT<event_date: date, change_kind: string, prev_date: date>"
    added = F.struct("first_seen", F.lit("added"), "last_absent").cast(event_schema)
    removed = F.struct("first_absent", F.lit("removed"), "last_seen").cast(event_schema)
    events = _membership_periods(constituents).select(
        "index_code", "symbol", F.inline(F.array(added, removed))
    )
    observed_events = events.dropna(subset=["event_date", "prev_date"])
    return observed_events.select(
        "index_code", "event_date", "symbol", "change_kind", "prev_date"
    )


def current_members(constituents: DataFrame) -> DataFrame:
    """Return the stocks in the latest snapshot of each index."""
    latest_dates = constituents.groupBy("index_code").agg(
        F.max("event_date").alias("event_date")
    )
    members = splittable_join(
        constituents, latest_dates, ["index_code", "event_date"], "semi"
    )
    return members.select("index_code", "symbol").distinct()


def with_index(daily: DataFrame, constituents: DataFrame) -> DataFrame:
    """Join each daily row to every index its stock belonged to on that date, adding `index_code`.

    Including the year in the join key reduces skew from stocks that belong to many indexes. No
    period starts or ends after the last snapshot, so later years are clamped to its year.
    """
    last_year = constituents.agg(F.year(F.max("event_date"))).scalar()
    periods = membership(constituents).withColumn(
        "_until", F.coalesce(F.year("first_absent"), last_year)
    )
    periods_by_year = periods.withColumn(
        "_year", F.explode(F.sequence(F.year("first_seen"), "_until"))
    )
    day = F.col("event_date")
    in_period = (day >= F.col("first_seen")) & F.coalesce(
        day < F.col("first_absent"), F.lit(True)
    )
    return (
        daily.withColumn("_year", F.least(F.year(day), last_year))
        .join(periods_by_year, ["symbol", "_year"])
        .filter(in_period)
        .select("index_code", *daily.columns)
    )


def tradable_universe(adjusted: DataFrame, constituents: DataFrame) -> DataFrame:
    """Return daily index members that traded without a risk warning, free of survivorship bias."""
    tradable = adjusted.filter(F.col("is_trading") & ~F.col("is_st"))
    panel = tradable.select("event_date", "symbol", "close_hfq", "ret", "amount")
    return with_index(panel, constituents)


def equal_weight_returns(bars: DataFrame, constituents: DataFrame) -> DataFrame:
    """Compute each index's mean daily return and compounded level from point-in-time members."""
    member_returns = with_index(
        returns(bars).select("symbol", "event_date", "ret"), constituents
    )
    index_returns = member_returns.groupBy("index_code", "event_date").agg(
        F.count("*").alias("n_members"), F.avg("ret").alias("mean_ret")
    )
    window = Window.partitionBy("index_code").orderBy("event_date")
    return index_returns.withColumn(
        "index_level", F.product(1 + F.col("mean_ret")).over(window)
    )


def _membership_periods(constituents: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots containing a stock, with the adjacent snapshot dates."""
    window = Window.partitionBy("index_code").orderBy("event_date")
    snapshots = constituents.select("index_code", "event_date").distinct()
    numbered = snapshots.withColumns(
        {
            "snapshot_no": F.row_number().over(window),
            "prev_date": F.lag("event_date").over(window),
            "next_date": F.lead("event_date").over(window),
        }
    )
    members = constituents.select("index_code", "event_date", "symbol").distinct()
    # Force a sort-merge join: both sides grow with the table, and member lists compress so well
    # that Spark's file-size estimate would lead it to broadcast millions of rows.
    joined = splittable_join(
        members, numbered.hint("merge"), ["index_code", "event_date"]
    )
    return group_consecutive(joined, ["index_code", "symbol"], "snapshot_no").agg(
        F.min_by("prev_date", "event_date").alias("last_absent"),
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
        F.max_by("next_date", "event_date").alias("first_absent"),
    )
