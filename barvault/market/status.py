"""Risk warnings (ST) and suspensions, derived from the daily flags on bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.bars import daily_return
from barvault.operators.runs import runs_by_label


def st_periods(bars: DataFrame) -> DataFrame:
    """Return each stock's risk-warning periods. Only a bar without the ST flag ends a period."""
    st_label = F.when(F.col("is_st"), True)
    return runs_by_label(bars, ["symbol"], st_label, "event_date").drop("label")


def suspensions(bars: DataFrame) -> DataFrame:
    """Return one row for each day on which a stock was suspended."""
    suspended = bars.filter(~F.col("is_trading"))
    return suspended.select("symbol", "event_date", "publish_date", "ingested_at")


def suspension_periods(bars: DataFrame) -> DataFrame:
    """Merge consecutive suspended days into periods, with the resumption bar's date and return."""
    window = Window.partitionBy("symbol").orderBy("event_date")
    resume_cols = {
        "resume_date": F.lead("event_date").over(window),
        "resume_ret": F.lead(daily_return()).over(window),
    }
    resume_aggs = [F.max_by(name, "event_date").alias(name) for name in resume_cols]
    suspension_label = F.when(~F.col("is_trading"), True)
    bars_with_next = bars.withColumns(resume_cols)
    periods = runs_by_label(
        bars_with_next, ["symbol"], suspension_label, "event_date", *resume_aggs
    )
    return periods.drop("label")
