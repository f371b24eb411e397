"""Finding stored bars that the vendor's downloads contradict or lack.

The regular ingest fetches a week back, so it never sees older revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.versions import KEY

#: Values that must agree; the adjusted close changes with every dividend.
COMPARED = ("open", "high", "low", "close", "volume")


def disagreements(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per symbol and day on which valid ``feed`` bars and ``stored`` bars disagree.

    ``issue`` is not_stored, not_in_feed or differs: no feed bar of the day
    equals the stored one.  Only symbols on both sides count, from the first
    feed bar to the last day that both sides reach; later days are merely not
    ingested yet.  A day may have several feed bars, from several downloads.
    """
    values = F.struct(*COMPARED)
    held = stored.select(*KEY, values.alias("stored"))
    fed = feed.select(*KEY, values.alias("fed")).join(held, list(KEY), "left").groupBy(*KEY).agg(
        F.max("fed.close").alias("feed_close"), F.max(F.coalesce(F.col("fed") == F.col("stored"), F.lit(False))).alias("same"))
    spans = feed.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last")).join(
        stored.groupBy("symbol").agg(F.max("date").alias("stored_last")), "symbol")
    issue = (F.when(F.col("stored").isNull(), "not_stored").when(F.col("same").isNull(), "not_in_feed")
             .when(~F.col("same"), "differs"))
    return (held.join(fed, list(KEY), "full_outer").join(spans, "symbol")
            .filter(F.col("date").between(F.col("first"), F.least("last", "stored_last")))
            .select(*KEY, issue.alias("issue"), F.col("stored.close").alias("stored_close"), "feed_close")
            .filter("issue is not null"))


def refetch_days(issues: DataFrame) -> DataFrame:
    """Per symbol, the earliest day that disagrees: fetch again from there."""
    return issues.groupBy("symbol").agg(F.min("date").alias("fetch_start"))
