"""How listings developed: their versions over time, and stock day by day.

A listing can have any number of rows. Its dates are cut into days; windows run
over the rows of one day, or over one row for each day, so no task holds a
listing's whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.convert import to_date_strict, truncate_to_int
from shelfline.operators.dedup import latest_per_key
from shelfline.schema import CHANNELS, FEED_COLUMNS, KEY_COLUMNS

_OTHERS = [c for c in FEED_COLUMNS if c not in KEY_COLUMNS and c != "create_date"]
_DATE_HOUR = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}-([01][0-9]|2[0-3])\z"


def listing_versions(valid: DataFrame) -> DataFrame:
    """One row per version of a listing: a run of rows, by create date text, that
    agree in every column but the date.

    ``version`` counts from 1; ``create_date`` is the listing's first date,
    ``update_date`` the version's and ``replaced_date`` that of the next version,
    NULL for the last. Of rows with the same date only the greatest by the other
    columns counts. NULL is the lowest date."""
    # A listing's day is one column, a struct and so never NULL: windows and join then
    # share one dealing out of the rows.
    rows = valid.select(*KEY_COLUMNS, "create_date", F.struct(*_OTHERS).alias("__row")).groupBy(
        *KEY_COLUMNS, "create_date").agg(F.max("__row").alias("__row")).select(
        F.struct(*KEY_COLUMNS, F.substring("create_date", 1, 10).alias("__date")).alias("__day"), "create_date", "__row")
    day = Window.partitionBy("__day").orderBy(F.col("create_date").asc_nulls_first())
    # Rows like the one before them go. Of those left, only a day's first can't tell whether it starts a version.
    rows = rows.withColumn("__same", F.col("__row").eqNullSafe(F.lag("__row").over(day))).where(~F.col("__same")).select(
        "__day", "create_date", "__row", F.row_number().over(day).alias("__no"),
        F.lead(F.struct("create_date")).over(day).alias("__until"))

    dated = F.struct("create_date", "__row")
    days = rows.groupBy("__day").agg(
        F.min(dated).alias("__from"), F.max(dated).alias("__to"), F.max("__no").alias("__rows"), F.min("__until").alias("__next"))
    of_listing = Window.partitionBy(*KEY_COLUMNS).orderBy(F.col("__date").asc_nulls_first())
    goes_on = F.lag(F.lit(True), 1, False).over(of_listing) & F.col("__from.__row").eqNullSafe(F.lag("__to.__row").over(of_listing))
    days = days.select("__day.*", "__from", "__to", "__rows", "__next").withColumn("__starts", (~goes_on).cast("int"))
    first_start = F.when(F.col("__starts") == 1, F.struct("__from.create_date")).otherwise(F.col("__next"))
    before = of_listing.rowsBetween(Window.unboundedPreceding, -1)
    after = of_listing.rowsBetween(1, Window.unboundedFollowing)
    days = days.select(
        F.struct(*KEY_COLUMNS, "__date").alias("__day"), "__starts",
        F.first("__from.create_date").over(of_listing).alias("__created"),
        F.coalesce(F.sum(F.col("__rows") - 1 + F.col("__starts")).over(before), F.lit(0)).alias("__versions"),
        F.first(first_start, ignorenulls=True).over(after).alias("__later"))

    started = rows.join(days, "__day").where((F.col("__no") > 1) | (F.col("__starts") == 1))
    return started.select(
        *(f"__day.{k}" for k in KEY_COLUMNS),
        (F.col("__versions") + F.col("__no") - 1 + F.col("__starts")).cast("int").alias("version"),
        *(F.col("__created").alias(c) if c == "create_date" else F.col(f"__row.{c}").alias(c)
          for c in FEED_COLUMNS if c not in KEY_COLUMNS),
        F.col("create_date").alias("update_date"),
        F.coalesce("__until", "__later")["create_date"].alias("replaced_date"))


def daily_stock(valid: DataFrame) -> DataFrame:
    """Per day with any row and per channel: ``listings`` whose latest row up to
    then names the channel, and ``total_onhand``, their stock.

    Rows count whose create date is a real date and hour. A listing that changes
    leaves one channel and enters another, so days hold only changes, and running
    sums over them give each day's state. Stock that is no integer counts as 0."""
    dated = valid.where(F.col("create_date").rlike(_DATE_HOUR)).withColumn("day", to_date_strict("create_date")).where(
        F.col("day").isNotNull())
    latest = latest_per_key(dated, [*KEY_COLUMNS, "day"]).select(
        *KEY_COLUMNS, "day", "selling_channel",
        F.coalesce(truncate_to_int("onhand_quantity"), F.lit(0)).cast("long").alias("onhand"))
    listing = Window.partitionBy(*KEY_COLUMNS).orderBy("day")
    changes = latest.select("day", "selling_channel", "onhand", F.lag("selling_channel").over(listing).alias("__left"),
                            F.lag("onhand").over(listing).alias("__gone"))

    def change(channel: str, now: Column, gone: Column) -> Column:
        return F.sum(F.when(F.col("selling_channel") == channel, now).otherwise(0)
                     - F.when(F.col("__left") == channel, gone).otherwise(0))

    # One row a day and channel is left: the windows below are short.
    by_day = changes.groupBy("day").agg(F.array(*(F.struct(
        F.lit(c).alias("selling_channel"), change(c, F.lit(1), F.lit(1)).alias("listings"),
        change(c, F.col("onhand"), F.col("__gone")).alias("onhand")) for c in CHANNELS)).alias("__channels"))
    so_far = Window.partitionBy("selling_channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select("day", F.inline("__channels")).select(
        "day", "selling_channel", F.sum("listings").over(so_far).alias("listings"),
        F.sum("onhand").over(so_far).alias("total_onhand"))
