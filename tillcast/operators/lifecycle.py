"""Lifecycle features: first and last sales, ages, dormancy and new-item counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillcast import defaults as D
from tillcast.functions.calendar import month_end, month_start, period_month, season_index
from tillcast.operators.cells import CELL, PERIOD, pair_window

NO_SALE_DAYS = 9999


def periods_through_forecast(sales: DataFrame) -> DataFrame:
    """Every period from the first to the one after the last sales."""
    return sales.agg(F.max(PERIOD).cast("int").alias("last")).select(
        F.explode(F.sequence(F.lit(0), F.col("last") + 1)).alias(PERIOD))


def month_bounds(periods: DataFrame, origin_year: int = D.ORIGIN_YEAR) -> DataFrame:
    """First and last day, length, calendar month and season index of each period."""
    p = F.col(PERIOD)
    return (periods
            .select(PERIOD, month_start(p, origin_year).alias("month_start"),
                    month_end(p, origin_year).alias("month_end"))
            .select(PERIOD, "month_start", "month_end",
                    (F.datediff("month_end", "month_start") + 1).cast("int").alias("month_days"),
                    period_month(p).alias("month"), season_index(p).alias("seasonal")))


def first_sale_dates(cells: DataFrame, pairs: bool = True) -> DataFrame:
    """Earliest clean sale date per shop, per item and, with ``pairs``, per shop-item pair.

    One grouping-sets aggregate over the cell table; ``grouping_id`` names the level.
    """
    g = (cells.groupingSets([["shop_id"], ["item_id"], *[["shop_id", "item_id"]] * pairs], "shop_id", "item_id")
         .agg(F.min("first_date").alias("first_date"), F.grouping_id("shop_id", "item_id").alias("_g")))
    level = F.when(F.col("_g") == 1, "shop").when(F.col("_g") == 2, "item").otherwise("shop_item")
    return g.select(level.alias("level"), "shop_id", "item_id", "first_date")


def first_seen_period(cells: DataFrame, requests: DataFrame, items: DataFrame,
                      horizon: int = D.HORIZON_PERIOD, pairs: bool = True) -> DataFrame:
    """First period of each item, shop, shop-category and, with ``pairs``, shop-item pair, requests
    counted as rows of the horizon period."""
    seen = cells.select("shop_id", "item_id", PERIOD).unionByName(
        requests.select("shop_id", "item_id", F.lit(horizon).cast("int").alias(PERIOD)))
    seen = seen.join(items.select("item_id", "item_category_id"), "item_id", "left")
    g = (seen.groupingSets([["item_id"], ["shop_id"], *[["shop_id", "item_id"]] * pairs, ["shop_id", "item_category_id"]],
                           "shop_id", "item_id", "item_category_id")
         .agg(F.min(PERIOD).alias("first_period"),
              F.grouping_id("shop_id", "item_id", "item_category_id").alias("_g")))
    # grouping_id bits: shop_id=4, item_id=2, item_category_id=1 (set bit = aggregated away)
    level = (F.when(F.col("_g") == 5, "item").when(F.col("_g") == 3, "shop")
             .when(F.col("_g") == 1, "shop_item").otherwise("shop_cat"))
    out = g.select(level.alias("level"), "shop_id", "item_id", "item_category_id",
                   F.col("first_period").cast("int"))
    return out.filter(~((F.col("level") == "shop_cat") & F.col("item_category_id").isNull()))


def months_since_first(grid: DataFrame, first_seen: DataFrame, items: DataFrame) -> DataFrame:
    """Months since the cell's item, shop and shop-category first appeared, floored at -1;
    a shop-category never seen, or an uncatalogued item, gives 0."""
    fi = first_seen.filter(F.col("level") == "item").select("item_id", F.col("first_period").alias("_fi"))
    fs = first_seen.filter(F.col("level") == "shop").select("shop_id", F.col("first_period").alias("_fs"))
    fc = first_seen.filter(F.col("level") == "shop_cat").select(
        "shop_id", "item_category_id", F.col("first_period").alias("_fc"))
    t = F.col(PERIOD)
    df = (grid.join(items.select("item_id", "item_category_id"), "item_id", "left")
          .join(fi, "item_id", "left").join(F.broadcast(fs), "shop_id", "left")
          .join(fc, ["shop_id", "item_category_id"], "left"))

    def since(first):
        d = t - F.col(first)
        return F.when(d < -1, F.lit(-1)).otherwise(d)

    return df.select(*CELL, since("_fi").cast("int").alias("item_months"),
                     since("_fs").cast("int").alias("shop_months"),
                     F.coalesce(since("_fc"), F.lit(0)).cast("int").alias("shopcat_months"))


def days_since_first(grid: DataFrame, first_dates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Days from the first sale of the shop, item and pair to the month start.

    Null or negative becomes 0; for item and pair a 0 then becomes 9999 (never sold
    before this month), while the shop keeps 0.
    """
    fs = first_dates.filter(F.col("level") == "shop").select("shop_id", F.col("first_date").alias("_fs"))
    fi = first_dates.filter(F.col("level") == "item").select("item_id", F.col("first_date").alias("_fi"))
    fp = first_dates.filter(F.col("level") == "shop_item").select("shop_id", "item_id", F.col("first_date").alias("_fp"))
    df = (grid.join(F.broadcast(bounds.select(PERIOD, "month_start")), PERIOD, "left")
          .join(F.broadcast(fs), "shop_id", "left").join(fi, "item_id", "left")
          .join(fp, ["shop_id", "item_id"], "left"))

    def days(c):
        d = F.datediff("month_start", c)
        return F.when(d.isNull() | (d < 0), F.lit(0)).otherwise(d)

    def sale_days(c):
        d = days(c)
        return F.when(d == 0, F.lit(NO_SALE_DAYS)).otherwise(d)

    return df.select(*CELL, days("_fs").cast("int").alias("shop_days"),
                     sale_days("_fi").cast("int").alias("item_days"),
                     sale_days("_fp").cast("int").alias("shop_item_days"))


def item_first_facts(first_seen: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Per item: ``_fi``, the first period it was seen (requests counted), and ``_fid``,
    its first sale date."""
    fi = first_seen.filter(F.col("level") == "item").select("item_id", F.col("first_period").alias("_fi"))
    fid = first_dates.filter(F.col("level") == "item").select("item_id", F.col("first_date").alias("_fid"))
    return fi.join(fid, "item_id", "full")


def attach_lifecycle(panel: DataFrame, first_seen: DataFrame, first_dates: DataFrame, bounds: DataFrame,
                     pair_first_date: str = "_pair_first_date") -> DataFrame:
    """The columns of ``months_since_first``, ``days_since_first`` and ``new_item_counts``
    added to a grid panel that carries ``item_category_id`` and the pair's first sale date.

    Same values as joining those three grid-sized tables back, but the panel meets only one
    item-keyed table; shop, shop-category and per-period facts are bounded by the fixed
    dimensions and broadcast. When the panel already carries ``item_first_facts`` (joined
    along with another item-keyed table), that join is skipped.
    """
    t = F.col(PERIOD)
    shop_facts = (first_seen.filter(F.col("level") == "shop").select("shop_id", F.col("first_period").alias("_fs"))
                  .join(first_dates.filter(F.col("level") == "shop")
                        .select("shop_id", F.col("first_date").alias("_fsd")), "shop_id", "full"))
    shopcat = first_seen.filter(F.col("level") == "shop_cat").select(
        "shop_id", "item_category_id", F.col("first_period").alias("_fc"))
    if "_fi" not in panel.columns:
        panel = panel.join(item_first_facts(first_seen, first_dates), "item_id", "left")
    df = (panel.join(F.broadcast(shop_facts), "shop_id", "left")
          .join(F.broadcast(shopcat), ["shop_id", "item_category_id"], "left")
          .join(F.broadcast(bounds.select(PERIOD, F.col("month_start").alias("_ms"))), PERIOD, "left"))

    def since(first):
        d = t - F.col(first)
        return F.when(d < -1, F.lit(-1)).otherwise(d)

    def days(c):
        d = F.datediff("_ms", c)
        return F.when(d.isNull() | (d < 0), F.lit(0)).otherwise(d)

    def sale_days(c):
        d = days(c)
        return F.when(d == 0, F.lit(NO_SALE_DAYS)).otherwise(d)

    return df.withColumns({
        "item_months": since("_fi").cast("int"),
        "shop_months": since("_fs").cast("int"),
        "shopcat_months": F.coalesce(since("_fc"), F.lit(0)).cast("int"),
        "shop_days": days("_fsd").cast("int"),
        "item_days": sale_days("_fid").cast("int"),
        "shop_item_days": sale_days(pair_first_date).cast("int"),
        "_is_new": F.coalesce(F.col("_fi") == t, F.lit(False)),
    }).drop("_fi", "_fid", "_fs", "_fsd", "_fc", "_ms")


def attach_new_item_counts(panel: DataFrame, first_seen: DataFrame, items: DataFrame,
                           flag: str = "_is_new") -> DataFrame:
    """``new_items_month`` and ``new_items_cat_month`` for a panel whose ``flag`` column
    marks cells of items first seen in that period; the counts per period and per period
    and category are bounded by periods x categories and broadcast."""
    fi = first_seen.filter(F.col("level") == "item").select("item_id", F.col("first_period").alias(PERIOD))
    new = fi.join(items.select("item_id", "item_category_id"), "item_id", "left")
    per_month = new.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("_n"))
    per_cat = (new.where(F.col("item_category_id").isNotNull())
               .groupBy(PERIOD, "item_category_id").agg(F.count(F.lit(1)).alias("_nc")))
    df = (panel.join(F.broadcast(per_month), PERIOD, "left")
          .join(F.broadcast(per_cat), [PERIOD, "item_category_id"], "left"))
    is_new = F.col(flag)
    return df.withColumns({
        "new_items_month": F.when(is_new, F.col("_n")).otherwise(0).cast("long"),
        "new_items_cat_month": F.when(is_new, F.coalesce("_nc", F.lit(0))).otherwise(0).cast("long"),
    }).drop("_n", "_nc", flag)


def days_since_last_sale(grid: DataFrame, cells: DataFrame, bounds: DataFrame,
                         max_gap: int = 2000) -> DataFrame:
    """Days from the pair's latest clean sale in a strictly earlier period to the month start.

    An as-of lookup written as one range-frame window over the pair's series (frame ends
    one calendar month back, so the current month never counts); 9999 when there is none
    or the gap exceeds ``max_gap`` days.
    """
    df = grid.join(cells.select(*CELL, "last_date"), CELL, "left")
    prior = F.max("last_date").over(pair_window().rangeBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_prior", prior).join(F.broadcast(bounds.select(PERIOD, "month_start")), PERIOD, "left")
    gap = F.datediff("month_start", "_prior")
    return df.select(*CELL, F.when(gap.isNull() | (gap > max_gap), F.lit(NO_SALE_DAYS))
                     .otherwise(gap).cast("int").alias("last_sale_days"))


def daily_rate(panel: DataFrame, first_dates: DataFrame, bounds: DataFrame) -> DataFrame:
    """``item_cnt_day_avg``: units over the days the cell could sell, the least of month
    length, shop age and item age, ages counted to the month end inclusive; 0 without units."""
    fs = first_dates.filter(F.col("level") == "shop").select("shop_id", F.col("first_date").alias("_fs"))
    fi = first_dates.filter(F.col("level") == "item").select("item_id", F.col("first_date").alias("_fi"))
    df = (panel.join(F.broadcast(bounds.select(PERIOD, "month_end", "month_days")), PERIOD, "left")
          .join(F.broadcast(fs), "shop_id", "left").join(fi, "item_id", "left"))
    days = F.least(F.col("month_days"), F.datediff("month_end", "_fs") + 1, F.datediff("month_end", "_fi") + 1)
    rate = F.when(F.col("target") == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("target"), days.cast("double")), F.lit(0.0)))
    return df.select(*[c for c in panel.columns], rate.alias("item_cnt_day_avg"))


def item_activity(cells: DataFrame) -> DataFrame:
    """Distinct (item_id, period) pairs with clean sales."""
    return cells.select("item_id", PERIOD).distinct()


def dormant_items(cells: DataFrame, as_of=range(28, D.HORIZON_PERIOD + 1),
                  lookback: int = D.DORMANT_LOOKBACK) -> DataFrame:
    """Items that sold before ``t`` but had no clean row in ``[t - lookback, t - 1]``.

    Each selling (item, period) is exploded into the as-of periods it keeps alive, so no
    item is compared with every as-of period by a cross join.
    """
    lo, hi = min(as_of), max(as_of)
    act = item_activity(cells)
    t = F.col("as_of")
    recent = (act.select("item_id", F.explode(F.sequence(F.col(PERIOD) + 1, F.col(PERIOD) + lookback)).alias("as_of"))
              .filter(t.between(lo, hi)).distinct())
    first = act.groupBy("item_id").agg(F.min(PERIOD).alias("_first"))
    start = F.greatest(F.col("_first") + 1, F.lit(lo))
    ever = (first.filter(start <= hi)
            .select("item_id", F.explode(F.sequence(start, F.lit(hi))).alias("as_of")))
    return (ever.join(recent, ["item_id", "as_of"], "left_anti")
            .select(F.col("as_of").cast("int"), "item_id"))


def dormant_at(cells: DataFrame, as_of: int, lookback: int) -> DataFrame:
    """Items dormant at one period."""
    return dormant_items(cells, [as_of], lookback).select("item_id")


def catalog_lifecycle(cells: DataFrame, items: DataFrame, requests: DataFrame,
                      dormant_before: int = 28) -> DataFrame:
    """Selling life of every catalogue item and its status at the forecast."""
    life = cells.groupBy("item_id").agg(
        F.min(PERIOD).alias("first_period"), F.max(PERIOD).alias("last_period"),
        F.count_distinct(PERIOD).alias("months_sold"), F.sum("target").alias("units"))
    req = requests.select("item_id").distinct().withColumn("requested", F.lit(True))
    df = items.select("item_id").join(life, "item_id", "left").join(req, "item_id", "left")
    status = (F.when(F.col("first_period").isNull(), "never_sold")
              .when(F.col("last_period") < dormant_before, "dormant").otherwise("active"))
    return df.select("item_id", F.col("first_period").cast("int"), F.col("last_period").cast("int"),
                     F.coalesce("months_sold", F.lit(0)).cast("long").alias("months_sold"),
                     F.coalesce("units", F.lit(0.0)).cast("double").alias("units"),
                     F.coalesce("requested", F.lit(False)).alias("requested"), status.alias("status"))


def grid_items(grid: DataFrame) -> DataFrame:
    """Distinct (period, item) of the grid: the month's assortment."""
    return grid.select(PERIOD, "item_id").distinct()


def assortment_counts(grid: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct items per period overall and per category, with the category's share."""
    gi = grid_items(grid).join(items.select("item_id", "item_category_id"), "item_id", "left")
    g = (gi.groupingSets([[PERIOD], [PERIOD, "item_category_id"]], PERIOD, "item_category_id")
         .agg(F.count(F.lit(1)).alias("unique_items"), F.grouping_id().alias("_g")))
    g = g.filter((F.col("_g") == 1) | F.col("item_category_id").isNotNull())
    totals = g.filter(F.col("_g") == 1).select(PERIOD, F.col("unique_items").alias("_all"))
    return (g.join(F.broadcast(totals), PERIOD)
            .select(F.when(F.col("_g") == 1, "all").otherwise("cat").alias("level"),
                    F.col("item_category_id").cast("string").alias("level_key"), F.col(PERIOD).cast("int"),
                    F.col("unique_items").cast("long"),
                    F.when(F.col("_g") == 1, F.lit(1.0)).otherwise(F.col("unique_items") / F.col("_all")).alias("cat_share")))


def new_item_counts(grid: DataFrame, first_seen: DataFrame, items: DataFrame) -> DataFrame:
    """For cells of items first seen in that period, the number of new items that period
    overall and in the item's category; other cells get 0."""
    fi = first_seen.filter(F.col("level") == "item").select("item_id", F.col("first_period").alias(PERIOD))
    new = fi.join(items.select("item_id", "item_category_id"), "item_id", "left")
    per_month = new.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("_n"))
    per_cat = (new.where(F.col("item_category_id").isNotNull())
               .groupBy(PERIOD, "item_category_id").agg(F.count(F.lit(1)).alias("_nc")))
    df = (grid.join(new.withColumn("_new", F.lit(True)), ["item_id", PERIOD], "left")
          .join(per_month, PERIOD, "left").join(per_cat, [PERIOD, "item_category_id"], "left"))
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    return df.select(*CELL, F.when(is_new, F.col("_n")).otherwise(0).cast("long").alias("new_items_month"),
                     F.when(is_new, F.coalesce("_nc", F.lit(0))).otherwise(0).cast("long").alias("new_items_cat_month"))
