"""What customers buy together and in which order, beyond pairs: frequent album sets and genre paths."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_dir
from cadenza.sources.store import Store


def _share_of(count: int, total: int) -> float:
    """The least share of ``total`` that only ``count`` or more reach, safe from rounding."""
    return min(1.0, max(0.0, (count - 0.5) / total))


def cross_sell_rules(store: Store, min_baskets: int = 20) -> DataFrame:
    """For every three or more albums bought together ``min_baskets`` times: each album, offered to buyers of the others.

    A basket is an invoice; what it holds of one album counts once.  Pairs are
    counted first.  An album of a frequent set is in a frequent pair with each
    of the others, so baskets keep only albums with two such partners in them.
    Most baskets then drop out, and parallel FP-growth searches the rest.
    """
    store = store.distinct()
    spark = store.lines.sparkSession
    shared_dir(spark)
    albums = store.tracks.where(F.col("album_id").isNotNull()).select("track_id", "album_id")
    baskets = (
        store.lines.select("invoice_id", "track_id").join(albums, "track_id")
        .groupBy("invoice_id").agg(F.collect_set("album_id").alias("albums"))
        .select(F.monotonically_increasing_id().alias("basket"), F.sort_array("albums").alias("albums")).checkpoint()
    )
    total = baskets.count()
    pairs = (
        baskets.select("basket", "albums", F.posexplode("albums").alias("at", "first"))
        .select("basket", "first", F.explode(F.slice("albums", F.col("at") + 2, F.size("albums"))).alias("second"))
    )
    frequent = pairs.groupBy("first", "second").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets).checkpoint()
    promising = (
        pairs.join(frequent, ["first", "second"], "left_semi")
        .select("basket", F.explode(F.array("first", "second")).alias("album"))
        .groupBy("basket", "album").agg(F.count("*").alias("partners")).where("partners >= 2")
        .groupBy("basket").agg(F.collect_list("album").alias("albums")).where(F.size("albums") >= 3)
        .select("albums").checkpoint()
    )
    searched = promising.count()
    if searched == 0:
        schema = "with_albums string, offered_album_id bigint, baskets bigint, confidence double, lift double"
        return spark.createDataFrame([], schema)
    model = FPGrowth(itemsCol="albums", minSupport=_share_of(min_baskets, searched)).fit(promising)
    sets = (
        model.freqItemsets.where((F.size("items") >= 3) & (F.col("freq") >= min_baskets))
        .select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets")).checkpoint()
    )
    offers = sets.select("items", "baskets", F.explode("items").alias("offered_album_id")).select(
        F.array_remove("items", F.col("offered_album_id")).alias("others"), "offered_album_id", "baskets"
    )
    others = sets.union(frequent.select(F.array("first", "second"), "n")).toDF("others", "having_others")
    buyers = baskets.select(F.explode("albums").alias("offered_album_id")).groupBy("offered_album_id").agg(F.count("*").alias("buyers"))
    confidence = F.col("baskets") / F.col("having_others")
    return offers.join(others, "others").join(buyers, "offered_album_id").select(
        F.array_join("others", ",").alias("with_albums"), "offered_album_id", "baskets",
        confidence.alias("confidence"), (confidence / (F.col("buyers") / total)).alias("lift"),
    )


def genre_purchase_paths(store: Store, min_customers: int = 20, min_share: float = 0.05) -> DataFrame:
    """Orders in which at least ``min_customers`` and ``min_share`` of all customers took up two or more genres.

    A customer takes up a genre with the first purchase of it; genres of the
    same moment have no order.  ``order_share`` tells how many of those who took up all
    genres of a path did so in its order.
    """
    store = store.distinct()
    spark = store.lines.sparkSession
    shared_dir(spark)
    genres = store["genre"].select("genre_id", "name")
    # Lines of a customer and track shrink to one row before the catalogue is joined.
    first_of_track = (
        store.lines.select("invoice_id", "track_id")
        .join(store.invoices.select("invoice_id", "customer_id", "invoice_date"), "invoice_id")
        .groupBy("customer_id", "track_id").agg(F.min("invoice_date").alias("at"))
    )
    taken_up = (
        first_of_track.join(store.tracks.select("track_id", "genre_id"), "track_id").join(genres.select("genre_id"), "genre_id")
        .groupBy("customer_id", "genre_id").agg(F.min("at").alias("at"))
    )
    histories = (
        taken_up.groupBy("customer_id", "at").agg(F.sort_array(F.collect_list("genre_id")).alias("together"))
        .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("at", "together")))["together"].alias("sequence"))
        .select("sequence").checkpoint()
    )
    total = histories.count()
    columns = "path string, genre_names string, customers bigint, share double, order_share double"
    if total == 0:
        return spark.createDataFrame([], columns)
    least = max(min_customers, math.ceil(Fraction(str(min_share)) * total))
    search = PrefixSpan(minSupport=_share_of(least, total), maxPatternLength=max(2, genres.count()))
    found = search.findFrequentSequentialPatterns(histories)
    one_by_one = (F.size("sequence") >= 2) & F.forall("sequence", lambda step: F.size(step) == 1)
    paths = found.where(one_by_one).select(F.flatten("sequence").alias("steps"), F.col("freq").alias("customers")).checkpoint()

    # Customers by the genres they took up, in any order, against each set of genres that some path has.
    owners = histories.groupBy(F.sort_array(F.flatten("sequence")).alias("owned")).agg(F.count("*").alias("n"))
    sets = paths.select(F.sort_array("steps").alias("genres")).distinct().withColumn("first", F.col("genres")[0])
    takers = (
        owners.select("owned", "n", F.explode("owned").alias("first")).join(sets, "first")
        .where(F.size(F.array_intersect("owned", "genres")) == F.size("genres"))
        .groupBy("genres").agg(F.sum("n").alias("takers"))
    )
    names = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda s: s["name"]), " > ")
    named = (
        paths.select("steps", F.posexplode("steps").alias("at", "genre_id")).join(genres, "genre_id")
        .groupBy("steps").agg(names.alias("genre_names"))
    )
    return (
        paths.join(named, "steps").withColumn("genres", F.sort_array("steps")).join(takers, "genres")
        .select(
            F.array_join("steps", ">").alias("path"), "genre_names", "customers",
            (F.col("customers") / total).alias("share"), (F.col("customers") / F.col("takers")).alias("order_share"),
        )
    )
