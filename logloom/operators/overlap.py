"""The most similar sets of each set, exactly, by the share of items in common (Jaccard similarity).

Counting shared items by listing all pairs of sets that have an item costs the square of its number of sets. That is
done for ordinary items only. Busy ones, such as a robot that uses every app, are treated differently: sets with
the same busy items form a class, and classes are compared instead of sets. Where two sets share nothing but busy
items, their similarity only depends on their classes and sizes, so for each number of shared items, only the
smallest sets can be among the most similar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.aggregates import top_n_per_group
from logloom.operators.joins import broadcast_if_few
from logloom.session import shared_dir

#: An item in more sets than this is busy.
BUSY = 200


def most_similar_sets(members: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """For each set its ``k`` most similar others: ``name, rank, other, shared, similarity``.

    ``members`` has ``name, item``; repeated rows count once. Ties are broken by the other's name. Sets that share no
    item with another give no rows.
    """
    shared_dir(members.sparkSession)
    members = members.select("name", "item").distinct().checkpoint()
    busy_items = broadcast_if_few(members.groupBy("item").count().where(F.col("count") > busy).select("item").checkpoint())
    ordinary, rest = members.join(busy_items, "item", "left_anti"), members.join(busy_items, "item", "left_semi")

    # A class is named by digests of its items, so that no set's items are gathered in one place.
    digests = (F.bit_xor(F.xxhash64("item")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("b"))
    classes = rest.groupBy("name").agg(F.struct(*digests).alias("class"))
    sets = members.groupBy("name").agg(F.count("*").alias("size")).join(classes, "name", "left").checkpoint()
    examples = sets.where("class is not null").groupBy("class").agg(F.min("name").alias("name"))
    class_items = rest.join(examples, "name").select("class", "item")
    common = (class_items.join(class_items.select(F.col("class").alias("other_class"), "item"), "item")
              .groupBy("class", "other_class").agg(F.count("*").alias("busy")).checkpoint())

    # One more than k, as a set may find itself among them.
    order = [F.col("size").asc(), F.col("other").asc()]
    smallest = top_n_per_group(sets.where("class is not null").select(F.col("class").alias("other_class"), F.col("name").alias("other"), "size"),
                               ["other_class"], order, k + 1).drop("rank")
    by_number = top_n_per_group(common.join(smallest, "other_class"), ["class", "busy"], order, k + 1)
    only_busy = (sets.select("name", "class").join(by_number.select("class", "other", F.col("busy").alias("shared")), "class")
                 .where("name != other").select("name", "other", "shared"))

    pairs = (ordinary.join(ordinary.select(F.col("name").alias("other"), "item"), "item").where("name != other")
             .groupBy("name", "other").agg(F.count("*").alias("ordinary")))
    sized = sets.select(F.col("name").alias("other"), F.col("size").alias("other_size"), F.col("class").alias("other_class"))
    counted = (pairs.join(sets.select("name", "class"), "name").join(sized.drop("other_size"), "other")
               .join(common, ["class", "other_class"], "left")
               .select("name", "other", (F.col("ordinary") + F.coalesce("busy", F.lit(0))).alias("shared")))

    found = counted.unionByName(only_busy).groupBy("name", "other").agg(F.max("shared").alias("shared"))
    scored = found.join(sets.select("name", "size"), "name").join(sized.drop("other_class"), "other").withColumn(
        "similarity", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")))
    best = top_n_per_group(scored, ["name"], [F.col("similarity").desc(), F.col("other").asc()], k)
    return best.select("name", F.col("rank").cast("int").alias("rank"), "other", "shared", "similarity")
