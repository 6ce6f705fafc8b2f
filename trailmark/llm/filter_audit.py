"""How text filters act together: what each one removes in every order of application."""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of the default filters: too short, repetitive, shouting, markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str = "lang") -> DataFrame:
    """Documents counted by ``part`` and by the set of filters they fail.

    Bit i of ``mask`` is the i-th filter; the bit after the last one marks
    texts that a smaller doc_id holds as well.  Per row: n documents, and how
    many of them ``labels`` call good and toxic.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.sha2(text, 256).alias("same"), reduce(Column.bitwiseOR, bits).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["part", "same", "mask", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies of a text shrink to one row per kind before they meet.
    kinds_of_text = (rows.groupBy("doc_id", *kinds).agg(F.count("*").alias("n")).groupBy(*kinds)
                     .agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
                          F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_null")))
    lowest = F.min("first").over(Window.partitionBy("same"))
    kinds_of_text = kinds_of_text.withColumn(
        "fresh", F.col("n_null") + F.when(F.col("first") == lowest, F.col("n_first")).otherwise(0))
    split = F.array(F.struct("mask", F.col("fresh").alias("n")),
                    F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("fresh")).alias("n")))
    return (kinds_of_text.select("part", "good", "toxic", F.inline(split)).where("n > 0").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def fold_orders(masks: DataFrame, names: list[str]) -> DataFrame:
    """What every filter does at every step of every order, from ``masks`` (part, mask, n, good, toxic).

    Each mask walks through all orders and leaves one struct of counts per
    step; the structs of all masks are then summed place by place.
    """
    orders = list(permutations(range(len(names))))
    walk = F.array(*[F.array(*[F.lit(1 << i) for i in order]) for order in orders])
    mask, n = F.col("mask"), F.col("n")

    def step(state: Column, bit: Column) -> Column:
        fails, gone = mask.bitwiseAND(bit) != 0, state["gone"]
        if_ = lambda condition, value: F.when(condition, value).otherwise(F.lit(0).cast("long"))
        lost = fails & ~gone
        counts = [if_(~fails & ~gone, n), if_(lost, n), if_(fails & gone, n), if_(mask == bit, n),
                  if_(lost, F.col("good")), if_(lost, F.col("toxic"))]
        steps = F.array(F.struct(*[c.alias(name) for c, name in zip(counts, COUNTS, strict=True)]))
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], steps).alias("steps"))

    fields = ",".join(f"{c}:bigint" for c in COUNTS)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{fields}>>").alias("steps"))
    steps = F.flatten(F.transform(walk, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))
    sums = (masks.select("part", F.posexplode(steps).alias("at", "c")).groupBy("part", "at")
            .agg(*[F.sum(f"c.{c}").alias(c) for c in COUNTS]))
    texts = F.array(*[F.lit("".join(names[i] for i in order)) for order in orders])
    size = len(names)
    return (sums.withColumn("filter_order", F.get(texts, F.floor(F.col("at") / size).cast("int")))
            .withColumn("step", F.col("at") % size + 1)
            .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", *COUNTS, "shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None,
                  repeated: str = "E", part: str = "lang") -> DataFrame:
    """Effect of each filter of ``docs`` in every order, per value of ``part``.

    ``filters`` maps one-letter names to conditions that hold for failing
    documents; ``repeated`` names the filter against texts that a smaller
    doc_id holds as well.  Per part, order and step: documents kept after the
    step, removed in it, redundant (failing, but removed before), unique_fails
    (failing this filter only), good_lost and toxic_lost (labelled ones among
    the removed), and shapley (all that the step's filter removes, over all
    orders).

    Null texts count as empty and a null ``part`` as an empty string.  Rows
    that share a doc_id are counted each; rows without one never count as
    repeated, nor make others so.  An empty table gives no rows.  The number
    of orders is the factorial of the number of filters, so keep to about six.
    """
    filters = filters or text_filters(F.coalesce(F.col("text"), F.lit("")))
    return fold_orders(failure_masks(docs, labels, filters, part), [*filters, repeated])
