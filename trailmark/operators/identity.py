"""Identity resolution: device-account bindings, the user registry and
temporary ids, turned into one global user id (``guid``) per event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.text import has_non_space, has_text


def best_bindings(bindings: DataFrame) -> DataFrame:
    """Per (device_id, dt): the binding with the highest weight, then the
    latest last_login, then the smallest account.

    A hash aggregate over a struct (``min`` of negated weight and login time,
    then account) instead of a ranking window, so it combines map-side.
    """
    pick = F.min(F.struct((-F.col("weight")).alias("nw"), (-F.col("last_login")).alias("nl"),
                          F.col("account").alias("account"))).alias("pick")
    return (bindings.groupBy("device_id", "dt").agg(pick)
            .select("device_id", "dt", F.col("pick.account").alias("account"),
                    (-F.col("pick.nw")).alias("weight"), (-F.col("pick.nl")).alias("last_login")))


def resolve_with_reasons(located: DataFrame, bindings: DataFrame, registry: DataFrame,
                         tmpids: DataFrame) -> DataFrame:
    """Every located row with ``guid``, backfilled ``account``, ``backfilled``
    and ``reason`` (NULL when the row resolves).

    Rows with their own account look it up in the registry; the others take
    the best binding of their device on the same day (whose registry id was
    joined onto the small binding side beforehand) or, without a binding, the
    device's temporary id.  Each event row goes through exactly one shuffled
    join branch.  An unregistered account never falls back to a temporary id.
    """
    reg = registry.select("account", F.col("user_id").alias("_reg_uid"))
    own = located.where(has_text("account"))
    own = (own.join(reg, on="account", how="left")
           .withColumn("guid", F.col("_reg_uid"))
           .withColumn("backfilled", F.lit(False))
           .withColumn("reason", F.when(F.col("guid").isNull(), F.lit("unregistered_account")))
           .drop("_reg_uid"))

    best = best_bindings(bindings).select("device_id", "dt", F.col("account").alias("_bound"))
    best = best.join(reg.withColumnRenamed("account", "_bound"), on="_bound", how="left")
    tmp = tmpids.select("device_id", F.col("user_id").alias("_tmp_uid"))
    anon = located.where(~has_text("account") | F.col("account").isNull())
    anon = (anon.join(best, on=["device_id", "dt"], how="left")
            .join(tmp, on="device_id", how="left"))
    bound = F.col("_bound").isNotNull()
    anon = (anon.withColumn("account", F.col("_bound"))
            .withColumn("backfilled", bound)
            .withColumn("guid", F.when(bound, F.col("_reg_uid")).otherwise(F.col("_tmp_uid")))
            .withColumn("reason", F.when(bound & F.col("_reg_uid").isNull(), F.lit("unregistered_account"))
                        .when(~bound & F.col("_tmp_uid").isNull(), F.lit("no_temp_id")))
            .drop("_bound", "_reg_uid", "_tmp_uid"))
    cols = ["guid"] + located.columns + ["backfilled", "reason"]
    return own.select(*cols).unionByName(anon.select(*cols))


def resolve_identity(located: DataFrame, bindings: DataFrame, registry: DataFrame,
                     tmpids: DataFrame) -> DataFrame:
    """Located rows that resolve to a guid, with the backfilled account."""
    r = resolve_with_reasons(located, bindings, registry, tmpids)
    return r.where(F.col("reason").isNull()).drop("backfilled", "reason")


def identity_rejects(located: DataFrame, bindings: DataFrame, registry: DataFrame,
                     tmpids: DataFrame) -> DataFrame:
    """Located rows identity resolution drops, with the reason."""
    r = resolve_with_reasons(located, bindings, registry, tmpids)
    return (r.where(F.col("reason").isNotNull())
            .select("device_id", "session_id", "ts", "event_id", "account", "backfilled", "reason", "dt"))


def update_bindings(old: DataFrame, washed: DataFrame, d: str | None = None) -> DataFrame:
    """Roll the binding snapshot forward one day: day ``d``, or every day of ``washed``.

    For day d, the old snapshot is the one filed under d-1; new logins are
    the washed rows of d with an account.  Per (device, account): weight =
    old weight (0 if none) + distinct sessions today, last_login = the later
    of the old value and today's last event.  Pairs only in the old snapshot
    keep their values, also on a named day without any washed row.
    """
    prev = old.withColumn("dt", F.date_format(F.date_add(F.to_date("dt"), 1), "yyyy-MM-dd"))
    if d is None:
        prev = prev.join(F.broadcast(washed.select("dt").distinct()), on="dt", how="left_semi")
    else:
        prev = prev.where(F.col("dt") == d)
    prev = (prev
            .select("device_id", "account", "dt", F.col("weight").alias("_w0"),
                    F.col("last_login").alias("_l0")))
    new = (washed.where(F.col("account").isNotNull())
           .groupBy("device_id", "account", "dt")
           .agg(F.count_distinct("session_id").alias("_sessions"), F.max("ts").alias("_l1")))
    both = prev.join(new, on=["device_id", "account", "dt"], how="full")
    return both.select(
        "device_id", "account",
        (F.coalesce(F.col("_w0"), F.lit(0.0)) + F.coalesce(F.col("_sessions"), F.lit(0))).cast("double").alias("weight"),
        F.greatest(F.col("_l0"), F.col("_l1")).alias("last_login"),
        "dt")


def roll_bindings(before: DataFrame, washed: DataFrame, days: list[str]) -> DataFrame:
    """Binding snapshots of consecutive ``days``, each rolled forward from the one before.

    ``before`` is the snapshot left by the day before the first.  The result
    equals one ``update_bindings`` after another: a pair changes only on days
    with logins, so its running totals are taken over those days and each is
    repeated until the next change.  A pair has one row per day at most.
    """
    logins = (washed.where(F.col("account").isNotNull()).groupBy("device_id", "account", "dt")
              .agg(F.count_distinct("session_id").cast("double").alias("weight"), F.max("ts").alias("last_login")))
    known = before.select("device_id", "account", F.lit("").alias("dt"), F.coalesce("weight", F.lit(0.0)).alias("weight"),
                          "last_login")
    pair = Window.partitionBy("device_id", "account").orderBy("dt")
    changes = known.unionByName(logins).select(
        "device_id", "account", F.sum("weight").over(pair).alias("weight"), F.max("last_login").over(pair).alias("last_login"),
        F.col("dt").alias("since"), F.lead("dt").over(pair).alias("until"))
    valid = F.filter(F.array(*map(F.lit, days)),
                     lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return changes.select("device_id", "account", "weight", "last_login", F.explode(valid).alias("dt"))


def new_temp_ids(spark: SparkSession, washed: DataFrame, tmpids: DataFrame) -> DataFrame:
    """Number devices without a temporary id after the current largest id:
    device_id, user_id and dt, the first day the device was seen.

    New devices are sorted by that day, then by id in code-point order, and
    numbered m+1, m+2, ... where m is the largest existing id.  The sort is a distributed range
    sort whose result is stored once; each row's number is its partition's
    offset (from a per-partition row count, one small row per partition)
    plus its place inside the partition (``monotonically_increasing_id``),
    so no single task sees all devices and nothing is shuffled twice.
    """
    from trailmark.session import materialize
    m = tmpids.agg(F.max("user_id")).first()[0] or 0
    fresh = materialize(washed.groupBy("device_id").agg(F.min("dt").alias("dt"))
                        .join(tmpids.select("device_id"), on="device_id", how="left_anti")
                        .orderBy("dt", "device_id"))
    x = fresh.select("device_id", "dt", F.spark_partition_id().alias("_part"),
                     F.monotonically_increasing_id().alias("_mid"))
    counts = x.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so a single ordered window over them is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (x.join(F.broadcast(offsets), on="_part")
            .select("device_id",
                    (F.lit(int(m)).cast("long") + F.col("_before") + inside + F.lit(1)).alias("user_id"), "dt"))


def identity_components(edges: DataFrame, devices: DataFrame, max_rounds: int | None = None,
                        checkpoint: bool = True) -> DataFrame:
    """Connected components of the device-account graph.

    ``edges`` holds (device_id, account) pairs, ``devices`` every device id.
    Each device starts labelled with itself; every round gives each account
    the least label of its devices and each device the least label of its
    accounts, then shortcuts a label to its own label.  Rounds stop when no
    label changes (``max_rounds``, when given, raises instead of returning
    unconverged labels); lineage is cut each round (checkpointed into
    ``spark.checkpoint.dir`` when set, else persisted).
    Returns device_id, component_id (least device id), devices, accounts.
    """
    from trailmark.session import materialize
    e = edges.select("device_id", "account").distinct()
    labels = devices.select("device_id").distinct().withColumn("label", F.col("device_id"))
    if checkpoint:
        e = materialize(e)
        labels = materialize(labels)
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"identity components did not converge in {max_rounds} rounds")
        rounds += 1
        acc = (e.join(labels, on="device_id").groupBy("account").agg(F.min("label").alias("alabel")))
        via = (e.join(acc, on="account").groupBy("device_id").agg(F.min("alabel").alias("nlabel")))
        step = (labels.join(via, on="device_id", how="left")
                .select("device_id", "label",
                        F.least(F.col("label"), F.coalesce(F.col("nlabel"), F.col("label"))).alias("nl")))
        # Shortcut: follow the new label one hop to that device's new label.
        hop = step.select(F.col("device_id").alias("nl"), F.col("nl").alias("nl2"))
        step = (step.join(hop, on="nl", how="left")
                .select("device_id", "label", F.least("nl", F.coalesce("nl2", "nl")).alias("new")))
        if checkpoint:
            step = materialize(step)
        changed = step.where(F.col("new") != F.col("label")).limit(1).count()
        labels = step.select("device_id", F.col("new").alias("label"))
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    acc_count = (e.join(labels, on="device_id").groupBy("label")
                 .agg(F.count_distinct("account").alias("accounts")))
    return (labels.join(sizes, on="label").join(acc_count, on="label", how="left")
            .select("device_id", F.col("label").alias("component_id"), "devices",
                    F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts")))


def identity_edges(bindings: DataFrame, washed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges and device nodes of the identity graph."""
    e1 = bindings.select("device_id", "account")
    e2 = washed.where(has_non_space("account")).select("device_id", "account")
    edges = e1.unionByName(e2)
    devices = bindings.select("device_id").unionByName(washed.select("device_id")).distinct()
    return edges, devices
