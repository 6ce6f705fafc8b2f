"""Conversion attribution: cut each user's events into the touch paths that
lead to a goal event and credit the touches under four models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.scan import SCAN_BUCKET_MS, running, time_bucket

# Model labels: first touch, last touch, linear, time (position) decay.
FIRST_TOUCH = "首次触点归因"
LAST_TOUCH = "末次触点归因"
LINEAR = "线性归因"
TIME_DECAY = "时间衰减归因"

DEFAULT_GOAL = "e5"
DEFAULT_GOAL_PROPS = {"p5": "v2"}
DEFAULT_TOUCHES = ("e1", "e2", "e4")



def select_events(events: DataFrame, goal: str = DEFAULT_GOAL,
                  goal_props: dict[str, str] | None = None,
                  touches: tuple[str, ...] = DEFAULT_TOUCHES) -> DataFrame:
    """Goal events matching every property condition, plus the touch events.

    Adds ``is_goal``.  Other events, including goals with other properties,
    are dropped.
    """
    props = DEFAULT_GOAL_PROPS if goal_props is None else goal_props
    cond = F.col("event_id") == F.lit(goal)
    for k, v in props.items():
        cond = cond & (F.col("properties")[k] == F.lit(v))
    cond = F.coalesce(cond, F.lit(False))
    return (events.where(cond | F.col("event_id").isin(*touches))
            .select("guid", "event_id", "ts", "dt", cond.alias("is_goal")))


def conversion_touches(selected: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Touches that lead to a goal, with ``path`` (goals before them), ``i``
    (position in the path from 1) and ``n`` (path length).

    Per group (default guid and dt) events are ordered by ts, touches before
    goals at equal ts, touches by event id.  Touches after the last goal and
    empty paths give nothing.  Both counters are bucketed scans, so a very
    active user is not one window partition.
    """
    keys = group or ["guid", "dt"]
    order = [F.col("ts").asc(), F.col("is_goal").asc(), F.col("event_id").asc()]
    x = running(selected, keys, time_bucket("ts", SCAN_BUCKET_MS), order,
                sums={"_goals": F.col("is_goal").cast("int")}, totals=True)
    touches = (x.where(~F.col("is_goal") & (F.col("_goals") < F.col("_goals_total")))
               .withColumn("path", F.col("_goals").cast("long")))
    pkeys = [*keys, "path"]
    y = running(touches, pkeys, time_bucket("ts", SCAN_BUCKET_MS),
                [F.col("ts").asc(), F.col("event_id").asc()],
                sums={"i": F.lit(1)}, totals=True)
    return (y.withColumnRenamed("i_total", "n")
            .select(*keys, "path", "event_id", "ts", F.col("i").cast("int").alias("i"),
                    F.col("n").cast("int").alias("n")))


def credit(touches: DataFrame, model_id: str = "model_1", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per touch and model with its weight, plus the columns ``keep``;
    weights of a path total 100 under each model.  All four models come from one pass over the
    touches (``inline`` of a per-row array), not four regroupings."""
    i = F.col("i").cast("double")
    n = F.col("n").cast("double")
    models = F.array(
        F.struct(F.lit(FIRST_TOUCH).alias("attr_alg"),
                 F.when(F.col("i") == 1, F.lit(100.0)).alias("attr_weight")),
        F.struct(F.lit(LAST_TOUCH).alias("attr_alg"),
                 F.when(F.col("i") == F.col("n"), F.lit(100.0)).alias("attr_weight")),
        F.struct(F.lit(LINEAR).alias("attr_alg"), (F.lit(100.0) / n).alias("attr_weight")),
        F.struct(F.lit(TIME_DECAY).alias("attr_alg"),
                 (i * F.lit(200.0) / (n * (n + F.lit(1.0)))).alias("attr_weight")),
    )
    keys = [c for c in touches.columns if c in ("dt", *keep)]
    return (touches.select("guid", "event_id", *keys, F.inline(models))
            .where(F.col("attr_weight").isNotNull())
            .select(F.lit(model_id).alias("model_id"), "guid",
                    F.col("event_id").alias("attr_event"), "attr_alg", "attr_weight", *keys))


def conversion_paths(touches: DataFrame, goals: DataFrame | None = None) -> DataFrame:
    """One row per non-empty path: path_no (1 for the group's first), the
    touch ids in order, n and the closing goal's ts.

    ``goals`` are the selected goal rows with the running goal count
    ``path``; a path's goal is the goal whose count equals path + 1.
    """
    paths = (touches.groupBy("guid", "dt", "path")
             .agg(F.sort_array(F.collect_list(F.struct("i", "event_id"))).alias("_t"),
                  F.max("n").alias("n")))
    paths = paths.withColumn("touches", F.transform("_t", lambda s: s["event_id"])).drop("_t")
    if goals is not None:
        paths = paths.join(goals, on=["guid", "dt", "path"], how="left")
    return paths


def goal_times(selected: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per group and goal index ``path`` (goals before it), the goal's ts."""
    keys = group or ["guid", "dt"]
    order = [F.col("ts").asc(), F.col("is_goal").asc(), F.col("event_id").asc()]
    x = running(selected, keys, time_bucket("ts", SCAN_BUCKET_MS), order,
                sums={"_goals": F.col("is_goal").cast("int")})
    return (x.where(F.col("is_goal"))
            .select(*keys, (F.col("_goals") - 1).cast("long").alias("path"),
                    F.col("ts").alias("goal_ts")))
