"""Replay of the request log: what the service answers to each call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators import joins
from plinth.operators.regions import broadcast_checked
from plinth.plans.calls import first_word, is_readonly, mentioned_views
from plinth.plans.cities import city_status
from plinth.sources import storage
from plinth.sources import tables as T


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the service answers each logged call, given what its session had loaded before.

    A session's state is the moment of its first load of each registry city:
    a map of at most one entry per city, however many calls the session has.
    Every call is compared with those moments, so no session is replayed in
    one task.
    """
    # Copies are equal, so any one of them will do.
    calls = storage.durable(T.tool_calls(spark, data_dir).dropDuplicates(["call_id"]).withColumn("at", F.struct("called_at", "call_id")))
    calls = calls.withColumn("city", F.when(F.col("tool").isin("load_city_data", "check_city_status"), T.normalise_city_col(F.col("argument"))))
    stages = broadcast_checked(city_status(spark, data_dir).select(F.col("city").alias("registered"), "stage"))
    loads = calls.filter(F.col("tool") == "load_city_data").join(stages, F.col("city") == F.col("registered"), "left_semi")
    firsts = loads.groupBy("session_id", "city").agg(F.min("at").alias("first"))
    entry = F.struct(T.view_name_col(F.col("city")).alias("view"), "first")
    state = storage.durable(firsts.groupBy("session_id").agg(F.collect_list(entry).alias("loads")))
    calls = joins.lookup(calls, state, "session_id", "left").join(stages, F.col("city") == F.col("registered"), "left")

    earlier = F.transform(F.filter(F.coalesce("loads", F.array()), lambda e: e["first"] < F.col("at")), lambda e: e["view"])
    loaded = F.array_contains(earlier, T.view_name_col(F.col("city")))
    views = F.coalesce(mentioned_views(F.col("argument")), F.array())
    tool, supported = F.col("tool"), F.col("registered").isNotNull()
    outcome = (
        F.when(tool.isin("load_city_data", "check_city_status") & ~supported, "unsupported")
        .when(tool == "load_city_data", F.when(loaded, "already_loaded").otherwise("loaded"))
        .when(tool == "check_city_status", F.when(loaded, F.lit("loaded")).otherwise(F.col("stage")))
        .when((tool == "execute_query") & ~is_readonly(first_word(F.col("argument"))), "refused")
        .when(tool == "execute_query", F.when(F.size(F.array_except(views, earlier)) > 0, "not_loaded").otherwise("accepted"))
        .when(tool == "heat_proxy", F.when(F.size(earlier) > 0, "accepted").otherwise("not_loaded"))
    )
    return calls.select("call_id", "session_id", "tool", outcome.alias("outcome"))
