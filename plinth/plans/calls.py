"""Jobs over the assistant's tool-call log: read-only audit, load replay and request counts.

The log repeats some deliveries (rows equal in call_id are copies), so
each job first keeps one row per call_id.  Text rules run as built-in
regular expressions in the JVM.

Each job has a DuckDB reference query (``*_SQL``) over the same tables,
registered as views under their names, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.regions import broadcast_checked
from plinth.operators import joins
from plinth.sources import tables as T

# Leading keywords the read-only rule accepts.
READONLY_FIRST_WORDS = ("SELECT", "WITH", "SHOW", "DESCRIBE", "DESC")

_WS = r"(?U)[\s\x1c-\x1f]"
_NON_WS = r"(?U)[^\s\x1c-\x1f]"


def strip_sql_comments(text: Column) -> Column:
    """Remove '--' and '#' comments to the end of their line, then '/* */' blocks, wherever they stand."""
    s = F.regexp_replace(text, r"--[^\n]*", "")
    s = F.regexp_replace(s, r"#[^\n]*", "")
    return F.regexp_replace(s, r"(?s)/\*.*?\*/", "")


def first_word(text: Column) -> Column:
    """Upper-cased first white-space-separated word of SQL text after removing comments; null if none."""
    stripped = strip_sql_comments(F.coalesce(text, F.lit("")))
    word = F.regexp_extract(stripped, rf"^{_WS}*({_NON_WS}+)", 1)
    return F.when(word != "", F.upper(word))


def is_readonly(word: Column) -> Column:
    return F.coalesce(word.isin(list(READONLY_FIRST_WORDS)), F.lit(False))


def distinct_calls(df: DataFrame, tools: tuple[str, ...]) -> DataFrame:
    """Calls of the given tools, one row per call_id (repeated deliveries are identical)."""
    return df.filter(F.col("tool").isin(list(tools))).dropDuplicates(["call_id"])


def classify_sql_calls(df: DataFrame) -> DataFrame:
    """call_id, session_id, first_word, allowed for execute_query rows of a call log (not de-duplicated)."""
    q = df.filter(F.col("tool") == "execute_query").withColumn("first_word", first_word(F.col("argument")))
    return q.select("call_id", "session_id", "first_word", is_readonly(F.col("first_word")).alias("allowed"))


def readonly_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct logged SQL call classified by the read-only first-word rule."""
    return classify_sql_calls(distinct_calls(T.tool_calls(spark, data_dir), ("execute_query",)))


READONLY_CHECK_SQL = r"""
WITH c AS (
  SELECT DISTINCT call_id, session_id, coalesce(argument, '') AS t
  FROM tool_calls WHERE tool = 'execute_query'),
s AS (
  SELECT call_id, session_id,
         regexp_replace(regexp_replace(regexp_replace(t, '--[^\n]*', '', 'g'), '#[^\n]*', '', 'g'),
                        '(?s)/\*.*?\*/', '', 'g') AS t
  FROM c),
w AS (
  SELECT call_id, session_id, upper(regexp_extract(t, '^\s*(\S+)', 1)) AS w FROM s)
SELECT call_id, session_id, nullif(w, '') AS first_word,
       coalesce(w IN ('SELECT', 'WITH', 'SHOW', 'DESCRIBE', 'DESC'), false) AS allowed
FROM w
"""


def _registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_checked(T.read_table(spark, data_dir, "cities").select(F.col("city").alias("_reg_city")))


def load_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay city loads per session: loaded, already_loaded or unsupported.

    The first supported call of a (session, city) is found by a partial
    aggregate (min over (called_at, call_id)), combined map-side, and looked
    up again without gathering the calls of a very busy session.
    """
    calls = distinct_calls(T.tool_calls(spark, data_dir), ("load_city_data",))
    calls = calls.withColumn("city", T.normalise_city_col(F.col("argument")))
    reg = _registry_names(spark, data_dir)
    calls = calls.join(reg, calls["city"] == reg["_reg_city"], "left").withColumn(
        "_supported", F.col("_reg_city").isNotNull()
    )
    firsts = (
        calls.filter("_supported")
        .groupBy("session_id", "city")
        .agg(F.min(F.struct("called_at", "call_id")).getField("call_id").alias("_first_call"))
    )
    key = F.struct("session_id", "city")
    firsts = firsts.select(key.alias("_key"), "_first_call")
    out = joins.lookup(calls.withColumn("_key", key), firsts, "_key", "left")
    outcome = (
        F.when(~F.col("_supported"), F.lit("unsupported"))
        .when(F.col("call_id") == F.col("_first_call"), F.lit("loaded"))
        .otherwise(F.lit("already_loaded"))
    )
    return out.select(
        "call_id", "session_id", "city", outcome.alias("outcome"),
        F.when(F.col("_supported"), T.view_name_col(F.col("city"))).alias("view"),
    )


LOAD_CALL_OUTCOMES_SQL = r"""
WITH c AS (
  SELECT DISTINCT call_id, session_id, called_at,
         lower(regexp_replace(argument, '^\s+|\s+$', '', 'g')) AS city
  FROM tool_calls WHERE tool = 'load_city_data'),
s AS (
  SELECT c.*, r.city IS NOT NULL AS supported FROM c LEFT JOIN cities r ON c.city = r.city)
SELECT call_id, session_id, city,
       CASE WHEN NOT supported THEN 'unsupported'
            WHEN row_number() OVER (PARTITION BY session_id, city, supported ORDER BY called_at, call_id) = 1
            THEN 'loaded' ELSE 'already_loaded' END AS outcome,
       CASE WHEN supported THEN 'buildings_' || replace(city, ' ', '_') END AS view
FROM s
"""


def city_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and load requests per normalised city name, with registry support."""
    calls = distinct_calls(T.tool_calls(spark, data_dir), ("check_city_status", "load_city_data"))
    calls = calls.withColumn("city", T.normalise_city_col(F.col("argument")))
    agg = calls.groupBy("city").agg(
        F.count_if(F.col("tool") == "check_city_status").alias("status_calls"),
        F.count_if(F.col("tool") == "load_city_data").alias("load_calls"),
        F.count_distinct("session_id").alias("sessions"),
    )
    reg = _registry_names(spark, data_dir)
    out = agg.join(reg, agg["city"] == reg["_reg_city"], "left")
    return out.select("city", "status_calls", "load_calls", "sessions", F.col("_reg_city").isNotNull().alias("supported"))


CITY_REQUEST_COUNTS_SQL = r"""
WITH c AS (
  SELECT DISTINCT call_id, session_id, tool,
         lower(regexp_replace(argument, '^\s+|\s+$', '', 'g')) AS city
  FROM tool_calls WHERE tool IN ('check_city_status', 'load_city_data'))
SELECT c.city,
       CAST(count(*) FILTER (WHERE tool = 'check_city_status') AS BIGINT) AS status_calls,
       CAST(count(*) FILTER (WHERE tool = 'load_city_data') AS BIGINT) AS load_calls,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       bool_or(r.city IS NOT NULL) AS supported
FROM c LEFT JOIN cities r ON c.city = r.city
GROUP BY c.city
"""

# A view reference: 'buildings_' and a maximal run of ASCII word characters,
# not preceded by one; ASCII case is ignored.
VIEW_REFERENCE = r"(?i)(?<![A-Za-z0-9_])buildings_[A-Za-z0-9_]+"


def mentioned_views(sql: Column) -> Column:
    """The different city views that SQL text mentions, in lower case; null for null text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(sql, F.lit(VIEW_REFERENCE), 0), F.lower))


def sql_view_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city views each logged SQL call mentions, with the registry city each names."""
    calls = distinct_calls(T.tool_calls(spark, data_dir), ("execute_query",))
    refs = calls.select(
        "call_id",
        F.explode(mentioned_views(F.col("argument"))).alias("view"),
    )
    reg = broadcast_checked(
        T.read_table(spark, data_dir, "cities").select(
            F.col("city").alias("_reg_city"), T.view_name_col(F.col("city")).alias("_reg_view")
        )
    )
    out = refs.join(reg, refs["view"] == reg["_reg_view"], "left")
    return out.select("call_id", "view", F.col("_reg_city").alias("city"))


SQL_VIEW_USAGE_SQL = r"""
WITH c AS (SELECT DISTINCT call_id, argument FROM tool_calls WHERE tool = 'execute_query'),
m AS (
  SELECT DISTINCT call_id, lower(v) AS view
  FROM c, unnest(regexp_extract_all(argument, '(?:^|[^A-Za-z0-9_])((?i:buildings_)[A-Za-z0-9_]+)', 1)) AS u(v))
SELECT m.call_id, m.view, r.city
FROM m LEFT JOIN cities r ON m.view = 'buildings_' || replace(r.city, ' ', '_')
"""


def hour_of(ts: Column) -> Column:
    """Truncate a timestamp to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def calls_per_hour(df: DataFrame) -> DataFrame:
    """Distinct calls and sessions per tool and UTC hour of a de-duplicated call log."""
    return df.withColumn("hour", hour_of(F.col("called_at"))).groupBy("tool", "hour").agg(
        F.count_distinct("call_id").alias("calls"), F.count_distinct("session_id").alias("sessions")
    )


def tool_calls_per_hour_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per tool and hour over the whole log at once (the streaming job's final state)."""
    return calls_per_hour(T.tool_calls(spark, data_dir).dropDuplicates(["call_id"]))


TOOL_CALLS_PER_HOUR_SQL = r"""
SELECT tool, date_trunc('hour', called_at AT TIME ZONE 'UTC') AS hour,
       CAST(count(DISTINCT call_id) AS BIGINT) AS calls,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM tool_calls GROUP BY 1, 2
"""
