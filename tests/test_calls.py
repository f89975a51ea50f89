"""Tool-call log jobs against their DuckDB reference SQL, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from plinth.plans import calls
from tests.helpers import assert_matches_sql

CASES = [
    (calls.readonly_check, calls.READONLY_CHECK_SQL),
    (calls.load_call_outcomes, calls.LOAD_CALL_OUTCOMES_SQL),
    (calls.city_request_counts, calls.CITY_REQUEST_COUNTS_SQL),
    (calls.sql_view_usage, calls.SQL_VIEW_USAGE_SQL),
    (calls.tool_calls_per_hour_batch, calls.TOOL_CALLS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_readonly_rule_cases(spark):
    # Made-up texts, one or more for each part of the rule.
    texts = [
        # Comments go first, wherever they stand: to the end of the line, or to the nearest end mark.
        ("-- DROP\nSHOW tables", True, "SHOW"),
        ("#x\n#y\ndescribe buildings_sydney", True, "DESCRIBE"),
        ("/* a\nb */ /**/desc buildings_sydney", True, "DESC"),
        ("/* a */ b */ SELECT 1", False, "B"),
        ("'--' SELECT 1", False, "'"),
        ("/* SELECT 1", False, "/*"),
        ("SEL/**/ECT 1", True, "SELECT"),
        # What is left counts up to the first white space, in any case.
        ("\n\n\tWith\nx", True, "WITH"),
        ("select(1)", False, "SELECT(1)"),
        ("(SELECT 1)", False, "(SELECT"),
        ("EXPLAIN SELECT 1", False, "EXPLAIN"),
        ("truncate TABLE buildings_sydney", False, "TRUNCATE"),
        # Only the first word is judged.
        ("WITH x AS (SELECT 1 a) INSERT INTO t SELECT * FROM x", True, "WITH"),
        # No word at all.
        ("", False, None),
        (" \n-- SELECT", False, None),
        (None, False, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    got = df.select(calls.first_word(F.col("t")).alias("w")).collect()
    for (text, allowed, word), row in zip(texts, got):
        assert row["w"] == word, text
        assert (row["w"] in calls.READONLY_FIRST_WORDS) == allowed, text
