"""The request log replayed call by call, in order, against the job."""

from collections import defaultdict

import pytest

from plinth.plans import calls, cities, replay


def _replay(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet").collect()
    stage = {r["city"]: r["stage"] for r in cities.city_status(spark, data_dir).collect()}
    allowed = {r["call_id"]: r["allowed"] for r in calls.readonly_check(spark, data_dir).collect()}
    views = defaultdict(set)
    for r in calls.sql_view_usage(spark, data_dir).collect():
        views[r["call_id"]].add(r["city"])
    sessions = defaultdict(dict)
    for r in read("tool_calls"):
        sessions[r["session_id"]][r["call_id"]] = r
    found = {}
    for log in sessions.values():
        loaded = set()
        for r in sorted(log.values(), key=lambda r: (r["called_at"], r["call_id"])):
            city = r["argument"].strip().lower() if r["argument"] is not None else None
            outcome = None
            if r["tool"] in ("load_city_data", "check_city_status") and city not in stage:
                outcome = "unsupported"
            elif r["tool"] == "load_city_data":
                outcome = "already_loaded" if city in loaded else "loaded"
                loaded.add(city)
            elif r["tool"] == "check_city_status":
                outcome = "loaded" if city in loaded else stage[city]
            elif r["tool"] == "execute_query":
                outcome = "refused" if not allowed[r["call_id"]] else "accepted" if views[r["call_id"]] <= loaded else "not_loaded"
            elif r["tool"] == "heat_proxy":
                outcome = "accepted" if loaded else "not_loaded"
            found[r["call_id"]] = (r["session_id"], r["tool"], outcome)
    return found


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_sequential_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = replay.replay_requests(spark, data_dir).collect()
    expected = _replay(spark, data_dir)
    assert {r["call_id"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    assert {"accepted", "not_loaded", "loaded"} <= {r["outcome"] for r in rows}
