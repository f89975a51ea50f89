"""URL rules against plain Python, and templates on made-up sites."""

import pytest

from plinth.llm import url_filter
from plinth.llm.url_filter import RULES


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path


def rule_of(host, path):
    fitting = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)


def test_hosts_paths_and_rules(spark, small, odd):
    made_up = [None, "", "nothing", "http://", "https://A.Example.COM", "x://com/", "x://www.example.com/en/a?b=/c#d", "x://example.com/en", "x://a.net/es/", "x://anet/es/1", "a://b://c.net/fr/", "x://É.net?p=/es/", "x://h#/a", "x://a.net/fr/\n1"]
    frame = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(made_up)], "page_id long, url string, host string, branch string")
    results = [url_filter.judged(frame, RULES), url_filter.page_verdicts(spark, small), url_filter.page_verdicts(spark, odd)]
    assert results[0].columns == ["page_id", "url", "branch", "host", "path", "rule", "verdict"]
    counts = [len(made_up)] + [spark.read.parquet(f"{d}/pages.parquet").count() for d in (small, odd)]
    for result, count in zip(results, counts):
        rows = result.collect()
        assert len(rows) == count
        for r in rows:
            assert (r["host"], r["path"]) == split(r["url"])
            expected = rule_of(*split(r["url"]))
            assert r["rule"] == (expected and expected[0] + expected[1])
            assert r["verdict"] == expected[2] if expected else r["verdict"] in ("allow", "block")


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = [f"http://news.org/sports/{i}" for i in range(60)] + ["http://news.org/sports/casino-fire"]
    urls += [f"http://news.org/partner/{i}/casino" for i in range(40)] + ["http://news.org/partner/41/terms"]
    urls += [f"http://shop.org/{name}-story" for name in ("red", "blue", "green")] + ["http://shop.org/x"] * 3
    urls += [f"http://free-bets.org/en/{i}" for i in range(3)] + ["http://alone.org/", "http://poker.org"]
    urls += [f"http://deep.org/a/b/c/{i}/casino" for i in range(9)]
    found = url_filter.judged(spark.createDataFrame([(u,) for u in urls], "url string"), []).collect()
    assert len(found) == len(urls)
    return {r["url"]: r["verdict"] for r in found}


def test_one_odd_word_is_no_reason_to_reject(verdicts):
    assert verdicts["http://news.org/sports/casino-fire"] == verdicts["http://news.org/sports/5"] == "allow"
    assert verdicts["http://shop.org/red-story"] == verdicts["http://alone.org/"] == verdicts["http://shop.org/x"] == "allow"


def test_unwanted_templates_are_rejected_whole(verdicts):
    assert verdicts["http://news.org/partner/7/casino"] == "block"
    assert {verdicts[f"http://free-bets.org/en/{i}"] for i in range(3)} == {"block"} and verdicts["http://poker.org"] == "block"
    assert verdicts["http://deep.org/a/b/c/1/casino"] == "block"


def test_small_branches_support_each_other(spark):
    # Three sections with one known bad page each; each by itself stays below the limit of 0.8.
    rows = [(f"http://a.org/{s}/{i}", True if i == 0 else None) for s in ("x", "y", "z") for i in range(9)]
    rows += [(f"http://a.org/good/{i}", False) for i in range(9)] + [(f"http://a.org/new/{i}", None) for i in range(9)]
    frame = spark.createDataFrame(rows, "url string, bad boolean")
    from pyspark.sql import functions as F

    found = {r["url"]: r["verdict"] for r in url_filter.judged(frame, [], F.col("bad")).collect()}
    assert {v for u, v in found.items() if u.split("/")[3] in "xyz"} == {"block"}
    assert {v for u, v in found.items() if u.split("/")[3] in ("good", "new")} == {"allow"}


def test_no_urls(spark):
    assert url_filter.judged(spark.createDataFrame([], "url string"), RULES).collect() == []
