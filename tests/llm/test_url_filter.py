"""URL verdicts: rules against plain Python, and the model's accuracy on URLs it has not seen."""

import os
import random

from landfall.llm.url_filter import judge_urls, learn_weights, page_verdicts

LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def rule(host, path):
    fits = [r for r in LISTED if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def check(rows, urls, key):
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(urls[r[key]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule(host, path))
        assert r["verdict"] == LISTED.get(r["rule"], "block" if r["score"] > 0.5 else "allow")


def test_stored_pages(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{source}/pages.parquet").collect()}
    check(page_verdicts(spark, source).collect(), urls, "page_id")


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme/net/", "http://", "HTTP://A.NET", "http://a.NET/x?y#z", "x://example.net/en/://b", "x://notexample.net/en/1",
        "x://example.net/en", "x://example.com/de/1", "x://sub.example.com/de/", "x://a.org/fr/b", "x://org/fr/", "x://a.net:80/", "x://a.org?/fr/",
        "x://İ.net/", "a\nb://c.net/d\ne", "x://a.net/" + "y" * 100_000,
    ]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "id long, url string, host int")
    rows = judge_urls(pages, learn_weights(pages.selectExpr("url", "'block' AS verdict").limit(0))).select("id", "judged.*").collect()
    check(rows, dict(enumerate(urls)), "id")


def test_model_tells_unseen_urls_apart(spark):
    rng = random.Random(5)
    names = ["casino", "pills", "garden", "museum"]  # made up for the test
    made = [(f"https://{n}{rng.randrange(10**6)}.example/{rng.randrange(10**6)}", "block" if n in names[:2] else "allow") for n in names * 60]
    table = spark.createDataFrame(made, "url string, verdict string")
    weights = learn_weights(table.limit(160))
    rows = judge_urls(spark.createDataFrame(made[160:], "url string, verdict string"), weights, rules=()).select("verdict", "judged.verdict").collect()
    assert sum(a == b for a, b in rows) >= 0.95 * len(rows)
