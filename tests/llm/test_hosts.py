"""URL rules and learned host reputations."""

from ledgerline.llm.hosts import judge


def test_rules_and_reputation(spark):
    urls = [
        "https://Example.NET/en/x", "http://a.example.net/de/", "http://example.com/de/a?b", "http://org/fr/", "http://x.org/fr", None, "no-scheme.net/",
        "http://bad.shop.test/1", "http://good.shop.test/1", "http://other.shop.test/1", "http://notexample.com/de/", "x://h\n/p\n#f",
    ]
    pages = spark.createDataFrame([(i, u, "z", 0.5) for i, u in enumerate(urls)], "page_id long, url string, host string, domain double")
    outcomes = [("bad.shop.test", 1)] * 40 + [("good.shop.test", 0)] * 40 + [("fine.test", 0)] * 60 + [(None, 1), ("fine.test", None)]
    rows = {r["page_id"]: r for r in judge(pages, spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert [rows[i]["rule"] for i in range(7)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None]
    assert [rows[i]["verdict"] for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (rows[5]["host"], rows[5]["path"], rows[6]["host"]) == ("", "", "")
    assert [rows[i]["verdict"] for i in (7, 8, 9)] == ["block", "allow", "allow"]
    assert rows[10]["rule"] is None and (rows[11]["host"], rows[11]["path"]) == ("h\n", "/p\n")


def test_without_labels_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.test/")], "page_id long, url string")
    nothing = spark.createDataFrame([], "host string, bad int")
    assert [r["verdict"] for r in judge(pages, nothing).collect()] == ["allow"]
    assert judge(pages.limit(0), nothing).count() == 0
