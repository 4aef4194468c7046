"""Shards and URL verdicts. All addresses are made up."""

from strata.llm import queries, sharding


def test_another_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(5000)
    rows = ids.select(sharding.rendezvous_shard(ids.id, [1.0, 1.0, 2.0]).alias("a"), sharding.rendezvous_shard(ids.id, [1.0, 1.0, 2.0, 1.0]).alias("b")).collect()
    assert {r.b for r in rows if r.a != r.b} == {3}
    assert abs(sum(r.a == 2 for r in rows) / 5000 - 0.5) < 0.03


def test_slots_have_no_gaps_with_null_and_repeated_keys(spark):
    keys = spark.createDataFrame([(i % 3, None if i % 5 == 0 else i // 2) for i in range(100)], "shard int, k long")
    rows = sharding.number_slots(keys, "shard", "k", "slot", blocks=4).collect()
    for shard in range(3):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_url_verdicts(spark):
    urls = [None, "x", "http://A.Org", "http://EXAMPLE.org/en/12?x", "http://u.com/fr/#a", "http://spam.net/a/?utm_x=1&b=2", "https://www.spam.net/a.html?b=2#q", "http://notexample.org/es/", "http://spam.net/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listing = spark.createDataFrame([("http://m.spam.net/a?b=2",), (None,)], "url string")
    got = [tuple(r)[1:] for r in queries.judged_urls(pages, listing).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.org", "", None, "allow"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("u.com", "/fr/", "com/fr/", "allow"),
        ("spam.net", "/a/", None, "block"),
        ("www.spam.net", "/a.html", None, "block"),
        ("notexample.org", "/es/", "org/", "allow"),
        ("spam.net", "/b", None, "allow"),
    ]
