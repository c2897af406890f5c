"""Address rules and the words of hosts."""

import pytest

from immolake.llm import url_filter
from immolake.llm.url_filter import Rule

RULES = [Rule("org", "/", "allow"), Rule("a.org", "/x/", "block"), Rule("a.org", "/x/1", "allow")]


@pytest.fixture(scope="module")
def model():
    return url_filter.fit()


def test_splits(model):
    assert url_filter.split_name("freecasinobonus", model) == ["free", "casino", "bonus"]
    assert url_filter.split_name("qzkvcasino", model) == ["qzkv", "casino"]
    assert url_filter.split_name("qzkv", model) == ["qzkv"]
    assert url_filter.split_name("", model) == []
    assert "".join(url_filter.split_name("thebook" * 5000, model)) == "thebook" * 5000


def test_held_out_names(model):
    """Names that the labelled lists do not hold as such."""
    unwanted = ["casinojackpot", "cheapviagraonline", "adultcams", "pokerbonus", "payday-cash", "freexxx", "buyspamlinks", "ads-pixel"]
    ordinary = ["citylibrary", "musicmuseum", "schoolnews", "gardenjournal", "thethth", "universityarchive", "bookguide", "qwhsti"]
    odds = {name: url_filter.unwanted_odds(url_filter.address_words(name, model), model) for name in unwanted + ordinary}
    assert {name for name, x in odds.items() if x > 0} == set(unwanted)


def test_wider_topics(model):
    for name in ["bestgambling", "baccarat-vip", "nude-rolex", "casino-win", "free-bets", "ads-track", "spam-farm", "cheap-pills",
                 "blog.adult-x.example.com"]:
        assert url_filter.unwanted_odds(url_filter.address_words(name, model), model) > 0, name


def test_each_name_left_out():
    """Every labelled name, judged by models that were counted without it."""
    sides = [[name.strip() for name in text.split(",")] for text in (url_filter.UNWANTED_NAMES, url_filter.ORDINARY_NAMES)]
    right = [0, 0]
    for side, names in enumerate(sides):
        for name in names:
            model = url_filter.fit(*[",".join(x for x in other if x != name) for other in sides])
            odds = url_filter.unwanted_odds(url_filter.address_words(name.replace(" ", ""), model), model)
            right[side] += (odds > 0) == (side == 0)
    assert right[0] > 0.75 * len(sides[0]) and right[1] > 0.85 * len(sides[1]), right


def test_words_are_counted_on_tables(spark):
    texts = spark.createDataFrame([("Sussex, sussex\nis a county ab",), ("http sussex",), (None,)], "text string")
    counted = url_filter.count_words(texts)
    assert counted == {"sussex": 3, "county": 1, "http": 1}
    assert url_filter.split_name("sussexcasino", url_filter.fit()) != ["sussex", "casino"]
    assert url_filter.split_name("sussexcasino", url_filter.fit(counted=counted)) == ["sussex", "casino"]
    pages = spark.createDataFrame([("http://sussexcounty.net/",), ("http://sexcams.net/",)], "url string")
    judged = {r.host: r.verdict for r in url_filter.judge(pages, [], texts=texts).collect()}
    assert judged["sussexcounty.net"] == "allow" and judged["sexcams.net"] == "block"


def test_judge(spark):
    urls = ["http://A.org/x/2?q#f", "https://www.a.org/x/1", "http://ba.org/x/", "http://a.org", "http://casino-win.net/a", "http://b.net/casino/poker#x",
            "http://b.net/?casino", "casino.net/x", "", None, "x://y://z/", "http://B.net/\nx"]
    pages = spark.createDataFrame([(n, u, "old") for n, u in enumerate(urls)], "page_id long, url string, host string")
    found = [tuple(r)[2:] for r in url_filter.judge(pages, RULES).orderBy("page_id").collect()]
    assert found == [
        ("a.org", "/x/2", "a.org/x/", "block"), ("www.a.org", "/x/1", "a.org/x/1", "allow"), ("ba.org", "/x/", "org/", "allow"),
        ("a.org", "", None, "allow"), ("casino-win.net", "/a", None, "block"), ("b.net", "/casino/poker", None, "block"),
        ("b.net", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("y:", "//z/", None, "allow"),
        ("b.net", "/\nx", None, "allow")]
    assert url_filter.judge(pages.limit(0), RULES).collect() == []
    assert url_filter.judge(pages.limit(5), []).where("rule IS NOT NULL").count() == 0
