import itertools
import random
import re

from courtside.llm.url_filters import UrlRule, filter_urls

RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "b.org", "/x/"), UrlRule("block", "b.org", "/x/1"),
         UrlRule("allow", "com", "/fr")]


def verdicts(spark, urls, **options):
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                               "page_id long, url string, host string, tokens string")
    return {r.page_id: tuple(r)[1:] for r in filter_urls(df, RULES, **options).collect()}


def test_hosts_paths_and_the_longest_rule(spark):
    urls = ["http://A.B.org/x/2?q#f", "https://b.org/x/12", "ftp://notb.org/x/", "x://org", "x://org?/", "no url", None, "",
            "a://com/fr#/", "a://c.com/FR", "a://e.net://f.org/", "a://É.org/\n/x"]
    assert verdicts(spark, urls, min_pages=100) == {
        0: ("a.b.org", "/x/2", "b.org/x/", "block"), 1: ("b.org", "/x/12", "b.org/x/1", "block"),
        2: ("notb.org", "/x/", "org/", "allow"), 3: ("org", "", None, "allow"), 4: ("org", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("com", "/fr", "com/fr", "allow"), 9: ("c.com", "/FR", None, "allow"),
        10: ("e.net:", "//f.org/", None, "allow"), 11: ("É.org", "/\n/x", "org/", "allow")}


def test_mined_tokens_block_other_hosts(spark):
    # pages below /x/ are about bets, made up for the test
    urls = [f"http://b.org/x/bets-{i}" for i in range(40)] + [f"http://c.org/news-{i}" for i in range(60)]
    urls += ["http://d.net/bets", "http://d.net/news", "http://d.net/"]
    found = verdicts(spark, urls)
    assert [found[i][2:] for i in (100, 101, 102)] == [(None, "block"), (None, "allow"), (None, "allow")]


def test_without_pages(spark):
    assert verdicts(spark, []) == {}


def test_many_copies_of_a_long_url(spark):
    """Forty words that always or nearly always occur together."""
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    urls = ["http://b.org/x/" + "-".join(words)] * 300
    urls += ["http://b.org/x/" + "-".join(w for j, w in enumerate(words) if j != i % 40) for i in range(300)]
    urls += ["http://c.org/news"] * 50 + ["http://d.net/" + "-".join(words[:30]), "http://d.net/news"]
    found = verdicts(spark, urls)
    assert [found[i][3] for i in (650, 651)] == ["block", "allow"]


def test_a_telling_pair_on_a_long_url(spark):
    """Fourteen words of a blocked URL are frequent, none of them alone means a
    blocked page, and two say the least; together these two do."""
    words = [f"w{chr(97 + i)}" for i in range(12)]
    urls = [f"http://b.org/x/{w}" for w in words for _ in range(10)] + [f"http://c.org/{w}" for w in words for _ in range(90)]
    urls += [f"http://b.org/x/{'-'.join(words)}-tea-owl"] * 20 + [f"http://c.org/{w}" for w in ("tea", "owl") for _ in range(216)]
    urls += ["http://d.net/tea-owl", "http://d.net/tea"]
    found = verdicts(spark, urls)
    assert [found[len(urls) - i][3] for i in (2, 1)] == ["block", "allow"]


def mined_by_hand(urls, labels, least, confidence):
    """Brute force: every combination of tokens; a URL is blocked if it has one
    that is frequent and confident enough."""
    def tokens(url):
        host, path = re.match(r"[^:]*://([^/]*)(.*)", url).groups()
        *names, top = host.split(".")
        return {f"top:{top}"} | {f"host:{w}" for w in names} | {f"path:{w}" for w in re.findall("[a-z]+", path)}

    known = [(tokens(u), label) for u, label in zip(urls, labels) if label]
    blocked = set()
    for i, own in enumerate(map(tokens, urls)):
        for part in itertools.chain.from_iterable(itertools.combinations(sorted(own), n) for n in range(1, len(own) + 1)):
            seen = [label for other, label in known if other.issuperset(part)]
            if seen.count("block") >= least and seen.count("block") >= confidence * len(seen):
                blocked.add(i)
                break
    return blocked


def test_same_verdicts_as_trying_every_combination(spark):
    rng = random.Random(3)
    words = ["red", "blue", "green", "tea", "milk", "owl"]
    hosts = ["b.org"] * 3 + ["c.org"] * 3 + ["red.net", "d.net", "e.net"]
    urls = [f"http://{rng.choice(hosts)}/{'x/' * rng.randint(0, 1)}{'-'.join(rng.sample(words, rng.randint(1, 4)))}" for _ in range(400)]
    found = verdicts(spark, urls, min_pages=6, min_confidence=0.6)
    labels = [found[i][3] if found[i][2] else None for i in range(len(urls))]
    want = mined_by_hand(urls, labels, 6, 0.6)
    free = [i for i in range(len(urls)) if labels[i] is None]
    assert {i for i in free if found[i][3] == "block"} == want.intersection(free)
    assert 0 < len(want.intersection(free)) < len(free)
