"""URL rules against a plain restatement, and the language models on made-up URLs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from wardline.llm.url_filter import ALLOW, BLOCK, START, judged_urls, log_ratios

SCHEMA = "page_id long, url string, host int, row string, gram string"


def pages(spark, urls):
    return spark.createDataFrame([(i, u, 1, "x", "y") for i, u in enumerate(urls)], SCHEMA)


def test_rules_and_parts(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", BLOCK),
        "https://www.Example.net/en/1?q=/de/#x": ("www.example.net", "/en/1", "example.net/en/", ALLOW),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", BLOCK),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", BLOCK),
        "http://x.org/fr/a://b.net/": ("x.org", "/fr/a://b.net/", "org/fr/", ALLOW),
        "ftp://net": ("net", "", None, None),
        "http://a.net?x/y": ("a.net", "", None, None),
        "//a.net/x": ("", "", None, None),
        "": ("", "", None, None),
        "http://ÀÉ.Org/fr/\n?": ("ÀÉ.org", "/fr/\n", "org/fr/", ALLOW),
    }
    urls = [*cases, None]
    got = {r["page_id"]: r for r in judged_urls(pages(spark, urls)).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = cases.get(url, ("", "", None, None))
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert verdict in (None, got[i]["verdict"])
    assert got[len(urls) - 1]["verdict"] == got[urls.index("")]["verdict"] == ALLOW


def test_ratios_equal_those_of_two_plain_models(spark):
    rng, order = random.Random(3), 2
    texts = [(rng.choice([ALLOW, BLOCK, None]), "".join(rng.choices("abc/", weights=[5, 3, 1, 1], k=rng.randint(0, 9)))) for _ in range(60)]
    grams = [(label, (START * order + t)[i : i + order + 1]) for label, t in texts for i in range(len(t))]
    followers = {v: defaultdict(Counter) for v in (ALLOW, BLOCK)}
    for label, g in grams:
        for k in range(order + 1) if label else ():
            followers[label][g[order - k : order]][g[-1]] += 1
    characters = len({g[-1] for _, g in grams})

    def share(model, context, character):
        before = share(model, context[1:], character) if context else 1 / characters
        seen = followers[model][context]
        return (seen[character] + len(seen) * before) / (seen.total() + len(seen)) if seen else before

    counts = spark.createDataFrame(
        [(g, sum(x == (ALLOW, g) for x in grams), sum(x == (BLOCK, g) for x in grams)) for g in {g for _, g in grams}], f"gram string, {ALLOW} long, {BLOCK} long"
    )
    for gram, ratio in log_ratios(counts, order).collect():
        expected = math.log(share(BLOCK, gram[:-1], gram[-1]) / share(ALLOW, gram[:-1], gram[-1]))
        assert abs(ratio / 1e6 - expected) < 2e-6


def test_urls_without_a_rule_go_with_those_they_resemble(spark):
    rng = random.Random(5)
    rules = [("good", "/", ALLOW), ("bad", "/", BLOCK)]
    word = {"good": ["garden", "river", "recipe", "letters"], "bad": ["casino", "pills", "jackpot", "winbig"]}
    urls, kinds = [], []
    for i in range(900):
        kind = rng.choice(["good", "bad"])
        site = "-".join(rng.choices(word[kind], k=2))
        urls.append(f"http://{site}.{kind if i % 3 else 'other'}/{rng.choice(word[kind])}/{rng.randint(1, 999)}")
        kinds.append(kind)
    for frequent in (1 << 16, 20):
        got = judged_urls(pages(spark, urls), rules, frequent_grams=frequent).collect()
        assert len(got) == len(urls)
        right = [(r["verdict"] == BLOCK) == (kinds[r["page_id"]] == "bad") for r in got if r["rule"] is None]
        assert len(right) == 300 and sum(right) >= 295


def test_tables_without_pages_or_without_rejected_urls(spark):
    assert judged_urls(pages(spark, [])).count() == 0
    got = judged_urls(pages(spark, ["http://a.org/fr/x"] * 30 + ["http://b.com/" + "y" * 100_000])).collect()
    assert len(got) == 31 and {r["verdict"] for r in got} == {ALLOW}
