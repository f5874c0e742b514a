"""Tests for listed and learned URL filtering rules. All hosts are fictitious."""

import random
from collections import Counter
from itertools import combinations

from basketry.llm.queries import URL_LIST
from basketry.llm.urls import VERDICT_LIST_SCHEMA, UrlRules, apply_verdict_list
from tests.llm.support import collect_row_counts, create_test_df

PAGES = "page_id BIGINT, url STRING"
LABELLED = "url STRING, verdict STRING"
URL_CASES = [
    (
        "https://WWW.Example.NET/en/1?x=/de/",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://myexample.net/en/#top", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?to=http://a.org/fr/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("://É.b.org/fr/\nx", "É.b.org", "/fr/\nx", "org/fr/", "allow"),
    (
        "http://" + "a." * 20_000 + "org/fr/",
        "a." * 20_000 + "org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
    (
        "http://shop.example.com/de/1",
        "shop.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    ("http://tied.test/", "tied.test", "/", "tied.test/", "block"),
    ("example.net/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def examples(seeds):
    """Yield (url, verdict, tokens) per seed. A URL is blocked only if it has both "free" and "prizes"."""
    for seed in seeds:
        choose = random.Random(seed).choice
        host = choose(["free", "news", "shop"])
        section = choose(["prizes", "sport"])
        query = choose(["a", "b", "c"])
        verdict = "block" if (host, section) == ("free", "prizes") else "allow"
        tokens = f"host:{host}", "host:test", f"path:{section}", f"query:{query}"
        yield f"http://{host}.test/{section}/{seed}?{query}", verdict, tokens


def make_labelled_urls(spark, paths):
    """Build a DataFrame with one labelled, hostless URL per (path segments, verdict) pair."""
    rows = [
        (f"http:///{'/'.join(segments)}/{n}", verdict)
        for n, (segments, verdict) in enumerate(paths)
    ]
    return create_test_df(spark, rows, LABELLED)


def brute_force_rules(paths, min_count, max_size):
    """Compute the expected association rules for `make_labelled_urls` by counting every token combination."""

    def iter_itemsets(tokens, max_length):
        return (
            itemset
            for n in range(1, max_length + 1)
            for itemset in combinations(tokens, n)
        )

    rows = [
        (sorted(f"path:{segment}" for segment in segments), verdict)
        for segments, verdict in paths
    ]
    counts = Counter(
        (itemset, verdict)
        for tokens, verdict in rows
        for itemset in iter_itemsets(tokens, max_size)
    )
    totals = {
        itemset: counts[itemset, "allow"] + counts[itemset, "block"]
        for itemset, _ in counts
    }
    return Counter(
        (
            min(itemset, key=lambda token: totals[token,]),
            itemset,
            verdict,
            n / len(rows),
            n / totals[itemset],
        )
        for (itemset, verdict), n in counts.items()
        if n >= min_count and n / totals[itemset] >= 0.9
        if all(
            counts[subset, verdict] / totals[subset] < n / totals[itemset]
            for subset in iter_itemsets(itemset, len(itemset) - 1)
        )
    )


def collect_rules(model):
    return Counter(
        (rule.anchor, tuple(rule.antecedent), *rule[2:])
        for rule in model.rules.rows.collect()
    )


def test_verdict_list_applies_longest_matching_rule(spark, either_join):
    pages = create_test_df(spark, [(1, case[0]) for case in URL_CASES], PAGES)
    conflicting_rules = [("tied.test", "/", verdict) for verdict in ("block", "allow")]
    verdict_list = create_test_df(
        spark,
        [*URL_LIST, (None, "/", "block"), *conflicting_rules],
        VERDICT_LIST_SCHEMA,
    )
    assert collect_row_counts(apply_verdict_list(pages, verdict_list)) == Counter(
        (1, *case) for case in URL_CASES
    )


def test_rules_match_brute_force_and_classify_unseen_urls(spark, either_join, tmp_path):
    training_rows = list(examples(range(300)))
    rows = [
        *(row[:2] for row in training_rows),
        training_rows[0][:2],
        (None, "block"),
        ("http://free.test/", None),
    ]
    model = UrlRules.fit(create_test_df(spark, rows, LABELLED), min_support=0.05)

    counts = Counter(
        (itemset, row[1])
        for row in training_rows
        for n in (1, 2, 3)
        for itemset in combinations(row[2], n)
    )
    confidences = {
        rule: n / (counts[rule[0], "allow"] + counts[rule[0], "block"])
        for rule, n in counts.items()
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if counts[rule] >= 15 and confidence >= 0.9
    }
    expected = {
        (itemset, verdict, counts[itemset, verdict] / 300, confidence)
        for (itemset, verdict), confidence in strong_rules.items()
        if not any(
            set(other) < set(itemset)
            and other_verdict == verdict
            and strong_rules[other, other_verdict] >= confidence
            for other, other_verdict in strong_rules
        )
    }
    assert {
        (tuple(rule.antecedent), *rule[2:]) for rule in model.rules.rows.collect()
    } == expected
    model.save(str(tmp_path / "rules"))
    loaded_rules = UrlRules.load(spark, str(tmp_path / "rules")).rules
    assert (
        sorted(loaded_rules.rows.collect()) == sorted(model.rules.rows.collect())
        and loaded_rules.n_bytes == model.rules.n_bytes
    )

    unseen_rows = [row[:2] for row in examples(range(1_000, 1_050))]
    unseen_rows += [
        ("http://free.example.net/en/prizes", "allow"),
        ("http://news.net/", "block"),
        (None, "allow"),
    ] * 2
    verdicts_df = model.judge(
        create_test_df(spark, [(None, url) for url, _ in unseen_rows], PAGES),
        create_test_df(spark, URL_LIST, VERDICT_LIST_SCHEMA),
    )
    assert collect_row_counts(verdicts_df, "url", "verdict") == Counter(unseen_rows)


def test_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    verdicts = {"x": "block", "y": "allow"}
    rows = [
        (f"http://{host}.test/{path}/{n}", verdicts[host])
        for host in verdicts
        for n in range(9)
    ]
    rules = UrlRules.fit(create_test_df(spark, rows, LABELLED)).rules.rows
    assert collect_row_counts(rules, "anchor", "verdict") == Counter(
        [("host:x", "block"), ("host:y", "allow")]
    )


def test_finds_all_rules_when_long_url_template_dominates(spark, either_join):
    template = [f"t{letter}" for letter in "abcdefghijklmn"]
    rng = random.Random(0)
    paths = (
        [(template, "block")] * 120
        + [(template, "allow")] * 40
        + [(["news"], "allow")] * 160
    )
    paths += [([*template, "casino"], "block")] * 6
    for _ in range(80):
        segments = rng.sample(["p", "q", "r", "s", "u", "v"], 3)
        verdict = (
            "block" if {"p", "q"} <= set(segments) or rng.random() < 0.3 else "allow"
        )
        paths.append(([*template[: rng.choice([0, 11, 12, 14])], *segments], verdict))
    model = UrlRules.fit(make_labelled_urls(spark, paths), max_size=3)
    actual = collect_rules(model)
    expected = brute_force_rules(paths, 3, 3)
    assert len(actual) == len(expected) and actual == expected
    verdicts_df = model.judge(
        create_test_df(spark, [(1, "http://new.test/casino")], PAGES),
        create_test_df(spark, [], VERDICT_LIST_SCHEMA),
    )
    assert collect_row_counts(verdicts_df, "learned_rule", "verdict") == Counter(
        [("path:casino", "block")]
    )


def test_learns_long_antecedents_when_labels_require_them(spark):
    subsets = [
        (subset, segments)
        for segments in ("abcd", "pqrst")
        for n in range(6)
        for subset in combinations(segments, n)
    ]
    paths = [
        (subset, "block" if len(subset) == len(segments) else "allow")
        for subset, segments in subsets
    ] * 3
    actual = collect_rules(UrlRules.fit(make_labelled_urls(spark, paths)))
    assert sorted(len(rule[1]) for rule in actual if rule[2] == "block") == [4, 5]
    assert actual == brute_force_rules(paths, 3, 5)


def test_handles_empty_input(spark):
    model = UrlRules.fit(create_test_df(spark, [], LABELLED))
    verdict_list = create_test_df(spark, [], VERDICT_LIST_SCHEMA)
    assert (
        model.judge(create_test_df(spark, [(1, "http://a.net/")], PAGES), verdict_list)
        .first()
        .verdict
        == "allow"
    )
    assert model.judge(create_test_df(spark, [], PAGES), verdict_list).isEmpty()
    assert UrlRules.fit(
        create_test_df(spark, [(str(n), "block") for n in range(9)], LABELLED)
    ).rules.rows.isEmpty()
