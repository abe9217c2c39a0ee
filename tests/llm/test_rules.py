"""Quality rules, licence scans, URL verdicts and source mixes on small tables."""

import re
from collections import Counter

from pyspark.sql import functions as F

from foldwise.llm import licenses, mixing, outliers, urls


def test_text_counts(docs, crowded, rows):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    names = ["n_words", "word_chars", "n_dup_lines", "n_repeat_words"]
    more = [(90, "a b c d e\nx\na b c d e\nx\na b c d e", None, None), (91, "a a a a a a", None, None)]
    both = docs.unionByName(docs.sparkSession.createDataFrame(more, docs.schema))
    got = Counter(tuple(r) for r in outliers.text_counts(both, ["doc_id"]).select("doc_id", *names).collect())
    assert got == Counter((r[0], *count(r[1])) for r in [*rows, *more])
    assert outliers.judge_texts(crowded).count() == len(rows)


def test_outliers_of_a_group_go(spark, no_docs):
    plain = [(n, " ".join(f"word{(n * 7 + k * k) % 97}" for k in range(60)), "en", "a") for n in range(200)]
    loud = [(1000 + n, text.upper().replace(" ", "*** "), "en", "a") for n, text, *_ in plain[:20]]
    judged = outliers.judge_texts(spark.createDataFrame(plain + loud, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == {r[0] for r in loud}
    assert outliers.judge_texts(no_docs).isEmpty()


def test_outliers_of_small_groups_go(spark):
    # Junk made up for the test: alone in its source, in its language, and without either.
    plain = [(n, " ".join(f"word{(n * 7 + k * k) % 97}" for k in range(60)), "en", "a") for n in range(200)]
    loud = plain[0][1].upper().replace(" ", "*** ")
    small = [(1000, loud, "en", "b"), (1001, loud, "fr", "b"), (1002, loud, None, None), (1003, loud, "en", None)]
    good = [(2000, plain[1][1], "en", "c"), (2001, plain[2][1], "fr", None), (2002, plain[3][1], None, "a")]
    judged = outliers.judge_texts(spark.createDataFrame(plain + small + good, "doc_id long, text string, lang string, source string"))
    assert judged.count() == 207
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == {1000, 1001, 1002, 1003}


def test_contained_licences_give_way(spark, no_docs):
    texts = [
        "Released under the GNU Lesser General Public License v2.1, see file.",
        "an Apache License; not the  apache-license 2.0, nor CC BY", "MIT License MIT License", "success is licensed", None, ""]
    found = licenses.scan_licenses(spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "n int, text string, labels string"))
    rows = {r["n"]: r for r in found.collect()}
    assert rows[0]["labels"] == ["lgpl-2.1"] and rows[0]["certainty"] == 1.0
    assert set(rows[1]["labels"]) == {"apache", "apache-2.0", "cc-by"} and rows[1]["n_words"] == 12
    assert [d["start"] for d in rows[2]["detections"] if d["base"]] == [0, 2]
    assert [rows[n]["labels"] for n in (3, 4, 5)] == [[], [], []]
    assert licenses.scan_licenses(no_docs).isEmpty()


def test_short_names_identifiers_and_licence_texts(spark):
    cases = [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]), ("CC-BY-NC-SA", ["cc-by-nc-sa"]), ("cc by-sa 3.0 and MIT License", ["cc-by-sa", "mit"]),
        ("Creative Commons Attribution-NoDerivatives 4.0 International License", ["cc-by-nd"]),
        ("Creative Commons Attribution Non-Commercial 3.0 License", ["cc-by-nc"]), ("Creative Commons Attribution Share Alike", ["cc-by-sa"]),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", ["cc-by-nc-sa"]), ("CC BY 4.0", ["cc-by-4.0"]), ("CC BY", ["cc-by"]),
        ("Expat License", ["mit"]), ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport isc", ["apache-2.0", "mit"]),
        ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ["mit"]),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted if: * Neither the name of X", ["bsd-3-clause"]),
        ("a BSD 3-Clause file", ["bsd-3-clause"]), ("a success, with permission of the apache people", [])]
    found = licenses.scan_licenses(spark.createDataFrame(cases, "text string, want array<string>"))
    assert {r["text"]: sorted(r["labels"]) for r in found.collect()} == dict(cases)


def test_longest_rule_wins_then_the_list(spark):
    pages = [
        (1, "https://a.example.net/en/1", "example.net/en/", "allow"), (2, "http://A.Example.NET/de/1?x", "net/", "block"),
        (3, "http://notexample.com/de/1", None, "allow"), (4, "x://example.com/de/", "example.com/de/", "block"),
        (5, "http://www.bad.org/page.html#top", None, "block"), (6, "https://bad.org/page/?a=b", None, "block"),
        (7, "https://bad.org/other", None, "allow"), (8, "http://foo.net", None, "allow"), (9, None, None, "allow"),
        (10, "no scheme", None, "allow"), (11, "https://x.org?q=http://example.net/en/", None, "allow"),
        (1, "https://a.example.net/en/1", "example.net/en/", "allow")]
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("http://bad.org/page",)], "url string")
    frame = spark.createDataFrame([(p[0], p[1], "x") for p in pages], "page_id int, url string, rule string")
    got = urls.judge_urls(frame, rules, listed)
    assert sorted(map(tuple, got.select("page_id", "rule", "verdict").collect())) == sorted((p[0], p[2], p[3]) for p in pages)
    assert urls.judge_urls(frame.limit(0), rules, listed.limit(0)).isEmpty()


def test_unwanted_hosts_are_told_by_whole_words(spark):
    # Host names made up for the test.
    unwanted = ["http://free-bets.example.com/a", "https://www.Cheap-Pills.example.org", "x://adult-x.example.net/", "http://me@win.casino:80/",
                "http://m.ads-track.example.com", "http://spam-farm.example.com?q"]
    fine = ["http://adulteducation.org/", "http://alphabets.example.com/", "http://spamalot.example.com/casino", "http://essex.example.org", "casino", None]
    frame = spark.createDataFrame([(u,) for u in unwanted + fine], "url string")
    assert {r["url"] for r in frame.where(urls.on_unwanted_host(F.col("url"))).collect()} == set(unwanted)


def test_mix_meets_targets(spark, docs, crowded, no_docs):
    sizes = [(n, "w " * (1 + n * n % 90), ("a", "b", "c", None)[min(3, n % 7)]) for n in range(2000)]
    frame = spark.createDataFrame(sizes, "doc_id long, text string, source string")
    weight = F.col("place") % 3 + 1
    plan = mixing.plan_mix(frame, weight)
    for row in plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row["taken"] - row["target"]) <= 90
    assert plan.agg(F.max("copies")).first()[0] <= 3
    assert sorted(map(repr, mixing.plan_mix(frame.repartition(5), weight).collect())) == sorted(map(repr, plan.collect()))
    mixed = mixing.mix_sources(crowded, weight)
    assert mixed.columns == crowded.columns
    assert mixed.count() == mixing.plan_mix(docs, weight).agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(no_docs, weight).isEmpty()


def test_full_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, F.col("place") + 1).collect()}
    assert got == {"a": 30.0, None: 300.0, "b": 780.0}
