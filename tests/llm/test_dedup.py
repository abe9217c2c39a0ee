"""Exact, near and line deduplication against plain Python over the same rows."""

import re
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from foldwise.llm import components, exact_dedup, line_dedup, simhash


def sorted_rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_copies_name_the_smallest_id(docs, crowded, rows):
    same = defaultdict(list)
    for doc_id, text, *_ in rows:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = [(i, min((x for x in ids if x is not None), default=None), len(ids)) for ids in same.values() for i in ids]
    got = exact_dedup.mark_copies(docs)
    assert sorted_rows(got.select("doc_id", "keep_id", "group_size")) == sorted(want, key=repr)
    assert {r["doc_id"] for r in got.where("not kept").collect()} == {2, 4}
    assert sorted_rows(exact_dedup.mark_copies(crowded)) == sorted_rows(got)


def test_shared_lines_stay_in_the_last_document(docs, crowded, rows):
    got = line_dedup.drop_shared_lines(docs)
    texts = Counter((r["doc_id"], r["text"]) for r in got.collect())
    want = Counter((i, f"Own line {i - 10}\nlast {i - 10}" if i in range(10, 15) else t or "") for i, t, *_ in rows)
    assert texts == want
    assert {r["n_dropped"] for r in got.where("doc_id between 10 and 14").collect()} == {1}
    assert sorted_rows(line_dedup.drop_shared_lines(crowded).select(got.columns)) == sorted_rows(got)


def test_four_documents_are_too_few_to_drop_a_line(docs):
    assert line_dedup.drop_shared_lines(docs.where("doc_id < 14")).where("n_dropped > 0").isEmpty()


def reference_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, crowded, rows):
    got = simhash.group_near_copies(docs)
    assert {(r["doc_id"], r["fingerprint"]) for r in got.collect()} == {(i, f"{reference_print(t):016x}") for i, t, *_ in rows}
    groups = {r["doc_id"]: r["component_id"] for r in got.collect()}
    assert (groups[1], groups[2], groups[3], groups[4], groups[5]) == (1, 1, 3, 3, 5)
    assert got.count() == len(rows)
    assert sorted_rows(simhash.group_near_copies(crowded)) == sorted_rows(got)


def test_one_row_of_each_group_stays(spark, docs, no_docs):
    # Made up for the test: repeated rows, one id for two texts, and two texts without an id.
    texts = [f"{word} " * 3 + f"stands first among the {word} words of this {word} text" for word in ("red", "green", "blue", "grey")]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, "Another one.")]
    frame = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], docs.schema).repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, frame, "")
    want = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, "Another one.")]
    assert kept.columns == docs.columns
    assert sorted_rows(kept.select("doc_id", "text")) == sorted(want, key=repr)
    assert corpus_pipeline.keep_one_of_near_copies(spark, no_docs, "").isEmpty()


def test_links_are_all_pairs_within_four_bits(spark):
    import random

    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(150)}
    for value in list(values):
        for flips in (1, 3, 4, 5):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [v - (v >> 63 << 64) for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "print long")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert sorted(map(tuple, simhash.link_fingerprints(frame).collect())) == sorted(want)


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 160)} | {301: 300}


@pytest.mark.parametrize("operator", [exact_dedup.mark_copies, line_dedup.drop_shared_lines, simhash.group_near_copies])
def test_empty_table(no_docs, operator):
    assert operator(no_docs).isEmpty()


def test_line_stage_keeps_columns_of_any_name(spark, docs):
    from pyspark.sql import functions as F

    named = docs.withColumns({"n_lines": F.lit(-1), "n_chars": F.lit(0).cast("long"), "_id": F.lit("x")})
    kept = corpus_pipeline.drop_shared_lines(spark, named, "")
    assert kept.columns == named.columns and kept.count() == docs.count()
    assert {(r["n_lines"], r["_id"]) for r in kept.collect()} == {(-1, "x")}
    assert kept.where("n_chars != length(text)").isEmpty()
