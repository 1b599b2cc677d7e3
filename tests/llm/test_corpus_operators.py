"""Corpus operators on small made-up texts, against brute force where a result can be stated."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimkit.llm.components import connected_components
from dimkit.llm.decontamination import ItemIndex, find_items
from dimkit.llm.deep_shallow import sorted_order
from dimkit.llm.factorization import Model, score, train
from dimkit.llm.fingerprints import fingerprint_likeness, fingerprints, level_counts
from dimkit.llm.licenses import scan_licenses
from dimkit.llm.line_dedup import SIMILARITY, deduplicate_lines, drop_repeated_lines, line_sets, nearest_earlier, word_ranks
from dimkit.llm.members import may_hold, member_filters
from dimkit.llm.mixing import mix_sources, poisson_steps
from dimkit.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from dimkit.llm.quality import quality_scores
from dimkit.llm.repeated_passages import drop_repeated_passages
from dimkit.llm.toxicity import toxicity_features, toxicity_scores
from dimkit.llm.url_filter import UrlJudge, filter_urls, host_and_path

SCHEMA = "doc_id long, text string, source string, n_chars long, node long, id long, line string"
VOCABULARY = ["".join(p) for p in __import__("itertools").product(["ba", "ko", "Ri", "tu"], repeat=3)]


def _text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(VOCABULARY) + ("\n" if rng.random() < 0.06 else " ") for _ in range(words))


def _changed(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base = [_text(rng, rng.choice([3, 12, 60, 150, 400])) for _ in range(40)]
    near = [_changed(rng, rng.choice(base), rng.choice([0, 1, 2, 5])) for _ in range(60)]
    return [*base, *near, None, "", "  \n ", "one", "one", base[0] * 30, "é" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The columns after n_chars carry names that the operators also use inside.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, len(t or ""), 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _groups(texts: list[str | None], size: int, least: Fraction) -> list[int]:
    sets = []
    for t in texts:
        w = _words(t)
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and Fraction(len(a & sets[j]), len(a | sets[j])) >= least:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize(("size", "least"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, size, least):
    got = {r["id"]: r["component"] for r in near_duplicate_groups(docs, size, least).collect()}
    assert [got[i] for i in range(len(texts))] == _groups(texts, size, least)


def test_repeated_rows_leave_one_document(docs, texts):
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(set(_groups(texts, 5, Fraction(4, 5))))
    assert kept.columns == docs.columns


@pytest.mark.parametrize("least_words", [5, 1])
def test_line_removal_equals_a_sequential_pass(docs, texts, least_words):
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = set(_words(line))
            if len(words) < least_words:
                kept.append(line)
                continue
            if not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                kept.append(line)
            seen.append(words)
        expected.append(None if text is None else "\n".join(kept))
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, least_words=least_words).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_short_repeated_lines_are_removed(spark, scratch):
    rows = [(1, "All rights reserved.\none two three four five\n\nEnd"), (2, "end\nsix\n\nall rights reserved."), (3, "two one five four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    expected = {1: rows[0][1], 2: "six\n", 3: ""}
    for cleaned in (deduplicate_lines(spark, scratch), corpus_pipeline.drop_lines(spark, docs, scratch)):
        assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == expected


def test_unrelated_long_lines_are_not_compared_word_by_word(spark):
    rng = random.Random(4)
    # Made-up lines of 250 out of 2,000 words: all share words, none resembles another.
    lines = [" ".join(f"w{i}" for i in rng.sample(range(2000), 250)) for _ in range(60)]
    copy = lines[7].rsplit(" ", 20)[0]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate([*lines, copy])], "_id long, _row long, text string")
    found = line_sets(docs, "text", word_ranks(docs, "text"), SIMILARITY, 1)
    nodes = found.select(F.struct("id", "line", "row").alias("first"), "*")
    near = nearest_earlier(nodes, SIMILARITY).join(nodes.select(F.col("node").alias("b"), "id"), "b")
    assert {(r["id"], r["others"]) for r in near.collect()} == {(60, 0)}
    kept = {r["_id"]: r["text"] for r in drop_repeated_lines(docs, "_id").collect()}
    assert kept == {i: t for i, t in enumerate([*lines, ""])}


def test_long_lines_with_a_few_other_words_are_removed(spark):
    rng = random.Random(6)
    # Made-up lines of 150 words; each copy has 8 words replaced.
    lines = [[f"w{i}" for i in rng.sample(range(3000), 150)] for _ in range(40)]
    copies = [[*line[8:], *(f"x{n}y{i}" for i in range(8))] for n, line in enumerate(lines)]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines + copies)], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_repeated_lines(docs).where("text <> ''").collect()} == set(range(40))


def test_lines_with_many_common_words_are_compared_in_groups(spark):
    rng = random.Random(5)
    # Made-up lines of 40 out of 60 words: each word is in hundreds of thousands of pairs.
    lines = [rng.sample(range(60), 40) for _ in range(1150)]
    lines += [sorted(line[: rng.choice([31, 32, 36])]) for line in rng.sample(lines, 50)]
    sets = np.zeros((len(lines), 60), np.int64)
    for i, line in enumerate(lines):
        sets[i, line] = 1
    shared, sizes = sets @ sets.T, sets.sum(axis=1)
    alike = np.tril(5 * shared >= 4 * (sizes[:, None] + sizes - shared), -1).any(axis=1)
    docs = spark.createDataFrame([(i, i, " ".join(f"w{w}" for w in line)) for i, line in enumerate(lines)], "_id long, _row long, text string")
    kept = {r["_id"] for r in drop_repeated_lines(docs, "_id").where("text <> ''").collect()}
    assert alike.sum() > 25 and kept == set(np.flatnonzero(~alike).tolist())
    nodes = line_sets(docs, "text", word_ranks(docs, "text"), SIMILARITY, 1).select(F.struct("id", "line", "row").alias("first"), "*")
    assert "Generate" not in nearest_earlier(nodes, SIMILARITY)._jdf.queryExecution().toString()  # no shuffled row per word


def test_copies_without_lines_leave_one_document(spark):
    rows = [(4, ""), (3, " \n\t"), (5, None), (2, "one"), (6, "two words"), (7, "one"), (8, "\n\u00e9")]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(2, "one"), (3, " \n\t"), (6, "two words"), (8, "\n\u00e9")]


def test_repeated_passages_equal_all_substrings(docs, texts):
    length, counts = 80, {}
    data = [(t or "").encode() for t in texts]
    for t in data:
        for i in range(len(t) - length + 1):
            counts[t[i : i + length]] = counts.get(t[i : i + length], 0) + 1
    got = {r["doc_id"]: r for r in drop_repeated_passages(docs, length=length, seed=20).collect()}
    for i, t in enumerate(data):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                gone[k : k + length] = True
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(t, gone, strict=False) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(t), int(gone.sum()))


def test_deep_shallow_order():
    rng = random.Random(1)
    for _ in range(300):
        base = bytes(rng.choice(b"ab") for _ in range(70))
        strings = [base[: rng.randrange(70)] + bytes(rng.choice(b"abc") for _ in range(rng.randrange(5))) for _ in range(20)]
        assert [strings[i] for i in sorted_order(strings)] == sorted(strings)


def test_benchmark_items_are_found_inside_long_texts(spark):
    rng = random.Random(5)
    item, other = _text(rng, 25), _text(rng, 30)
    long = _text(rng, 5000)
    rows = [(1, f"{long} {item} {long}"), (2, long), (3, None), (4, ""), (5, _changed(rng, item, 8)), (6, item.upper())]
    items = spark.createDataFrame([(10, item), (11, other), (12, None), (13, "")], "item_id long, text string")
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), items, block_chars=100)
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found.collect()} == {1: [10], 2: [], 3: [], 4: [], 5: [], 6: [10]}


def test_short_benchmark_items_are_found_inside_texts(spark):
    items = [(1, "two three"), (2, "Four"), (3, "one two three four"), (4, "two three"), (5, "three two"), (6, "six seven eight nine ten")]
    rows = [(1, "zero one two\nTHREE four five two three"), (2, "two three"), (3, "two"), (4, "three"), (5, "five six seven eight nine ten")]
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: sorted(x["item_id"] for x in r["leaks"]) for r in found.collect()}
    assert got == {1: [1, 2, 3, 4], 2: [1, 4], 3: [], 4: [], 5: [6]}


def test_benchmark_lookups_grow_with_the_size_of_items():
    sizes = [1, 4, 9, 12, 30, 60, 120, 5000]
    items = [" ".join(f"w{n}x{i}" for i in range(n + 4)) for n in sizes]
    index = ItemIndex(list(range(len(items))), items, 5, 0.8)
    assert np.bincount(index.owners).tolist() == [1, 1, 4, 4, 7, 8, 8, 9]
    # Without its last or first fifth, each item is still contained; without more, it is not.
    for n, item in enumerate(items):
        words, spare = item.split(), sizes[n] // 5
        texts = [" ".join(words[: len(words) - spare]), " ".join(words[spare:]), " ".join(words[spare + 1 :])]
        assert [[x["item_id"] for x in found] for found in index.find(pa.array(texts, pa.large_string()))] == [[n], [n], []]


def test_license_notices(spark):
    rng = random.Random(6)
    rows = [(1, _text(rng, 900) + "\nreleased under the MIT license\n" + _text(rng, 900)), (2, "Licensed under CC BY-NC 4.0."),
            (3, "the license of the driver"), (4, None), (5, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in found} == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: []}


def test_license_notices_by_version_and_relative(spark):
    # Common wordings, put together for the test.
    gnu = "it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation, either version {} of the License, or"
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: ... in the documentation and/or other materials provided with the distribution.\n{}THIS SOFTWARE IS PROVIDED BY")
    clause = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.\n")
    notices = {
        "Licensed under the MIT License": ["MIT"],
        "licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "licensed under the GNU General Public License, version 9.": ["GPL"],
        gnu.format("General", "2"): ["GPL-2.0"],
        gnu.format("General", "3"): ["GPL-3.0"],
        gnu.format("General", "9"): ["GPL"],
        gnu.format("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu.format("Lesser General", "3"): ["LGPL-3.0"],
        gnu.format("Affero General", "3"): ["AGPL-3.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format(clause): ["BSD-3-Clause"],
        "a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "License: GPLv3": ["GPL-3.0"],
    }
    filler = _text(random.Random(7), 300)
    rows = [(i, f"{filler}\n{notice}\n{filler}") for i, notice in enumerate(notices)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in found} == dict(enumerate(notices.values()))


def test_urls(spark):
    judge = UrlJudge({"com/": "allow", "a.com/x/": "block"}, ["sex"], ["free", "win"], 2)
    assert host_and_path("HTTP://Www.A.com?x/y") == ("www.a.com", "") and host_and_path(None) == ("", "")
    assert judge.judge("http://b.a.com/x/1")[2:4] == ("a.com/x/", "block")
    assert judge.judge("http://aa.com/x/1")[2:4] == ("com/", "allow")
    assert judge.judge("http://essex.org/free")[3] == "allow"
    assert judge.judge("http://free-win.org/")[3] == "block" and judge.judge("http://free-free.org/")[3] == "allow"
    odd = spark.createDataFrame([(None,), ("",), ("no scheme",)], "url string")
    assert {r["judged"]["verdict"] for r in filter_urls(odd).collect()} == {"allow"}


def test_mixing_reaches_the_target_shares(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 5.0)], "source string, weight double")
    weights = weights.where("source <> 'c'")
    mixed = mix_sources(docs, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(7_500, rel=0.05) and counts["b"] == pytest.approx(22_500, rel=0.05)
    steps = spark.range(1).select(poisson_steps(F.lit(2.5)).alias("s")).first()["s"]
    assert steps[:3] == pytest.approx([0.0820850, 0.2872975, 0.5438131], abs=1e-6) and steps[-1] == pytest.approx(1)


def test_fingerprints(spark, docs, texts):
    marked = fingerprints(docs, level_counts(docs))
    prints = {r["doc_id"]: r["fingerprint"] for r in marked.collect()}
    assert prints[100] == prints[101] and prints[103] == prints[104] != prints[101]
    rng = random.Random(8)
    one, other = _text(rng, 800), _text(rng, 800)
    pair = spark.createDataFrame([(one, one[: len(one) // 2] + other[len(one) // 2 :], other)], "a string, b string, c string")
    for c in "abc":
        pair = fingerprints(pair, level_counts(docs), c, f"f{c}")
    row = pair.select(fingerprint_likeness("fa", "fb").alias("near"), fingerprint_likeness("fa", "fc").alias("far")).first()
    assert row["near"] > 0.3 > row["far"]


@pytest.mark.parametrize(("score", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_classifiers_on_held_out_documents(spark, score, label):
    # Made-up insults; two nonsense words mark the texts of label 1.
    rng = random.Random(9)
    rows = [(i, _text(rng, 60) + (" zogrub flimp" if i % 3 == 0 else ""), 300) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, n_chars long")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias(label)).where("doc_id < 900")
    scored = score(docs, labels)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0 and scored.count() == 902
    right = scored.where("held_out and doc_id < 900").select(((F.col("score") >= 0.5) == (F.col("doc_id") % 3 == 0)).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.95


def test_large_batches_are_scored_in_parts(spark):
    size = 1 << 18
    model = Model(0.0, np.ones(size, np.float32), np.zeros((size, 4), np.float32), np.ones(size, np.float32))

    def features(batch):
        found = toxicity_features(batch)
        return found if batch.column("text").nbytes < 1_500_000 else (found[0][:0], found[1][:0], found[2] * 0)

    docs = spark.range(0, 40, 1, 1).select("id", F.when(F.col("id") != 7, F.repeat(F.concat(F.lit("word "), "id", F.lit(" ")), 15_000)).alias("text"))
    scores = {r["id"]: r["score"] for r in score(docs, model, features, ["text"]).collect()}
    assert len(scores) == 40 and scores.pop(7) == 0.5 and min(scores.values()) > 0.8


def test_interactions_are_learnt_without_single_effects():
    # Made-up words: each alone says nothing about the label, both or neither do.
    rng = random.Random(11)
    marks = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1500)]
    texts = [_text(rng, 60) + " zogrub" * a + " flimp" * b for a, b in marks]
    label = np.array([float(a == b) for a, b in marks])
    index, value, bounds = toxicity_features(pa.record_batch([pa.array(texts, pa.large_string())], ["text"]))
    cut = bounds[1000]
    model = train(index[:cut], value[:cut], bounds[:1001], label[:1000])

    def accuracy():
        return ((model.predict(index[cut:], value[cut:], bounds[1000:] - cut) >= 0.5) == label[1000:]).mean()

    assert accuracy() > 0.9
    model.factors[:] = 0
    assert accuracy() < 0.8


def test_columns_named_like_results_are_kept(spark, scratch):
    names = ["score", "held_out", "judged", "licenses", "removed_lines", "leaks"]
    text = "one two three four five six\n" * 2
    docs = spark.createDataFrame([(i, text + str(i), "s", "http://a.com/", *range(6)) for i in range(4)],
                                 f"doc_id long, text string, source string, url string, {', '.join(f'{n} long' for n in names)}")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(4)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "not in any text at all")], "item_id long, text string")
    labels.write.parquet(f"{scratch}/labels.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    results = [toxicity_scores(docs, labels), quality_scores(docs.withColumn("n_chars", F.lit(9)), labels), filter_urls(docs), scan_licenses(docs),
               drop_repeated_lines(docs), *(stage(spark, docs, scratch) for _, stage in corpus_pipeline.STAGES)]
    for result in results:
        assert {tuple(r) for r in result.select(*names).collect()} <= {tuple(range(6))} and result.schema["score"].dataType == docs.schema["score"].dataType


def test_pipeline_on_odd_documents(spark, scratch):
    rng = random.Random(12)
    item = _text(rng, 30)
    good = [_text(rng, 80) for _ in range(30)]
    # Made-up insults mark the toxic texts.
    texts = [*good, None, "", good[0], good[0] + " ", *(_text(rng, 40) + " zogrub flimp" for _ in range(30)), f"{good[1]} {item} {good[2]}"]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}" if i % 5 else None, i) for i, t in enumerate(texts)], "doc_id long, text string, source string, score long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    toxic = [(i, int("zogrub" in (t or ""))) for i, t in enumerate(texts) if t]
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids >= set(range(30)) and not ids & {i for i, t in toxic if t} and len(texts) - 1 not in ids and len(ids & {30, 31, 32, 33}) == 1
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= ids
    docs.limit(0).write.mode("overwrite").parquet(f"{scratch}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_a_tiny_source_is_repeated_very_often(spark):
    docs = spark.range(200_001).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") > 0, "a").otherwise("b").alias("source"))
    counts = {r["source"]: r["count"] for r in mix_sources(docs).groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(100_000, rel=0.02) and counts["b"] == pytest.approx(100_000, rel=0.02)


def test_benchmark_items_in_several_blocks(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(9)]
    docs = spark.createDataFrame([(i, f"a b {text} c") for i, text in items], "doc_id long, text string")
    found = find_items(docs, spark.createDataFrame(items, "item_id long, text string"), block_chars=150)
    assert all([x["item_id"] for x in r["leaks"]] == [r["doc_id"]] for r in found.collect())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [drop_near_duplicates(none), drop_repeated_lines(none), drop_repeated_passages(none), mix_sources(none), find_items(none, items),
               scan_licenses(none), fingerprints(none, level_counts(none)), toxicity_scores(none, labels), quality_scores(none, labels)]
    assert [r.count() for r in results] == [0] * len(results)


def _jobs(spark, name, work):
    spark.sparkContext.setJobGroup(name, name)
    out = work()
    spark.sparkContext.setJobGroup("", "")
    return out, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_components_are_read_without_computing_them_again(spark):
    groups = connected_components(spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 3)], "a long, b long"))
    rows, jobs = _jobs(spark, "components", groups.collect)
    assert sorted(map(tuple, rows)) == [(3, 3), (4, 3), (5, 3), (8, 8), (9, 8)]
    assert jobs == 1


def test_filters_of_two_columns_take_one_pass(spark):
    numbers = spark.createDataFrame([(7, -1), (None, 2), (1 << 40, None)], "a long, b long").repartition(3)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    a, b = member_filters(numbers.mapInArrow(count, numbers.schema), "a", "b")
    assert seen.value == 3
    assert may_hold(a, np.array([7, 1 << 40, 2, -1])).tolist() == [True, True, False, False]
    assert may_hold(b, np.array([7, 1 << 40, 2, -1])).tolist() == [False, False, True, True]
