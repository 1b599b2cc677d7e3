"""Phrase mining, lexical search and stored token ids against plain Python on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimkit.llm import collocations, lexical_search, token_planes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n long, key long, rank int, part int, score double"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["Red", "fox", "runs", "é", "naïve", "x1", "the", "it's", "ÄB", "a-b", " ", "2024", "don't"]
    texts = []
    for _ in range(300):
        text = ""
        for _ in range(rng.choice([1, 5, 30, 80])):
            text += rng.choice(["red fox runs", rng.choice(words), rng.choice(words)]) + rng.choice([" ", " ", " ", "  ", ", ", "\n", "\t", ". "])
        texts.append(text)
    texts += [None, "", " \n ", texts[0], texts[0], "word " * 9000, "z" * 3000, "<|endoftext|> end <|endoftext|>", "　 a  b \u0085 c"]
    # The columns after lang carry names that the operators also use inside.
    return [(i, t, [None, "en", "fr"][i % 3], 1, 2, 3, 4, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _collocations(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = row[2] or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (row[1] or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        gone = {p[i : i + k] for p, n in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n >= 80 * found[p[i : i + k]]}
        scored = []
        for p, n in phrases.items():
            if p not in gone:
                score, cut = min((2_000_000 * n // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, rank, p.decode(), -n, one, two, total[lang], -score) for rank, (score, n, p, one, two) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("ranks", [collocations.RANKS, 5])
def test_collocations_equal_plain_counts(docs, rows, ranks):
    got = collocations.collocations(docs, per_language=40, least=6, ranks=ranks).collect()
    assert sorted(map(tuple, got)) == _collocations(rows, 6, 40)


def test_pairs_are_counted_in_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    one = np.concatenate([rng.integers(0, 40, 300_000), rng.integers(0, 9_000, 5_000), -rng.integers(1, 9, 500)])
    other = np.concatenate([rng.integers(0, 40, 300_000), -rng.integers(1, 9, 500), rng.integers(0, 9_000, 5_000)])
    got = {(a, b): n for a, b, n in zip(*(x.tolist() for x in collocations.count_pairs(one, other)), strict=True)}
    assert got == Counter(zip(one.tolist(), other.tolist(), strict=True))


def _ranking(docs, items, best):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(row[0], Counter(pattern.findall((row[1] or "").translate(LOWER)))) for row in docs]
    texts, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(pattern.findall((text or "").translate(LOWER)))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc, c in counts:
            size = 10 + 90 * c.total() * texts // words
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_chars", [lexical_search.BLOCK_CHARS, 20])
def test_search_equals_scoring_every_document(spark, docs, rows, block_chars):
    items = [(1, "the red FOX"), (2, "naïve äb ÄB 2024"), (3, None), (4, ""), (5, "unknown"), (6, "word z"), (6, "runs"), (7, "x1"), (7, "x1")]
    got = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), best=7, block_chars=block_chars).collect()
    assert sorted(map(tuple, got)) == _ranking(rows, items, 7)


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_token_ids_survive_their_planes(spark, docs, rows, scratch, plane_bits):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several tasks, though the texts are few
    token_planes.write_token_ids(docs, scratch, TOKENIZER, plane_bits=plane_bits, chunk_ids=900)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_planes.read_token_ids(spark, scratch).collect()}
    start = 0
    for row in rows:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        assert got[row[0]] == (start, ids)
        start += len(ids)
    index = spark.read.parquet(f"{scratch}/index").orderBy("start").collect()
    assert len({r["part"] for r in index}) > 4 and len(index) > 12 and index[-1]["start"] + index[-1]["n_ids"] == start and sum(r["n_docs"] for r in index) == len(rows)


def test_empty_corpus(spark, docs, scratch):
    none = docs.limit(0)
    token_planes.write_token_ids(none, scratch, TOKENIZER)
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    results = [token_planes.read_token_ids(spark, scratch), lexical_search.search(none, items), collocations.collocations(none)]
    assert [r.count() for r in results] == [0, 0, 0]
