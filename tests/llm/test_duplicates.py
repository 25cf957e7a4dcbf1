"""SimHash groups, repeated passages and leaks, each against a brute-force version."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from curbwatch.llm import decontamination, repeats
from curbwatch.operators.components import _contracted, connected_components


def slow_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    random.seed(1)
    links = [(k, k + 1) for k in range(100, 160)] + [(random.randrange(90), random.randrange(90)) for _ in range(60)] + [(5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_a_long_chain_takes_few_jobs(spark):
    links = spark.range(3000).select("id", F.col("id") + 1)
    spark.sparkContext.setJobGroup("chain", "links of a chain")
    assert connected_components(links.toDF("a", "b")).where("root = 0").count() == 3000
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 40
    spark.sparkContext.setJobGroup("", "")


@pytest.mark.parametrize("most_held", [0, 5, 1000])
def test_contracted_links_connect_the_same(spark, most_held):
    random.seed(most_held)
    links = [tuple(sorted(random.sample(range(300), 2), reverse=True)) for _ in range(250)]
    got = _contracted(spark.createDataFrame(links, "node long, other long").repartition(3), most_held).collect()
    nodes = {n for link in links for n in link}
    assert groups_of(nodes, got) == groups_of(nodes, links) and len(got) <= len(links)
    assert all(r.node > r.other for r in got)


def near_copies():
    random.seed(7)
    words = [f"w{k}" for k in range(500)]
    base = [[random.choice(words) for _ in range(300)] for _ in range(5)]
    texts = [None, "", " \n", "Two words", "two  WORDS", "É é"]
    for text in base:
        texts.append(" ".join(text))
        for k in range(4):
            other = list(text)
            other[random.randrange(300)] = f"new{k}"
            texts.append(" ".join(other))
    return texts


def slow_removal(texts, n):
    first = {}
    for k, t in enumerate(texts):
        for i in range(len(t) - n + 1):
            first.setdefault(t[i:i + n], k)
    for k, t in enumerate(texts):
        cut = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if first[t[i:i + n]] < k:
                cut[i:i + n] = b"\1" * n
        yield bytes(x for x, c in zip(t, cut) if not c)


@pytest.mark.parametrize("letters, block_bytes", [("abcdefgh é", 10**6), ("ab", 2000), ("a", 500)])
def test_repeats_equal_brute_force(spark, letters, block_bytes):
    random.seed(len(letters))
    parts = ["".join(random.choice(letters) for _ in range(random.randint(0, 300))) for _ in range(6)]
    texts = [None, "", "short"]
    for _ in range(40):
        text = list("".join(p[random.randint(0, len(p)):][:random.randint(0, 200)] for p in random.choices(parts, k=random.randint(0, 4))))
        for _ in range(random.randint(0, 3)):
            if text:
                text[random.randrange(len(text))] = random.choice(letters)
        texts.append("".join(text))
    texts += texts[-3:]  # exact copies
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, anchor int")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, block_bytes=block_bytes).collect()}
    for k, left in enumerate(slow_removal([(t or "").encode() for t in texts], repeats.LENGTH)):
        assert got[k].cleaned == left
        assert sum(s["last"] - s["first"] for s in got[k].spans) == got[k].n_bytes - len(left)


def test_repeats_of_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).collect() == []
    text = "a passage that is long enough to be looked for in every other document"
    got = repeats.remove_repeats(spark.createDataFrame([(3, text), (3, text), (3, text + "!"), (4, text), (None, "x")], schema)).collect()
    assert sorted((r.doc_id or 0, len(r.cleaned)) for r in got) == [(0, 1), (3, len(text)), (3, len(text)), (3, len(text) + 1), (4, 0)]


def test_rows_of_equal_id_keep_their_own_spans(spark):
    random.seed(4)
    texts = ["".join(random.choices("abcdefgh", k=80)) for _ in range(800)]
    shared = "".join(random.choices("ijklm", k=60))
    rows = [(1, texts[0]), (1, shared), (9, texts[0] + "!"), (9, "before " + shared), *((9, t) for t in texts)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted(r.cleaned.decode() for r in got if r.doc_id == 9)
    assert left == sorted(["", "!", "before ", *texts[1:]])


def leak_cases():
    random.seed(9)
    words = [f"term{k}" for k in range(2000)]
    items = [[random.choice(words) for _ in range(n)] for n in (60, 40, 14, 7, 4)]
    other = lambda n: [random.choice(words) for _ in range(n)]
    swapped = [w if k % 9 else "SWAPPED" for k, w in enumerate(items[0])]
    docs = {1: (other(50) + items[0] + other(50), {0}), 2: (other(3) + swapped, {0}), 3: (items[1][10:30], {1}), 4: (other(500), set()),
            5: (other(9) + items[3] + items[2], {2, 3}), 6: (items[4] * 3, set()), 7: (items[1][:9], set()),
            8: ([w if k % 2 else "other" for k, w in enumerate(items[0])], set()), 9: (items[1] + items[0], {0, 1})}
    return items, docs


@pytest.mark.parametrize("n", range(decontamination.SHORTEST_ITEM, 2 * decontamination.MIN_WORDS))
def test_masks_hit_every_similar_stretch(n):
    # Longer stretches hold one of these lengths that is as similar.
    masks = decontamination.MASKS if n >= decontamination.MIN_WORDS else decontamination.SHORT_MASKS
    seeds = [sum(1 << k + at for k, mark in enumerate(m) if mark == "1") for m in masks for at in range(n - len(m) + 1)]
    for replaced in itertools.combinations(range(n), n // 5):
        words = sum(1 << k for k in replaced)
        assert any(not seed & words for seed in seeds), replaced


@pytest.mark.parametrize("n, replaced", [(5, [2]), (7, [3]), (10, [3, 6]), (11, [4, 6]), (12, [4, 8])])
def test_short_items_with_replaced_words_are_found(n, replaced):
    item = [f"term{k}" for k in range(n)]
    leaked = ["other" if k in replaced else w for k, w in enumerate(item)]
    benchmark = decontamination.Benchmark([(1, " ".join(item).encode())])
    found, = benchmark.leaks([" ".join(["before", *leaked, "after"]).encode()])
    assert [(x["first_word"], x["n_words"]) for x in found] == [(1, n)]


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_leaks(spark, block_chars):
    from pyspark.sql import functions as F
    items, docs = leak_cases()
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(99, None), (98, "")], "item_id long, text string")
    rows = [(k, " \n".join(t).upper(), "x") for k, (t, _) in docs.items()] + [(20, None, "x"), (21, "", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    got = {r.doc_id: r.found for r in frame.select("doc_id", decontamination.leaks(F.col("text"), benchmark, block_chars).alias("found")).collect()}
    assert {k: {x.item_id for x in found} for k, found in got.items()} == {**{k: want for k, (_, want) in docs.items()}, 20: set(), 21: set()}
    assert (got[1][0].first_word, got[1][0].n_words, got[1][0].similarity) == (50, 60, 1.0)
    clean = decontamination.without_leaks(frame, benchmark)
    assert clean.columns == frame.columns and {r.doc_id for r in clean.collect()} == {4, 6, 7, 8, 20, 21}
    assert decontamination.without_leaks(frame, benchmark.limit(0)).count() == len(rows)
