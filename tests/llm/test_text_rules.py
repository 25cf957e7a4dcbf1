"""Quality rules, line windows and shards on small made-up documents."""

from collections import Counter

import pytest

from curbwatch.llm import line_frequency, line_windows, slots

SCHEMA = "doc_id long, text string, source string, n_chars long, line string, removed int"
LONG = " ".join(f"word{k}" for k in range(40))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), "mine", 7) for i, t, s in rows], SCHEMA)


def slow_counts(text):
    """The same counts, the long way."""
    words = (text or "").encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x y\nx y\n\n \nx y", "é 中文 #a|b <c> 😀",
    "\x0ba\x0cb\rc  d\te\x85f", " ".join(["p q r s t u v"] * 9), LONG + "\n" + LONG, "b c d e f g b c d e f h " * 3, "w " * 3000])
def test_counts_equal_the_slow_way(spark, text):
    r = line_frequency.measured(docs(spark, [(1, text, "s")]), ["doc_id"]).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_counts(text)


def test_boilerplate_goes_and_depleted_documents_too(spark):
    notice = "Subscribe to our made-up newsletter today and never miss another invented story again"
    own = [(k, f"{LONG} {k}\n{notice.upper()}", "a") for k in range(30)]
    thin = [(100, f"{notice}\nbye {notice[:9]}", "a")]
    elsewhere = [(200, f"{LONG} b\n{notice}", "b"), (201, None, None), (None, LONG, None)]
    kept = {r.doc_id: r for r in line_frequency.keep_good_documents(docs(spark, own + thin + elsewhere)).collect()}
    assert set(kept) == {*range(30), 200, None}
    assert kept[3].text == f"{LONG} 3" and kept[3].n_chars == len(kept[3].text)
    assert kept[200].text.endswith(notice) and kept[200].line == "mine"


def test_copies_of_one_text_are_not_boilerplate(spark):
    got = line_frequency.judge_documents(docs(spark, [(k, LONG, "a") for k in range(60)])).collect()
    assert len(got) == 60 and all(r.kept and r.removed is None for r in got)


def test_later_passages_are_removed(spark):
    rows = [(1, "a\nb\nc\nd", "s"), (2, "x\nA \n\nb\nc\nd\ny", "s"), (3, "a\nb\nz", "s"), (4, None, "s"), (5, "", "s"),
            (6, "q\nq\nq\nq\nq", "s"), (7, "a\nb\nc", "s"), (7, "a\nb\nc", "s")]
    got = [(r.doc.doc_id, r.n_lines, r.n_removed, r.cleaned) for r in line_windows.remove_repeated_lines(docs(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 4, 0, "a\nb\nc\nd"), (2, 7, 5, "x\ny"), (3, 3, 0, "a\nb\nz"), (4, 0, 0, None), (5, 1, 0, ""),
        (6, 5, 4, "q"), (7, 3, 3, ""), (7, 3, 3, "")], key=str)
    assert {r.doc_id for r in line_windows.keep_first_passages(docs(spark, rows)).collect()} == {1, 2, 3, 4, 5, 6}


def test_empty_tables(spark):
    none = docs(spark, [])
    assert line_frequency.keep_good_documents(none).collect() == []
    assert line_windows.keep_first_passages(none).collect() == []
    assert slots.shard_records(none, 3, f"{slots_path(spark)}").collect() == []


def slots_path(spark):
    from curbwatch.session import run_dir
    return run_dir(spark, "slot_map")


def test_shards_are_even_gapless_and_versioned(spark):
    rows = [(k if k % 50 else None, "x" * (k * 37 % 900), "s") for k in range(3000)] + [(8, None, "s")] * 2
    path = slots_path(spark)
    got = slots.shard_records(docs(spark, rows), 7, path).collect()
    assert len(got) == len(rows)
    held = Counter()
    for r in got:
        held[r.shard] += r["size"]
    assert set(held) == set(range(7)) and max(held.values()) <= 1.01 * min(held.values())
    for shard in range(7):
        assert sorted(r.place for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    first, second = (slots.read_map(spark, path, v).count() for v in (1, 2))
    assert first == second == slots.SLOTS


def test_rebalancing_keeps_most_slots():
    shard_of = {s: s % 4 for s in range(400)}
    sizes = {s: (10 if s % 4 else 30, 1) for s in range(400)}
    new = slots.rebalanced(shard_of, sizes, 4)
    held = Counter()
    for slot, shard in new.items():
        held[shard] += sizes[slot][0]
    assert max(held.values()) - min(held.values()) <= 30
    assert all(new[s] == shard_of[s] for s in shard_of if s % 4)  # only the overfull shard gives slots away
