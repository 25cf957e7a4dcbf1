"""Conversation repair against trying every sequence of edits; all turns are made up."""

import hashlib
import itertools
import random
import re

from curbwatch.llm import turn_repair
from curbwatch.llm.jobs import repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string, kind string"


def slow_repair(turns, most_insertions=2):
    """The cheapest edits of (role, text, fault) rows, then the least letters, and what is left."""
    best = None
    for per_gap in itertools.product(range(most_insertions + 1), repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            letters, cost, left = "", 0, []
            for gap, turn, edit in itertools.zip_longest(per_gap, turns, edits):
                letters += "I" * gap
                left += [("?", "")] * gap
                cost += 3 * gap
                if turn is None:
                    continue
                role, text, fault = turn
                letters += edit
                if edit == "D":
                    cost += 4
                elif fault in ("blank", "duplicate"):
                    break
                else:
                    cost += 3 * (edit == "R") + 3 * (fault == "truncated")
                    left.append((role if edit == "K" else "?", text))
            else:
                # Relabelled and inserted turns take the role that their place asks for.
                system = bool(left) and left[0][0][:1] == "s"
                named = [(role if role != "?" else ("assistant" if (k - system) % 2 else "user"), text) for k, (role, text) in enumerate(left)]
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in named)):
                    found = (cost, letters, "\n".join(f"{role}:{text}" for role, text in named))
                    best = min(best or found, found)
    return best


def slow_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = text.encode().split()
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1][-1:] in b".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_equal_trying_everything(spark):
    random.seed(4)
    rows, conversations = [], {}
    for conv_id in range(150):
        turns = [(random.choice(("user", "assistant", "user", "assistant", "system", "tool", "")), random.choice(("", " \t", "Yes.", "Why? ", "an", "é\x0b")))
                 for _ in range(random.randrange(5))]
        numbers = sorted(random.sample(range(9), len(turns)))
        conversations[conv_id] = (numbers, turns)
        rows += [(conv_id, n, role or None, text or None, "x", "y") for n, (role, text) in zip(numbers, turns)]
    random.shuffle(rows)
    got = {r.conv_id: r for r in repair_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {k for k, (n, _) in conversations.items() if n}
    for conv_id, r in got.items():
        numbers, turns = conversations[conv_id]
        checked = slow_faults(turns)
        cost, audit, left = slow_repair(checked)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(left.encode()).hexdigest()), turns
        faults = [fault for _, _, fault in checked]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == numbers[-1] - numbers[0] + 1 - len(numbers)


def test_null_and_repeated_turn_numbers(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 5, "assistant", "Yes."), (2, None, "user", "Well?")]
    got = {r.conv_id: r for r in repair_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].audit, got[1].cost, got[1].duplicate, got[1].gaps) == ("KDKD", 8, 2, 0)
    assert (got[2].audit, got[2].cost, got[2].gaps) == ("KI", 3, 0)


def test_long_conversations_and_none(spark):
    turns = [("u" if k % 2 else "a", None) for k in range(3001)]
    assert turn_repair.cheapest_edits(turns) == "I" + "K" * 3001 and turn_repair.cheapest_edits([]) == ""
    assert repair_digests(spark.createDataFrame([], SCHEMA)).collect() == []
