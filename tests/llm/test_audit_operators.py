"""Filter audit, conversation trie and personal data against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import pytest

from reelstar.llm import filter_audit, personal_data, prefix_trie
from reelstar.llm.spilling_queue import SpillingQueue

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# Filter audit.

def made_documents() -> list[tuple]:
    """Made-up texts that fail every mix of filters, with copies over several parts."""
    rng = random.Random(1)
    rows = []
    for i in range(150):
        few = rng.random() < 0.5
        words = [f"w{rng.randrange(20 if rng.random() < 0.4 else 5000)}" for _ in range(rng.choice([0, 5, 199]) if few else 230)]
        text = " ".join(words) + rng.choice(["", " ABC" * 20, " a|b", "\t# É"])
        rows.append((i, rng.choice([text, text, None, rows[0][1] if rows else "one"]), rng.choice(["aa", "bb", "", None])))
    return rows


def failed_filters(rows: list[tuple]) -> list[str]:
    first: dict[str, int] = {}
    for key, text, _ in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    out = []
    for key, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < key,
        }
        out.append("".join(f for f, failed in tests.items() if failed))
    return out


def test_filters_in_every_order(spark):
    rows = made_documents()
    labels = {i: (i % 3 > 0, i % 5 == 0) for i in range(0, 150, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as good", "1 as part").repartition(5)
    marked = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(docs, marked)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_orders(counts, "ABCDE").collect()}

    failed = failed_filters(rows)
    expected = {}
    for part in {r[2] or "" for r in rows}:
        of_part = [(f, *labels.get(r[0], (False, False))) for f, r in zip(failed, rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = of_part
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                total[name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(name in x[0] for x in of_part) - len(gone), sum(x[0] == name for x in of_part),
                    sum(x[1] for x in gone), sum(x[2] for x in gone), name,
                ]
        for order in map("".join, permutations("ABCDE")):
            for step in range(1, 6):
                expected[part, order, step][-1] = total[order[step - 1]]
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_repeated_rows_and_null_keys_fail_as_copies(spark):
    docs = spark.createDataFrame([(None, "a|b", "aa"), (1, "a|b", "aa"), (1, "a|b", "bb"), (1, "a|b", "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.failed): (r.documents, r.good, r.toxic) for r in filter_audit.count_failures(docs, labels).where("documents > 0").collect()}
    assert got == {("aa", "AD"): (1, 0, 0), ("aa", "ADE"): (2, 2, 2), ("bb", "ADE"): (1, 1, 1)}
    none = filter_audit.count_failures(docs.limit(0), labels)
    assert filter_audit.audit_orders(none, "ABCDE").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_adjacent_swaps_meet_every_order_once(n):
    order, seen = list(range(n)), {tuple(range(n))}
    swaps = list(filter_audit.adjacent_swaps(n))
    for i in swaps:
        order[i], order[i + 1] = order[i + 1], order[i]
        seen.add(tuple(order))
    assert len(seen) == len(swaps) + 1 == len(list(permutations(range(n))))


# Conversation trie.

def expected_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(q[: len(p)] == p and len(q) > len(p) for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(ids), len(path), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shards", ["1", "3", "40"])
def test_trie_matches_all_prefixes(spark, shards):
    rng = random.Random(2)  # made-up chat turns, a third of the conversations alike
    conversations = {
        i: [("user", "same"), ("assistant", "é😀")] * 2 if i % 3 == 0 else [(rng.choice("ua"), rng.choice(["", "b", "cc"])) for _ in range(rng.randrange(7))]
        for i in rng.sample(range(100_000), 300)
    }
    rows = [(c, t, role, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = [tuple(r) for r in prefix_trie.build_trie(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got))
    assert set(got) == expected_trie(conversations)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(5, None, None, None), (5, 1, "a", "x"), (5, 1, "a", "x"), (-7, None, "", ""), (None, 1, "a", "x")]
    got = {tuple(r) for r in prefix_trie.build_trie(spark.createDataFrame(rows, schema)).collect()}
    assert got == expected_trie({5: [("", ""), ("a", "x"), ("a", "x")], -7: [("", "")]})
    assert prefix_trie.build_trie(spark.createDataFrame([], schema)).count() == 0


def test_spilling_queue_sorts():
    rng = random.Random(3)
    queue, held = SpillingQueue(most=50), []
    for _ in range(5000):
        if held and rng.random() < 0.4:
            held.sort()
            assert queue.first() == held[0]
            assert queue.pop() == held.pop(0)
        else:
            item = rng.randrange(1000), rng.random()
            queue.push(item)
            held.append(item)
    assert [queue.pop() for _ in held] == sorted(held)
    assert queue.first() is None


# Personal data.  All addresses and numbers are made up for these tests.

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> str:
    tests = {
        "email": lambda m: True,
        "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
        "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if tests[kind](m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def found_spans(spark, texts: list[str | None]) -> list[list]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return [r.spans for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]


def test_main_kinds_match_plain_patterns(spark):
    rng = random.Random(4)
    pieces = ["a@b.c", "@", ".", "-", "+", " ", "é😀", "1", "25", "192.168.0.1", "0256", "(", ")", "x_%", "\n", "4111 1111 1111 1111", "+1 (212) 555-0100", "b.d+e@f.g"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(800)]
    for text, spans in zip(texts, found_spans(spark, texts)):
        main = [s for s in spans if s.kind in PLAIN]
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in main) == plain_spans(text), text


def test_added_kinds_need_checks_and_context(spark):
    texts = [
        None,
        "",
        "My IBAN is DE89 3704 0044 0532 0130 00 THE end",
        "GB82WEST12345698765432 but not GB82WEST12345698765433",
        "social security number 123-45-6789",
        "part 123-45-6789",
        "write to me: é a@b.example",
        "version 10.0.0.1",
    ]
    got = [[(s.kind, s.start, s.end) for s in spans if s.kind != "card"] for spans in found_spans(spark, texts)]
    assert got == [
        [], [], [("iban", 11, 38)], [("iban", 0, 22)], [("ssn", 23, 34)], [], [("email", 15, 26)], [("ip", 8, 16)],
    ]
    scores = [spans[0].score for spans in found_spans(spark, ["mail me: a@b.cd, my e-mail", "a@b.cd", "version 10.0.0.1"])]
    assert scores == [1.0, 0.7, 0.3]


def test_texts_with_very_many_matches(spark):
    text = "10.0.0.1 é\n" * 30_000 + "9" * 200_000 + "a" * 300_000 + ".1" * 50_000
    spans = found_spans(spark, [text])[0]
    assert [s.start for s in spans if s.kind == "ip"][:30_000] == list(range(0, 330_000, 11))
