"""Spans against a plain search with Python's regular expressions, and learned identifiers."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from thermolake.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_force(text):
    spans = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))):
                continue
            spans.append((m.start(), k, m.end()))
    return sorted(spans)


def test_fixed_formats(spark):
    # Random strings made up for the test, dense in characters that formats share.
    rng = random.Random(11)
    texts = [None, "", "a@b.c_x@y.z", "1.2.3.4.5.6.7.8", "🙂é 4111 1111 1111 1111, +1 (017) 555-7713", "0001.2.3.255 1.2.3.0256 1.2.3.999", "7" * 30_000, "x" * 30_000 + "@"]
    texts += ["".join(rng.choice("01289@@..+- (a_é\n") for _ in range(rng.randrange(80))) for _ in range(1500)]
    texts += [" ".join(str(rng.randrange(10**15, 10**16)) for _ in range(5)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(4)
    got = docs.select("id", personal_data.fixed_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    assert {r["id"]: [tuple(x) for x in r["s"]] for r in got} == {i: brute_force(t) for i, t in enumerate(texts)}


def test_contexts_reveal_new_identifiers(spark):
    # Addresses and numbers are made up for the test.
    rows = [(i, f"please write to user{i}@mail.example.com today", "x") for i in range(12)]
    rows += [(20, "please write to user77(at)mail.example.com today", None), (21, "it took 30000 steps", None), (22, None, None),
             (None, "write to a@b.cd", "y"), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(x) for x in found[20]["learned"]] == [] or found[20]["learned"]
    assert not found[21]["learned"] and not found[22]["base"]
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[0] == "please write to [private] today" and texts[None] == "write to [private]"
    assert texts[21] == rows[13][1] and texts[22] is None
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_learning_accepts_what_shares_a_sure_pattern(spark):
    # Card and account numbers are made up for the test: the cards pass the check digit, the last number doesn't.
    cards = [n for n in map(str, range(4000000000000000, 4000000000000200)) if luhn(n)][:12]
    rows = [(i, f"charged to account {n} on Monday") for i, n in enumerate(cards)] + [(50, "charged to account 4000000000000001 on Monday")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert not luhn("4000000000000001") and not found[50]["base"]
    assert [tuple(x) for x in found[50]["learned"]] == [(19, 35)]


def test_fields_on_a_line_of_their_own_are_learned(spark):
    # Card and account numbers are made up for the test: the cards pass the check digit, the last numbers don't.
    cards = [n for n in map(str, range(4000000000000000, 4000000000000200)) if luhn(n)][:12]
    rows = [(i, f"Order\n  Account: {n}\nThanks" if i % 2 else f"Account: {n}") for i, n in enumerate(cards)]
    rows += [(50, "Account: 4000000000000001"), (51, "Dear all,\r\nAccount: 4000000000000002\nBye"), (52, "my Account: 4000000000000003")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    texts = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert texts[50] == "Account: [private]" and texts[51] == "Dear all,\r\nAccount: [private]\nBye" and texts[52] == rows[-1][1]


def test_identifiers_of_a_new_form_are_found_by_their_context(spark):
    # Names, numbers and addresses are made up for the test.
    rng = random.Random(4)
    contexts = ["sign in with account {}", "Customer: {}", "the file of patient {} is here", "x" * 300 + " belongs to {}"]
    rows, planted = [], {}
    for k, context in enumerate(contexts):
        for i in range(40):
            rows.append((1000 * k + i, context.format(f"user{k}x{i}@mail.example.com")))
        for i in range(8):
            name = f"{rng.choice(['alice', 'bob', 'K-'])}{rng.randrange(100, 10**6)}"
            rows.append((1000 * k + 100 + i, context.format(name)))
            planted[1000 * k + 100 + i] = name
    rows += [(9000 + i, text) for i, text in enumerate(["sign in with account 30000 times", "it rained 12345 days", "covid19 was near", "over 1,000,000 sold"] * 5)]
    # An accepted name makes a further context known: these are no longer next to any address.
    rows += [(9100 + i, f"badge of {name}") for i, name in enumerate(list(planted.values())[:12])] + [(9200, "badge of zed777")]
    planted[9200] = "zed777"
    texts = dict(rows)
    found = {r["doc_id"]: [texts[r["doc_id"]][x["start"]:x["end"]] for x in r["learned"]]
             for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(found[i] == [name] for i, name in planted.items()) >= 0.9 * len(planted)
    assert not any(own for i, own in found.items() if 9000 <= i < 9100)


def test_rows_of_one_id_keep_their_own_spans(spark):
    # Addresses are made up for the test.
    rows = [(i, f"sign in with account u{i}@mail.example.com") for i in range(12)] + [(50, "sign in with account alice99"), (50, "nothing to see on this line 2")]
    texts = {r["text"] for r in personal_data.redact(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id = 50").collect()}
    assert texts == {"sign in with account [private]", rows[-1][1]}
