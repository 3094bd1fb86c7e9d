"""Personal data in texts, against the plain patterns applied one by one. All values are made up."""

import random
import re
import time

from cardlens.llm import personal_data as module
from cardlens.llm.personal_data import (
    KINDS, find_personal_data, fit_model, plain_spans, redact)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True,
            "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def expected(text):
    return sorted(((k, m.start(), m.end()) for k, p in PATTERNS.items()
                   for m in re.finditer(p, text) if passes(k, m[0])),
                  key=lambda s: (s[1], KINDS.index(s[0])))


def card(rng):
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def phone(rng):
    return f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"


def test_plain_spans_match_the_patterns():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["7", "12", "255", ".", ".", "@", "a.b", "-", " ", "+", "(", "é",
                                   "@x.y", "4000056655665556", "+1 202 555 0143"])
                       for _ in range(rng.randint(0, 25)))
        assert [tuple(s) for s in plain_spans(text)[0]] == expected(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" * 100_000, "@" * 100_000):
        plain_spans(text)


def test_numbers_side_by_side_are_found_and_redacted(spark):
    rng = random.Random(4)
    rows = [(i, f"call {phone(rng)} now" if i % 2 else f"card {card(rng)} here", i)
            for i in range(300)]
    beside = [(1000 + i, f"x {phone(rng)} {card(rng)} y", 0) for i in range(40)]
    odd = [(2000, None, 1), (2001, "", 1), (2001, "version 3.0, clause 12", None), (None, "a@b.cd", 2)]
    docs = spark.createDataFrame(rows + beside + odd, "doc_id long, text string, plain int")
    got = {(r.doc_id, r.added is None): r for r in find_personal_data(docs).collect()}
    found = sum({s.kind for s in got[d, False].added} == {"phone", "card"} for d, _, _ in beside)
    assert found >= 36
    assert all(not got[d, False].added for d, _, _ in rows)
    clean = redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = {(r.doc_id, r.text) for r in clean.collect()}
    assert {(0, "card [CARD] here"), (1, "call [PHONE] now"), (None, "[EMAIL]"), (2000, None),
            (2001, ""), (2001, "version 3.0, clause 12")} <= texts


def test_other_formats_are_found(spark):
    rows = ["ring (212) 555-0187 today", "ring 212-555-0187 today", "Tel. 030 1234 5678 abends",
            "write to jane.roe at example dot com soon", "write to jroe [at] example [dot] org",
            "on 2024-05-12 at noon we sold 1,250 of 3,400 units", "look at example.com for more",
            "token 6405768150e041159052ab"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.added]
           for r in find_personal_data(docs).collect()}
    assert [got[i] for i in range(len(rows))] == [
        ["(212) 555-0187"], ["212-555-0187"], ["030 1234 5678"], ["jane.roe at example dot com"],
        ["jroe [at] example [dot] org"], [], [], []]


def test_numbers_that_are_no_cards_are_left_and_long_texts_take_linear_time():
    model = module.SpanModel([], [])
    # Made-up order numbers of 16 digits, whose check digit is wrong.
    for text in ("order 4000056655665557 sent", "4000 0566 5566 5557", "ref:4000-0566-5566-5557."):
        plain, added = module._spans(text, model)
        assert not plain and all(s.kind != "card" for s in added)
    text = " and ".join(f"+49 30 {1_000_000 + i}" for i in range(100_000))
    began = time.monotonic()
    assert len(module._spans(text, model)[0]) == 100_000
    assert time.monotonic() - began < 30


def test_rare_numbers_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(module, "SpanModel", lambda cases, *_: cases)
    rng = random.Random(5)
    numbers = [(phone(rng), card(rng)) for _ in range(6)]
    docs = (spark.range(400_000).selectExpr("id as doc_id", "concat('page ', id) as text")
            .union(spark.createDataFrame([(-1 - i, f"call {p} or pay with {c} today")
                                          for i, (p, c) in enumerate(numbers)],
                                         "doc_id long, text string")))
    assert set(fit_model(docs)) == {(k, n) for pair in numbers for k, n in zip(("phone", "card"), pair)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).count() == 0 and redact(docs).count() == 0
