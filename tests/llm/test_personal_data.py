import random
import re

from flowsentry.llm.personal_data import CARD, EMAIL, IP, KINDS, PHONE, luhn, pattern_spans, personal_data

PATTERNS = {
    EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    CARD: r"[0-9]([ -]?[0-9])+",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        EMAIL: True,
        IP: kind == IP and all(int(p) < 256 for p in text.split(".")),
        CARD: 12 <= len(digits) <= 19 and luhn(digits),
        PHONE: 9 <= len(digits) <= 15,
    }[kind]


def plain(text):
    return sorted((m.start(), kind, m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0]))


def card(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + str(i) for i in range(10) if luhn(digits + str(i)))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(2)
    # Made-up text of the characters that decide where a match starts and ends.
    texts = ["".join(rng.choices("ab1290.@+- ()_é\n", k=60)) for _ in range(20_000)]
    texts += ["a@b.c_d@e.f @x.y a@b @@", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "9" * 30_000, "+1" * 2000, "", "4" * 11 + " " + "4" * 5]
    texts += [f"{card(rng)} x {card(rng)[:8]} {card(rng)}" for _ in range(50)]
    for text in texts:
        assert pattern_spans(text) == plain(text), text


def test_model_adds_what_patterns_miss(spark):
    rng = random.Random(3)
    words = ["call", "der", "paid", "with", "from", "on", "about", "room"]

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    # Made-up people: no such address, card or number is real.
    forms = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: card(rng), lambda: f"{rng.choice(words)}.{digits(2)}@mail.example.com", lambda: digits(7), lambda: f"2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"]
    rows = [(i, f"{rng.choice(words)} {rng.choice(words)} {rng.choice(forms)()} {rng.choice(words)}") for i in range(600)]
    two_cards, phone, mail = f"{card(rng)} {card(rng)}", "(212) 555-0188", "jo.doe (at) example.com"
    rows += [(1000, f"paid with {two_cards} on"), (1001, f"call {phone} about"), (1002, f"from {mail} on"), (1003, "on 2024-05-17 from 1234567"), (1004, None), (1005, ""), (None, "x +1 (212) 555-0188"), (None, "x +1 (212) 555-0188")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "id long, body string, spans string")
    got = personal_data(df, "id", "body").collect()
    assert len(got) == len(rows)
    texts, found = dict(rows), {}
    for r in got:
        assert [tuple(s) for s in r.patterns] == plain(texts[r.id] or "")
        assert {tuple(s) for s in r.patterns} <= {tuple(s) for s in r.spans}
        found[r.id] = [(KINDS[s.kind], texts[r.id][s.start : s.end]) for s in r.spans]
    assert found[1000] == [("card", c) for c in two_cards.split()]
    assert found[1001] == [("phone", phone)]
    assert found[1002] == [("email", mail)]
    assert found[1003] == found[1004] == found[1005] == []
    assert found[None] == [("phone", "+1 (212) 555-0188")]


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "no numbers"), (2, "room 1234567 now")], "id long, body string")
    assert [list(r.spans) for r in personal_data(df, "id", "body").collect()] == [[], []]
    assert personal_data(df.limit(0), "id", "body").count() == 0
