import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.personal_data import KINDS, base_spans, find, fit, model_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """The patterns as they are, each with its check."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if fine:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["1", "255", "4111111111111111", "+1", ".", ".", "@", "@", " ", "-", "(", "a", "b.c", "É", "0000", "٣", "%", "+", "256"]), max_size=24))
def test_base_spans_equal_the_plain_patterns(parts):
    assert base_spans("".join(parts)) == plain("".join(parts))


def test_long_runs_take_linear_time():
    for run in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "@" * 300_000, "+1" * 150_000, "1 " * 150_000, "a@" * 150_000):
        base_spans(run)


def test_the_field_adds_items_and_leaves_ordinary_numbers(spark):
    # invented contact details
    rows = [
        (1, "please ring (312) 555-0175 after lunch"), (2, "in 2021 there were 35 people on page 17"), (3, None), (4, ""),
        (5, "mail joe.b@mail.example.org or +1 (212) 555-0142 now"), (5, "mail joe.b@mail.example.org or +1 (212) 555-0142 now"), (6, "word " * 40_000),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, Spans string")
    found = find(docs).collect()
    assert [[s.kind for s in r.spans] for r in found] == [["phone"], [], [], [], ["email", "phone"], ["email", "phone"], []]
    assert all({*r.base_spans} <= {*r.spans} for r in found)
    clean = redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.collect()][4] == "mail [email] or [phone] now"


def test_addresses_spelt_out_without_digits_are_found():
    # invented addresses
    model = fit()
    addresses = ["carla (at) mail.example.org", "dan at post dot example dot com", "bob [at] example [dot] org", "christopher.montgomery-smith (at) department.university.example.org"]
    texts = [f"{'word ' * 30}write to {a} on monday" for a in addresses]
    found = model_spans(texts, model, [base_spans(t) for t in texts])
    assert [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, found, strict=True)] == [[a] for a in addresses]
    assert model_spans([addresses[3], "please contact Maria at shop dot example dot net"], model, [[], []]) == [[("email", 0, len(addresses[3]))], [("email", 15, 48)]]
    plain = ["we met at noon at the house.Then we left", "he said (at last) that it is done. At home they sat", "look at the dot here"]
    assert model_spans(plain, model, [[]] * 3) == [[], [], []]


def test_long_numbers_with_leading_zeros():
    assert base_spans("0" * 5000 + "10.0.0.1") == [("ip", 0, 5008)]
    assert base_spans("9" * 5000 + ".0.0.1") == []


def test_phrases_that_training_has_not_seen():
    # invented contact details and card numbers; brackets mark the items
    marked = [
        "they took [6011.0000.0000.0004]card as payment", "my card is [5105/1051/0510/5100]card thanks", "you may phone [040 334455]phone on sundays",
        "her mail was [lucy at farm dot example dot net]email then", "text [(303) 555-0111]phone first", "reach [nina (at) web.example.net]email today",
    ]
    plain = [
        "please look at www.test.com", "2019 2020 2021 2022", "in 1990 1991 1992 1993 and 1994", "read docs.example.org first", "measured 0.12 0.34 0.56 0.78 times",
        "card 12 of 52", "ticket 555-0199 was sold", "population 12 345 678 in 2011", "isbn 978-3-16-148410-0", "pick 4 8 15 16 23 42 next",
    ]
    texts = [re.sub(r"\[(.*)\]\w+", r"\1", t) for t in marked]
    base = [base_spans(t) for t in texts]
    found = model_spans(texts, fit(), base)
    want = [re.search(r"\[(.*)\](\w+)", t) for t in marked]
    assert [[(k, t[a:b]) for k, a, b in x + y] for t, x, y in zip(texts, base, found, strict=True)] == [[(m[2], m[1])] for m in want]
    assert model_spans(plain, fit(), [base_spans(t) for t in plain]) == [[]] * len(plain)
