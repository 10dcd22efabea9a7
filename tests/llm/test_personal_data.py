"""All addresses and numbers are made up for the tests."""

import random
import re

from ledgersync.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, passes_luhn, redact


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, good) in rules.items() for m in re.finditer(p, text) if good(m)]


def test_base_spans_match_the_patterns():
    rng = random.Random(6)
    parts = ["a@b.c", "@", ".", "+", "1", "255", "256", "4539578763621486", "4539 5787 6362 1486", "-", " ", "x", "é", "(555)", "10.0.0.1", "d@e", "%", "\n", "007"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == plain_spans(text), text


def test_cued_kinds_and_redaction():
    text = "IBAN DE89 3704 0044 0532 0130 00, ssn: 078-05-1120, ftp://me:word@host.example, mail é@x a.b@c.example"
    assert {k for k, *_ in find_spans(text)} >= {"iban", "ssn", "login", "email"}
    assert redact("call +1 (555) 010-9999 now", find_spans("call +1 (555) 010-9999 now")) == "call [PHONE] now"


def test_an_iban_ends_before_the_capitals_that_follow():
    for number in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"):
        for rest in ("", " BIC COBADEFFXXX", " BIC", " 12 EUR", ", BIC X"):
            text = f"IBAN {number}{rest}"
            assert [s for s in find_spans(text) if s[0] == "iban"] == [("iban", 5, 5 + len(number))], text
    assert not [s for s in find_spans("IBAN DE88 3704 0044 0532 0130 00") if s[0] == "iban"]


def test_long_secrets_are_redacted_whole_and_plain_words_stay():
    secret = "x7" * 400
    for text in (f"token = '{secret}'", f"password: {secret}", f"ftp://{secret}:{secret}@host.example"):
        assert secret[:9] not in redact(text, find_spans(text))
    for text in ("Your account 20240115 was opened", "token: underscore_names", "a token of thanks"):
        assert find_spans(text) == []
    assert redact("account 20241301", find_spans("account 20241301")) == "account [ACCOUNT]"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "1.2.3.4", 0), (3, "9" * 100_000, 0)], "doc_id long, text string, n_ip int")
    got = {r.doc_id: (r.n_ip, r.spans) for r in find_personal_data(docs).collect()}
    assert got == {1: (0, ""), 2: (0, ""), None: (1, "ip:0:7"), 3: (0, "")}
