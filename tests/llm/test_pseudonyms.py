"""Pseudonyms against a version in plain Python; all numbers are made up for these tests."""

from __future__ import annotations

import hashlib
import re
from datetime import date, timedelta

from tillroll.llm import pseudonyms

KEY = "k"


def digest(*parts):
    return hashlib.sha256("|".join(map(str, (KEY, *parts))).encode()).hexdigest()


def moved_text(value):
    a, b = value[:len(value) // 2], value[len(value) // 2:]

    def shifted(text, by, i):
        stream, out = digest(i, by), ""
        for at, c in enumerate(text):
            step = int(stream[at % 58:at % 58 + 6], 16)
            for low, size in (("0", 10), ("a", 26), ("A", 26)):
                if c.isascii() and 0 <= ord(c) - ord(low) < size:
                    c = chr((ord(c) - ord(low) + step) % size + ord(low))
                    break
            out += c
        return out

    for i in range(1, 9):
        a, b = (shifted(a, b, i), b) if i % 2 else (a, shifted(b, a, i))
    return a + b


def check_digit(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)[::-1]]
    return str(-sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10)


def card(value):
    body = moved_text(value[:-1])
    return body + check_digit(body)


def day(value):
    n = (value - date(1900, 1, 1)).days
    a, b = divmod(n, 487)
    for i in range(1, 9):
        if i % 2:
            a = (a + int(digest(i, b)[:13], 16)) % 150
        else:
            b = (b + int(digest(i, a)[:13], 16)) % 487
    return date(1900, 1, 1) + timedelta(a * 487 + b)


def test_values_equal_those_of_plain_python(spark):
    number, amex, last = "4111 1111 1111 1111", "3782 822463 10005", day(date(1999, 12, 31))
    cases = {f"card {number} 123": f"card {card(number)} 123",
             f"{number} 12/27": f"{card(number)} 12/27",
             f"12 {number}": f"12 {card(number)}",
             f"1234 {number} 5": f"1234 {card(number)} 5",
             f"{amex}, 4111111111111111.": f"{card(amex)}, {card('4111111111111111')}.",
             f"{number} {amex}": f"{card(number)} {card(amex)}",
             "31.12.1999": f"{last:%d.%m.%Y}", "12/31/1999": f"{last:%m/%d/%Y}", "31/12/1999": f"{last:%d/%m/%Y}",
             "on 1999-12-31!": f"on {last:%Y-%m-%d}!",
             "1.2.1999": "{0.day}.{0.month}.{0.year}".format(day(date(1999, 2, 1))),
             "1234 1234 1234 1234 99/99/1999 31.02.1999": "1234 1234 1234 1234 99/99/1999 31.02.1999",
             "1 2 3 4 5 6 7 8 9 " * 3000: None, "": "", "word " * 30_000 + number: "word " * 30_000 + card(number)}
    rows = [(i, text, "kept", "too") for i, text in enumerate(cases)] + [(99, None, "kept", "too")]
    df = spark.createDataFrame(rows, "id int, text string, Found string, found_ string")
    result = pseudonyms.pseudonymise(df, KEY)
    assert result.columns == df.columns
    got = {r["id"]: r["text"] for r in result.collect()}
    assert got.pop(99) is None
    for i, (text, want) in enumerate(cases.items()):
        assert got[i] == (text if want is None else want)
    assert pseudonyms.pseudonymise(df.limit(0), KEY).count() == 0


def test_keys_come_from_the_session_or_are_new(spark):
    assert pseudonyms.session_key(spark) != pseudonyms.session_key(spark)
    spark.conf.set("spark.tillroll.pseudonymKey", "given")
    try:
        assert pseudonyms.session_key(spark) == "given"
    finally:
        spark.conf.unset("spark.tillroll.pseudonymKey")
