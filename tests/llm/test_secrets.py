"""Secret scans on texts and credentials made up for these tests."""

from __future__ import annotations

import random
import re
import string

from tillroll.llm import secrets

ASSIGN = (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
          r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    """Spans of the known forms, by their definitions."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(secrets.KINDS[k], s, e) for s, k, e in sorted(found)]


def test_known_forms_equal_their_definitions():
    rng = random.Random(5)
    parts = ["token", "PassWord", "api_key", "APIKEY", "ſecret", "secret", '"', "'", " ", "  ", "=", ":", "é",
             "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "deadbeef", "Zz9+/_.=-", "qwertyuiop", "\n", "日本", "Key"]
    hits = 0
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        own = [s for s in secrets.secrets(text) if s[0] != "novel"]
        assert own == plain(text), text
        hits += len(own)
    assert hits > 1000


def test_random_strings_near_telling_words_are_new_and_names_are_not():
    rng = random.Random(6)
    code = 'def connect(host):\n    {}: "{}"\n    return client.open(host)  # the usual way\n'
    for size in (20, 32, 48):
        hits = 0
        for _ in range(200):
            value = "".join(rng.choices(string.ascii_letters + string.digits, k=size))
            text = code.format("credential", value)
            hits += secrets.secrets(text) == [("novel", text.index(value), text.index(value) + size)]
            assert secrets.secrets(code.format("colour", value)) == []  # nothing telling nearby
        assert hits >= 190
    for name in ["get_user_access_token_from_session", "configuration_manager_v2", "client.session.open_connection",
                 "path/to/the/private/key.pem", "AbstractCredentialProviderFactory", "x" * 40, "1234567890123456789"]:
        assert [s for s in secrets.secrets(code.format("credential", name)) if s[0] == "novel"] == []


def test_scan_of_odd_rows(spark):
    value = "q7Zt0PmW3xLd9RkV5bNc"
    rows = [(1, None), (2, ""), (3, f"é login {value}"), (3, f"é login {value}"), (None, "password = " + "a" * 5000),
            (4, "key word " * 50_000 + f"signature {value}")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, secrets string")
    got = {r[0]: [tuple(s) for s in r[1]] for r in secrets.scan(df).collect()}
    assert got == {1: [], 2: [], 3: [("novel", 8, 28)], None: [("assign", 0, 5011), ("hex", 11, 5011)],
                   4: [("novel", 450_010, 450_030)]}
    assert secrets.scan(df).count() == 6 and secrets.scan(df.limit(0)).count() == 0
