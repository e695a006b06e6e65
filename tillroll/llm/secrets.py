"""Find secrets in texts: known forms, and strings near telling words that don't compress.

Known forms are values assigned to names such as ``password`` or ``api_key``, access keys that
start with AKIA, and long runs of hexadecimal digits.

Further candidates are strings of 16 characters or more that closely follow a word such as
``credential`` or ``signature``.  A zstandard compressor, primed with common identifiers, packs the
text around a candidate once without and once with it.  The bytes that the candidate adds tell how
new it is: names, paths and sentences are made of parts that occur around them or in the
dictionary, while random characters cost nearly their full length.  Those are reported as
``novel``, but for plain numbers.  They never displace known forms.

Every text is read whole, in the task that holds it.  Null counts as empty.  Rows are kept as they
come: repeated rows, null ids and further columns don't matter.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

KINDS = ("assign", "access", "hex", "novel")  # in the order in which equal starts are listed
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")  # each match of ASSIGN has one
ASSIGNED = 12  # characters of an assigned value
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

TELLING_WORDS = (b"passw", b"pwd", b"secret", b"token", b"key", b"credential", b"auth", b"bearer",
                 b"signature", b"private", b"session", b"cookie", b"login")
TELLING = re.compile(b"|".join(TELLING_WORDS).decode(), re.IGNORECASE | re.ASCII)
REACH = 40  # characters before a candidate in which a telling word counts
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.~-]{16,}={0,2}")
AROUND = 200  # characters on either side that count as known
# Compressed bytes from which a candidate counts as new: some for any string, more for each character.
NEW_STRING, NEW_CHARACTER = 3, 0.7
# Words that identifiers, paths and settings are commonly made of.
IDENTIFIERS = """
access account action active address admin api application archive array async attribute auth
backend backup base batch body browser bucket buffer build cache callback change char class client
cloud code column com command common config connection content context control core count create
credential data date debug default delete description dev directory document download element email
enable engine error event example exception export factory false field file filter final format
function generate get global group handler header height home host html http image implementation
import index info input install instance interface internal item java json key label language
library license line link list load local log manager memory message method model module name
network node notes null number open option order output package page parameter parse password path
pem private process product profile project property provider proxy public query queue read redirect
reference register release remote request resource response result return root route schema script
search secret select server service session set signature size source static status storage string
style system table tag target task template test text time to token true txt type update url user
utils value version web window
""".split()


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    """A compressor that has seen the identifiers in their usual spellings."""
    seen = " ".join(s for w in IDENTIFIERS for s in (w.upper(), f"{w.capitalize()}_{w}"))
    primed = zstandard.ZstdCompressionDict(seen.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed.precompute_compress(level=19)
    return zstandard.ZstdCompressor(dict_data=primed, write_content_size=False)


def added_bytes(text: str, start: int, end: int) -> int:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings."""
    own = text[start:end]
    # Repeats of a string don't make it known.
    before = text[max(start - AROUND, 0):start].replace(own, "")
    known = (text[end:end + AROUND].replace(own, "") + before).encode()
    pack = compressor().compress
    return len(pack(known + own.encode())) - len(pack(known))


def known_forms(text: str, low: bytes) -> list[tuple[int, int, int]]:
    """Start, kind and end of each secret of a known form; ``low`` is the text in lower case."""
    found = []
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    if b"akia" in low:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def novel_strings(text: str, low: bytes, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings outside ``known`` spans that follow a telling word and don't compress."""
    if not any(w in low for w in TELLING_WORDS):
        return []
    found, taken, i = [], sorted((s, e) for s, _, e in known), 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        free = i == len(taken) or taken[i][0] >= end
        if (free and TELLING.search(text, max(start - REACH, 0), start)
                and not m[0].isdecimal()
                and added_bytes(text, start, end) >= NEW_STRING + NEW_CHARACTER * (end - start)):
            found.append((start, 3, end))
    return found


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive), in characters, of all secrets of a text, in order."""
    text = text or ""
    low = text.encode().lower()
    known = known_forms(text, low)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(known + novel_strings(text, low, known))]


def listed(spans: Column) -> Column:
    """Spans as one string: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and ``secrets`` of each text: an array of kind, start and end, in order."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find_secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secrets(t)] for t in texts],
                         dtype=object)

    return docs.select(F.col(f"`{id_column}`"), find_secrets(F.col(f"`{text_column}`")).alias("secrets"))


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: numbers of the known forms, a digest of these, and all spans."""
    found = scan(spark.read.parquet(table_path(tables_dir, "documents")))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *[number(kind) for kind in KINDS[:3]],
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
