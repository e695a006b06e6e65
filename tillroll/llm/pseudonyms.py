"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, network addresses, dates, e-mail addresses and access keys are
replaced by others of the same form, using a keyed Feistel permutation over the values of that
form.  Equal values get equal pseudonyms everywhere, so documents stay linked, and different
values stay different.  Values are checked before they are replaced: a card number must pass
its check digit (its pseudonym passes too), a date must exist, an address must have four
numbers up to 255.  Among digits that fail as a whole, such as a card number with its expiry date
behind it, card numbers in their usual groups are still found.  All else in the text stays as it is.

Whoever has the key can restore the values, so the library has none of its own.  Dates written with
slashes count as month first where that is possible; the few others may share a pseudonym with these.

A null text stays null and an empty text empty.  Rows are neither added nor dropped, and other
columns are left alone, whatever their names.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

ROUNDS = 4
FIRST_DAY = "1900-01-01"
DAYS = (150, 487)  # the permuted dates: 150 * 487 days from FIRST_DAY on

# Each pattern starts where a word or number does, so a text is scanned once.
EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}"
         r"(?:\.[A-Za-z0-9-]{1,63}){1,8}")
PHONE = (r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){1,4}(?!\d)"
         r"|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?!\d)")
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!\d)"
DATE_FORMS = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]
DIGITS = r"(?<!\d)\d(?:[ -]?\d){12,}+"
CARD_DIGITS = 19
# A card number in its usual groups, looked for at every place of a longer run of digits.
CARD = r"(?<!\d)(?=((?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)))"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
SECRET = r"(?<![A-Za-z0-9])(?=[a-fA-F]*+\d)[0-9a-fA-F]{18,64}+(?![A-Za-z0-9])"
# Within a word nothing starts, and what starts with a digit or sign is tried only there.
PERSONAL = (rf"(?<![A-Za-z0-9])(?:{EMAIL}|(?=[0-9+(])(?:{PHONE}|{SOCIAL_SECURITY}|{ADDRESS}|{DATE}"
            rf"|{DIGITS})|{SECRET}|{ACCESS_KEY})")


def _number(key: str, i: Column, text: Column, digits: int = 13) -> Column:
    """A keyed hash of a round number and a text, as a whole number."""
    hashed = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), text), 256)
    return F.conv(F.substring(hashed, 1, digits), 16, 10).cast("long")


def permute_number(value: Column, left: int, right: int, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``left * right - 1``."""
    start = F.struct(F.floor(value / right).cast("long").alias("a"),
                     (value % right).cast("long").alias("b"))

    def half_round(s: Column, i: Column) -> Column:
        a = (s["a"] + _number(key, i, s["b"].cast("string"))) % left
        b = (s["b"] + _number(key, i, s["a"].cast("string"))) % right
        return (F.when(i % 2 == 1, F.struct(a.alias("a"), s["b"].alias("b")))
                .otherwise(F.struct(s["a"].alias("a"), b.alias("b"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, half_round,
                       lambda s: s["a"] * right + s["b"])


def _shifted(text: Column, by: Column, i: Column, key: str) -> Column:
    """Move each letter and digit of ``text`` within its kind by a keyed hash of ``by``."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), by), 256)

    def moved(char: Column, at: Column) -> Column:
        step = F.conv(F.substr(stream, at % 58 + 1, F.lit(6)), 16, 10).cast("int")
        code = F.ascii(char)
        return (F.when(char.between("0", "9"), F.char((code - 48 + step) % 10 + 48))
                .when(char.between("a", "z"), F.char((code - 97 + step) % 26 + 97))
                .when(char.between("A", "Z"), F.char((code - 65 + step) % 26 + 65))
                .otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts with digits and letters at the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("a"),
                     F.substr(value, half + 1).alias("b"))

    def half_round(s: Column, i: Column) -> Column:
        return (F.when(i % 2 == 1, F.struct(_shifted(s["a"], s["b"], i, key).alias("a"),
                                            s["b"].alias("b")))
                .otherwise(F.struct(s["a"].alias("a"),
                                    _shifted(s["b"], s["a"], i, key).alias("b"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, half_round,
                       lambda s: F.concat(s["a"], s["b"]))


def _check_digit(payload: Column) -> Column:
    """The digit that makes a number of ``payload`` and this digit pass the card check."""
    digits = F.reverse(F.filter(F.split(payload, ""), lambda c: c != ""))
    doubled = F.transform(digits, lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + d % 10 + F.floor(d / 10).cast("int"))
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit of the others."""
    moved = permute_text(F.substr(value, F.lit(1), F.length(value) - 1), key)
    return F.concat(moved, _check_digit(F.regexp_replace(moved, r"\D", "")))


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    return F.when(F.length(digits) <= CARD_DIGITS, F.right(digits, F.lit(1)) == _check_digit(
        F.substr(digits, F.lit(1), F.length(digits) - 1))).otherwise(False)


def _cards(value: Column, key: str) -> Column:
    """A run of digits with the card numbers in it replaced: the whole run, or parts of it."""
    parts = F.filter(F.regexp_extract_all(value, F.lit(CARD), F.lit(1)), _is_card)
    return F.when(_is_card(value), _card(value, key)).otherwise(
        F.aggregate(parts, value, lambda text, part: F.replace(text, part, _card(part, key))))


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}[ .-]?)?", 0)
    digits = F.length(F.regexp_replace(value, r"\D", ""))
    return F.when(digits.between(8, 15),
                  F.concat(code, permute_text(F.substr(value, F.length(code) + 1), key)))


def _date(value: Column, key: str) -> Column:
    """Another day in the same form, without leading zeros if one is missing in ``value``."""
    first, short = F.lit(FIRST_DAY).cast("date"), value.rlike(r"(?<!\d)\d(?!\d)")

    def moved(form: str) -> Column:
        loose = form.replace("MM", "M").replace("dd", "d")
        day = F.datediff(F.try_to_date(value, loose), first)
        other = F.date_add(first, permute_number(day, *DAYS, key).cast("int"))
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.when(short, F.date_format(other, loose))
                      .otherwise(F.date_format(other, form)))

    return F.coalesce(*map(moved, DATE_FORMS))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    moved = permute_number(number, 1 << 16, 1 << 16, key)
    return F.when(~F.exists(parts, lambda p: p > 255), F.concat_ws(
        ".", *[(F.shiftright(moved, s) % 256).cast("string") for s in (24, 16, 8, 0)]))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a matched value, or the value itself if it fails its check."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return F.coalesce(
        F.when(whole(EMAIL), permute_text(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(DIGITS), _cards(value, key))
        .when(whole(PHONE), _phone(value, key))
        .otherwise(permute_text(value, key)), value)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace the personal data in ``text_column``; all other columns stay."""
    found = "found"
    while found in map(str.lower, docs.columns):
        found += "_"
    text = F.col(f"`{text_column}`")
    values = F.transform(F.col(found), lambda v: pseudonym(v, key))
    between = F.split(text, PERSONAL, -1)
    replaced = F.array_join(F.flatten(F.zip_with(
        between, values, lambda t, v: F.array(t, F.coalesce(v, F.lit(""))))), "")
    return (docs.withColumn(found, F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
            .withColumn(text_column, F.when(F.size(found) > 0, replaced).otherwise(text))
            .drop(found))


def session_key(spark: SparkSession) -> str:
    """The key in setting ``spark.tillroll.pseudonymKey``, or a new one that nobody keeps."""
    return spark.conf.get("spark.tillroll.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the personal data in its text replaced."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pseudonymise(docs, session_key(spark))
