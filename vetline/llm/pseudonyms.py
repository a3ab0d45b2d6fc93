"""Pseudonyms for personal data that keep its format and link equal values across documents.

Card and phone numbers, network addresses, dates, e-mail addresses and access tokens are found and
validated in whole texts; a long number whose check digit is wrong is no card and stays. Each value is permuted within its own format by a Feistel network whose
rounds are keyed hashes: the same value always gets the same pseudonym, different values get
different ones, and without the key no pseudonym leads back. Only Spark SQL functions are used.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS = "0123456789"
HEX = "0123456789abcdef"
ALNUM = "0123456789abcdefghijklmnopqrstuvwxyz"

EMAIL = r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
TOKEN = r"\b(?=[0-9A-Fa-f]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,128}\b"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
_YEAR, _DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
_ISO = rf"(?<![\d-]){_YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
_OTHER_DATES = "|".join(rf"{_YEAR}{s}{_DAY}{s}{_DAY}|{_DAY}{s}{_DAY}{s}{_YEAR}" for s in ("/", r"\.", "-"))
DATE = rf"(?:{_ISO}|(?<![\d./-])(?:{_OTHER_DATES})(?!\d|[./-]\d))"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
_SPACED = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)"
_ABROAD = r"(?<![\d+])\+[1-9](?:[ ./-]?\(?\d\)?){7,14}(?!\d)"
#: Without separators, a round number is taken for a count.
_UNSPACED = r"(?<![\w.+-])1?[2-9]\d\d(?!000)\d{3}(?!0000)\d{4}(?!\w|\.\d)"
PHONE = f"(?:{_SPACED}|{_ABROAD}|{_UNSPACED})"
#: All digits of a row of numbers, which can hold cards and phone numbers side by side.
RUN = rf"(?<!\d)\d(?:\d|[ -](?!{ADDRESS}|{DATE})\d){{12,}}+"
GROUPED = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
LONGER = r"(?<!\d)\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}(?!\d)"
IN_RUN = rf"<[^>]+>|{GROUPED}|(?<!\d-){PHONE}(?!-\d)"
ANY = f"{EMAIL}|{TOKEN}|(?=[0-9+(])(?:{ADDRESS}|{DATE}|{RUN}|{PHONE})"
#: What every one of them holds.
HINT = "[0-9@]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _chars(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _woven(parts: Column, fills: Column) -> Column:
    """``parts[0] + fills[0] + parts[1] + ...``"""
    return F.array_join(F.zip_with(parts, fills, lambda p, f: F.concat(p, F.coalesce(f, F.lit("")))), "")


def permuted(text: Column, alphabet: Column, key: str) -> Column:
    """A keyed permutation of the strings of the same length over ``alphabet`` (up to 128 characters).

    In each round the characters of one half move on in the alphabet by steps that are a keyed hash
    of the other half. A single character can't be split and moves by a step that depends on the key.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(s: Column, r: Column) -> Column:
        named = F.concat_ws("\n", F.lit(key), alphabet, r.cast("string"), F.length(text).cast("string"), s["a"])
        # one hash moves 64 characters
        more = F.transform(F.sequence(F.lit(1), F.floor((F.length(s["b"]) - 1) / 64).cast("int")), lambda n: F.sha2(F.concat_ws("\n", named, n.cast("string")), 512))
        steps = F.concat(F.sha2(named, 512), F.when(F.length(s["b"]) > 64, F.array_join(more, "")).otherwise(""))

        def moved(hashed: Column) -> Column:
            by = lambda i: F.conv(F.substring(hashed, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
            place = lambda c, i: F.pmod(F.instr(alphabet, c) - 1 + by(i), F.length(alphabet)) + 1
            return F.array_join(F.transform(_chars(s["b"]), lambda c, i: F.substring(alphabet, place(c, i), F.lit(1))), "")

        return F.struct(_let(steps, moved).alias("a"), s["a"].alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _check_sum(text: Column, doubled: int) -> Column:
    """Luhn sum of the digits; ``doubled`` is the place from the right, 0 or 1, where doubling begins."""
    digits = _chars(F.reverse(F.regexp_replace(text, "[^0-9]", "")))
    values = F.transform(digits, lambda c, i: c.cast("int") * F.when(i % 2 == doubled, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0))


def _valid(number: Column) -> Column:
    return _check_sum(number, 1) % 10 == 0


def date_pseudonym(text: Column, key: str) -> Column:
    """Another day of the same century, with the year, month and day in the same order.

    1900-1999 has 36,524 = 92 * 397 days and 2000-2099 has 36,525 = 75 * 487, so the two factors of
    a day's number take turns in a Feistel network and always name a day. If the year comes last, the
    day comes first unless only the second number can be one. Not a date: unchanged.
    """
    part = lambda i: F.lpad(F.regexp_extract(text, r"^(\d+)([-/.])(\d+)[-/.](\d+)$", i), 2, "0")
    year_first = text.rlike(r"^\d{4}")
    month_first = ~year_first & (part(3) > "12")
    year = F.regexp_extract(text, r"\d{4}", 0)
    month = F.when(year_first | ~month_first, part(3)).otherwise(part(1))
    date = F.concat_ws("-", year, month, F.when(year_first, part(4)).when(month_first, part(3)).otherwise(part(1)))
    day = F.try_to_date(date, "yyyy-MM-dd")
    old = F.year(day) < 2000
    first = F.when(old, F.lit("1900-01-01")).otherwise("2000-01-01").cast("date")
    a, b = F.when(old, 92).otherwise(75), F.when(old, 397).otherwise(487)
    number = F.datediff(day, first)
    start = F.struct(F.floor(number / b).cast("long").alias("x"), (number % b).cast("long").alias("y"))

    def turn(s: Column, r: Column) -> Column:
        by = lambda v: F.conv(F.substring(F.sha2(F.concat_ws("\n", F.lit(key), old.cast("string"), r.cast("string"), v.cast("string")), 256), 1, 12), 16, 10).cast("long")
        even = r % 2 == 0
        return F.struct(
            F.when(even, F.pmod(s["x"] + by(s["y"]), a.cast("long"))).otherwise(s["x"]).alias("x"),
            F.when(even, s["y"]).otherwise(F.pmod(s["y"] + by(s["x"]), b.cast("long"))).alias("y"),
        )

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: (s["x"] * b + s["y"]).cast("int"))

    def ordered(new: Column) -> Column:
        y, m, d = F.substring(new, 1, 4), F.substring(new, 6, 2), F.substring(new, 9, 2)
        mark = F.regexp_extract(text, "[-/.]", 0)
        return F.when(year_first, F.concat(y, mark, m, mark, d)).when(month_first, F.concat(m, mark, d, mark, y)).otherwise(F.concat(d, mark, m, mark, y))

    return F.coalesce(_let(F.date_add(first, moved).cast("string"), ordered), text)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` has found.

    A card number whose check digit is wrong stays as it is. What stays of the others: punctuation and
    length; the first digit of a card number, and the validity of its check digit; the country code of a phone number; the last label of an e-mail address, which
    becomes lower case; the upper case of a token. A network address is permuted as 32 bits, a date as a day of its century.
    """
    fits = lambda pattern: found.rlike(f"^(?:{pattern})$")
    email, address = found.contains("@"), fits(ADDRESS)
    card = ~email & fits(CARD)
    checked = card & _valid(found)
    head = F.when(card, F.substring(found, 1, 1)).otherwise(F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0))
    tail = F.when(email, F.lower(F.regexp_extract(found, r"\.[^.@]+$", 0))).when(checked, F.substring(found, -1, 1)).otherwise("")
    cut = F.struct(found.alias("all"), head.alias("head"), tail.alias("tail"), checked.alias("checked"), address.alias("address"))
    bits = lambda v: F.array_join(F.transform(F.split(v, r"\."), lambda b: F.lpad(F.lower(F.conv(b, 10, 16)), 2, "0")), "")

    def split(c: Column) -> Column:
        own = F.substring(F.lower(c["all"]), F.length(c["head"]) + 1, F.length(c["all"]) - F.length(c["head"]) - F.length(c["tail"]))
        core = F.when(c["address"], bits(c["all"])).otherwise(F.regexp_replace(own, "[^0-9a-z]", ""))
        alphabet = F.when(c["all"].contains("@"), ALNUM).when(c["address"] | fits(TOKEN), HEX).otherwise(DIGITS)
        return F.struct(c.alias("cut"), own.alias("own"), core.alias("core"), alphabet.alias("alphabet"))

    def joined(p: Column, moved: Column) -> Column:
        c = p["cut"]
        octets = F.concat_ws(".", *(F.conv(F.substring(moved, i, 2), 16, 10) for i in (1, 3, 5, 7)))
        check = F.pmod(-_check_sum(F.concat(c["head"], moved), 0), F.lit(10)).cast("string")
        filled = F.concat(c["head"], _woven(F.split(p["own"], "[0-9a-z]", -1), _chars(moved)), F.when(c["checked"], check).otherwise(c["tail"]))
        upper = fits(TOKEN) & (found == F.upper(found))
        return F.when(c["address"], octets).when(upper, F.upper(filled)).otherwise(filled)

    moved = _let(_let(cut, split), lambda p: _let(permuted(p["core"], p["alphabet"], key), lambda m: joined(p, m)))
    return F.when(fits(DATE), date_pseudonym(found, key)).when(card & ~_valid(found), found).otherwise(moved)


def _within(found: Column, key: str) -> Column:
    """What ``ANY`` has found with its values replaced: one, or those in a row of digits that is no card itself.

    In such a row, every group of digits may begin a card. Cards are put in angle brackets, so that
    phone numbers are only looked for between them.
    """
    row = found.rlike(f"^{RUN}$") & ~(found.rlike(f"^{CARD}$") & _valid(found))
    begun = F.concat(*(F.regexp_extract_all(found, F.lit(rf"(?<!\d)(?=({p}))\d+"), 1) for p in (GROUPED, LONGER)))
    cards = F.array_distinct(F.filter(begun, _valid))
    marked = F.aggregate(cards, found, lambda text, card: F.replace(text, card, F.concat(F.lit("<"), card, F.lit(">"))))

    def replaced(text: Column) -> Column:
        values = F.transform(F.regexp_extract_all(text, F.lit(f"({IN_RUN})"), 1), lambda v: F.translate(v, "<>", ""))
        values = F.when(row, values).otherwise(F.array(found))
        parts = F.when(row, F.split(text, IN_RUN, -1)).otherwise(F.array(F.lit(""), F.lit("")))
        return _woven(parts, F.transform(values, lambda v: pseudonym(v, key)))

    return _let(F.when(row, marked).otherwise(found), replaced)


def pseudonymised(text: Column, key: str) -> Column:
    """A text with every personal value replaced; all other characters stay."""
    values = F.regexp_extract_all(text, F.lit(f"({ANY})"), 1)
    return F.when(text.rlike(HINT) & text.rlike(ANY), _woven(F.split(text, ANY, -1), F.transform(values, lambda v: _within(v, key)))).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The setting ``vetline.pseudonym.key``; if it is unset, a random key that nobody keeps.

    Values then stay linked within what one call returns, but not with earlier or later results.
    """
    return spark.conf.get("vetline.pseudonym.key", None) or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal values in ``text_col``; all rows and other columns stay as they are.

    Null stays null, and a text without personal values is unchanged. Equal values get equal
    pseudonyms in all documents and runs with the same ``key``.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))
