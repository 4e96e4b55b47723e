"""Format-preserving pseudonyms for personal numbers and dates.

Payment cards, phone numbers, IPv4 addresses and dates are found by their form and
validated (check digit, number ranges, calendar).  A valid value is a number within
its format, and a keyed Feistel network permutes the numbers of that format: two
halves take turns adding a keyed digest of each other.  The pseudonym is again a
valid value of the same form, equal values get equal pseudonyms in every document
and different values never the same one.  Mail addresses have no numeric format;
their local part becomes a keyed digest of the same length.

Phone numbers are found with a country code, or in groups of digits in the North
American form or with a leading 0.  Dates with strokes or dots count as day first,
and as month first where that gives no date.

All of it is column expressions on the row itself, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIL = r"[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"\d{1,3}+(?:\.\d{1,3}+){3}(?![\w.]*\d)"
ISO_DATE = r"\d{4}-\d{2}-\d{2}(?!\d)"
DAY_FIRST = r"\d{2}([/.])\d{2}\1\d{4}(?!\d)"
PHONE = r"\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\d)"
AREA_PHONE = r"(?:1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?!\d)"
TRUNK_PHONE = r"(?:\(0[1-9]\d{0,3}\) ?\d(?:[ -]?\d){5,7}|(?=\d{2,5}[ -])0[1-9](?:[ -]?\d){7,9})(?!\d)"
CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
ANY = rf"(?<![\w.+@-])(?:{MAIL}|{ADDRESS}|{ISO_DATE}|{DAY_FIRST}|{PHONE}|{AREA_PHONE}|{TRUNK_PHONE}|{CARD})"
FIRST_DAY = "1900-01-01"
# The days of 1900 to 2099 number 17 x 4297.
DAYS = (17, 4297)
STEPS = 10
# Two of five days cannot be told to be month first; so many in a row do not occur.
MOST_WALKS = 64


def _permute(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, tag: str) -> Column:
    """A keyed permutation of the pairs below ``sizes``: struct (l, r)."""
    def mixed(i: Column, value: Column) -> Column:
        digest = F.md5(F.concat_ws("|", F.lit(key), F.lit(tag), i.cast("string"), value.cast("string")))
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        first = i % 2 == 1
        return F.struct(F.when(first, (s["l"] + mixed(i, s["r"])) % sizes[0]).otherwise(s["l"]).cast("long").alias("l"),
                        F.when(first, s["r"]).otherwise((s["r"] + mixed(i, s["l"])) % sizes[1]).cast("long").alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permute_digits(digits: Column, key: str, tag: str) -> Column:
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = _permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest), (size(half), size(rest)), key, tag)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"),
                                                         F.lpad(p["r"].cast("string"), rest, "0")))[0]


def _in_form(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, one by one, by ``digits``."""
    place = lambda i: F.length(_digits(F.substr(value, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substr(
        digits, place(i), F.lit(1))).otherwise(c)), "")


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; every second digit counts double, the last one if ``doubled``."""
    n = F.length(digits)
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + F.when(
        (n - i) % 2 == 1 - doubled, F.floor(2 * F.substr(digits, i, F.lit(1)).cast("int") / 10).cast("int")
        + 2 * F.substr(digits, i, F.lit(1)).cast("int") % 10).otherwise(F.substr(digits, i, F.lit(1)).cast("int")))


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    whole = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _check_sum(b, 1) % 10) % 10).cast("string")))[0]
    return F.when(_check_sum(digits, 0) % 10 == 0, F.transform(F.array(whole), lambda w: _in_form(value, w))[0])


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}?(?=[ .(-])|^\+\d", 0)
    local = F.substr(value, F.length(country) + 1)
    new = _permute_digits(_digits(local), key, "phone")
    known = F.length(_digits(value)).between(8, 15)
    return F.when(known, F.concat(country, F.transform(F.array(new), lambda d: _in_form(local, d))[0]))


def _area_phone(value: Column, key: str) -> Column:
    """Area and exchange codes begin with 2 to 9, before and after."""
    digits = _digits(value)
    part = lambda start, n: F.substr(digits, F.length(digits) - start, F.lit(n)).cast("long")
    pair = _permute(part(9, 3) - 200, (part(6, 3) - 200) * 10_000 + part(3, 4), (800, 8_000_000), key, "area phone")
    new = F.transform(F.array(pair), lambda p: (p["l"] + 200) * 10_000_000 + p["r"] + 2_000_000)[0].cast("string")
    return F.transform(F.array(new), lambda d: _in_form(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), d)))[0]


def _trunk_phone(value: Column, key: str) -> Column:
    """The digit after the leading 0 is none, before and after."""
    digits = F.substr(_digits(value), F.lit(2))
    rest = F.length(digits) - 4
    size = F.pow(F.lit(10.0), rest).cast("long")
    pair = _permute(F.substr(digits, F.lit(1), F.lit(4)).cast("long") - 1000, F.substr(digits, F.lit(5)).cast("long"),
                    (9000, size), key, "trunk phone")
    new = F.transform(F.array(pair), lambda p: F.concat(F.lit("0"), (p["l"] + 1000).cast("string"), F.lpad(
        p["r"].cast("string"), rest, "0")))[0]
    return F.transform(F.array(new), lambda d: _in_form(value, d))[0]


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = _permute(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "address")
    new = F.transform(F.array(pair), lambda p: F.concat_ws(".", *[(x).cast("int").cast("string") for x in (
        F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]))[0]
    return F.when(F.forall(part, lambda x: x <= 255), new)


def _other_day(day: Column, key: str) -> Column:
    pair = _permute(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key, "date")
    return F.transform(F.array(pair), lambda p: p["l"] * DAYS[1] + p["r"])[0]


def _other_late_day(day: Column, key: str) -> Column:
    """Permutes the days after the 12th of a month, by going on until one is met."""
    def step(s: Column, i: Column) -> Column:
        return F.when(s["done"], s).otherwise(F.transform(F.array(_other_day(s["day"], key)), lambda d: F.struct(
            d.alias("day"), (F.dayofmonth(F.date_add(F.lit(FIRST_DAY), d.cast("int"))) > 12).alias("done")))[0])

    start = F.struct(day.cast("long").alias("day"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_WALKS)), start, step)["day"]


def _date(value: Column, key: str) -> Column:
    plain = F.translate(value, "/.", "--")

    def read_as(form: str, other) -> Column:
        day = F.datediff(F.try_to_timestamp(plain, F.lit(form)), F.lit(FIRST_DAY))
        new = F.transform(F.array(other(day, key)), lambda d: F.date_format(F.date_add(F.lit(FIRST_DAY), d.cast("int")), form))[0]
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), new)

    split = F.substr(value, F.lit(3), F.lit(1))
    return F.when(value.rlike("^" + ISO_DATE), read_as("yyyy-MM-dd", _other_day)).otherwise(F.replace(
        F.coalesce(read_as("dd-MM-yyyy", _other_day), read_as("MM-dd-yyyy", _other_late_day)), F.lit("-"), split))


def _mail(value: Column, key: str) -> Column:
    at = F.instr(value, "@")
    digest = F.translate(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), "0123456789", "ghijklmnop")
    return F.concat(F.rpad(F.substr(digest, F.lit(1), at - 1), at - 1, "x"), F.substr(value, at))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it is not valid."""
    new = (F.when(value.contains("@"), _mail(value, key)).when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
           .when(value.rlike(f"^(?:{ISO_DATE}|{DAY_FIRST})$"), _date(value, key))
           .when(value.startswith("+"), _phone(value, key)).when(value.rlike(f"^{AREA_PHONE}$"), _area_phone(value, key))
           .when(value.rlike(f"^{TRUNK_PHONE}$"), _trunk_phone(value, key)).otherwise(_card(value, key)))
    return F.coalesce(new, value)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal values of its text replaced.

    ``key`` decides the permutation; keep it secret, and the same wherever values
    should stay linked.  Null texts stay null; texts without such values and all
    other columns are unchanged."""
    text = F.col(text_column)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
    # The texts between the values are one more than the values.
    pieces = F.zip_with(F.split(text, ANY), found, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return docs.withColumn(text_column, F.when(text.rlike(ANY), F.array_join(pieces, "")).otherwise(text))
