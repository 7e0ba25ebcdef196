"""Format-preserving pseudonyms for personal data.

Found in a text and replaced: payment card numbers that pass the Luhn check, US
phone and social security numbers, IPv4 addresses, dates from 1900 to 2099, mail
addresses and quoted secrets after a name such as ``token``.  Numbers and dates go
through a keyed Feistel network over exactly the values of their format, so the
result is valid too, and equal values get equal pseudonyms in every document.
Mail addresses and secrets get keyed digests.

Other numbers may stand right before or after a card number, such as its expiry month or
security code.  In a run of digit groups, every part of 13 to 19 digits that begins and
ends with a group is therefore tested.  Unless it is the whole run, its groups but the
last have three digits at least, as on cards, so that tables of small numbers stay.

Numbers that fail validation and all other text stay as they are.  Null texts stay
null.  Everything runs as built-in column functions, row by row, without a shuffle.
"""

from __future__ import annotations

import functools
import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.tables import let, read, unused

ROUNDS = 10
#: How keys look in a plan, so that Spark can hide them.
_KEY_FORM = "pseudonym-key-[0-9a-f]{64}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"""(?i:\b(?:token|secret|password|api[_-]?key)\s*[=:]\s*["'][^"'\s]{8,}["'])"""
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
DATE = r"(?<!\d)(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d)(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
PRIVATE = "|".join([SECRET, EMAIL, ADDRESS, DATE, SOCIAL, PHONE])
#: Digit groups that may hold card numbers, and the usual forms of these.
DIGIT_RUN = r"(?<!\d)\d(?:[ -]?\d){12,}+(?!\d)"
CARD_FORM = r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})$"
#: So many groups of three digits or more hold 19 digits.
_CARD_GROUPS = 7

#: Days from 1900-01-01 to 2099-12-31, and two factors of that number.
_DAYS, _DAY_FACTORS = 73049, (17, 4297)
_FIRST_DAY = "1900-01-01"


def feistel(value: Column, left: Column, right: Column, key: str) -> Column:
    """A keyed permutation of 0 .. left * right - 1, half by half in turn."""
    def drawn(half: Column, r: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), left, right, r, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def step(s: Column, r: Column) -> Column:
        first = r % 2 == 0
        return F.struct(
            F.when(first, (s["l"] + drawn(s["r"], r, left)) % left).otherwise(s["l"]).alias("l"),
            F.when(first, s["r"]).otherwise((s["r"] + drawn(s["l"], r, right)) % right).alias("r"))

    start = F.struct(F.call_function("div", value, right).alias("l"), (value % right).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step,
                       lambda s: s["l"] * right + s["r"])


def _luhn_sum(digits: Column, plain: int) -> Column:
    """Luhn sum; from the right, digits at places that are ``plain`` modulo 2 aren't doubled."""
    def add(total: Column, d: Column, i: Column) -> Column:
        twice = d * 2
        return total + F.when(i % 2 == plain, d).otherwise(
            F.when(twice > 9, twice - 9).otherwise(twice))

    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(
        c.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(each, F.lit(0), lambda total, x: add(total, x["d"], x["i"]))


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    return F.aggregate(
        F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("i")),
        lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
            F.concat(s["out"], F.substr(digits, s["i"], F.lit(1))).alias("out"),
            (s["i"] + 1).alias("i"))).otherwise(F.struct(
                F.concat(s["out"], c).alias("out"), s["i"].alias("i"))),
        lambda s: s["out"])


def _number(digits: Column, key: str) -> Column:
    """Up to 18 digits, permuted among the numbers of the same length."""
    powers = F.array(*[F.lit(10**k) for k in range(10)])
    n = F.length(digits)
    half = F.call_function("div", n, F.lit(2)).cast("int")
    return F.lpad(feistel(digits.cast("long"), F.get(powers, half), F.get(powers, n - half), key)
                  .cast("string"), n, "0")


def _card(found: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        body = _number(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        return let(body, lambda b: _refilled(
            found, F.concat(b, ((F.lit(10) - _luhn_sum(b, 1) % 10) % 10).cast("string"))))

    return let(F.regexp_replace(found, "[^0-9]", ""), lambda d: F.when(
        _luhn_sum(d, 0) % 10 == 0, renumbered(d)).otherwise(found))


def _cards_in(run: Column) -> Column:
    """The valid card numbers in a run of digit groups; of overlapping ones, the likeliest.

    Usual forms come first, then longer numbers, then earlier ones.
    """
    def part(groups: Column, first: Column, n: Column) -> Column:
        start = F.length(F.array_join(F.slice(groups, 1, first - 1), ""))
        return let(F.regexp_replace(F.array_join(F.slice(groups, first, n), ""), "[ -]$", ""),
                   lambda text: F.struct(
                       (~text.rlike(CARD_FORM)).alias("unusual"), (-F.length(text)).alias("longest"),
                       start.alias("start"), (start + F.length(text)).alias("end"), text.alias("text")))

    def parts(groups: Column) -> Column:
        n = F.size(groups)
        return F.concat(F.array(part(groups, F.lit(1), n)), F.flatten(F.transform(
            F.sequence(F.lit(1), n), lambda first: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(_CARD_GROUPS), n - first + 1)),
                lambda k: part(groups, first, k)))))

    def valid(p: Column) -> Column:
        shaped = p["text"].rlike(r"^(?:\d{3,}[ -])*\d+$") | (p["text"] == run)
        return shaped & let(F.regexp_replace(p["text"], "[^0-9]", ""), lambda d: F.when(
            F.length(d).between(13, 19), _luhn_sum(d, 0) % 10 == 0).otherwise(False))

    found = F.array_sort(F.filter(let(F.split(run, "(?<=[ -])"), parts), valid))
    return let(found, lambda cards: F.transform(F.aggregate(
        cards, F.slice(cards, 1, 0), lambda chosen, p: F.when(
            F.exists(chosen, lambda c: (c["start"] < p["end"]) & (p["start"] < c["end"])), chosen)
        .otherwise(F.concat(chosen, F.array(p)))), lambda c: c["text"]))


def _private(text: Column) -> Column:
    """``PRIVATE``, and the card numbers that ``text`` holds."""
    cards = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(DIGIT_RUN), F.lit(0)), _cards_in))
    return let(cards, lambda c: F.when(F.size(c) > 0, F.concat(
        F.lit(PRIVATE + r"|(?<!\d)(?:"), F.array_join(c, "|"), F.lit(r")(?!\d)")))
        .otherwise(F.lit(PRIVATE)))


def _phone(found: Column, key: str) -> Column:
    """The last ten digits change; a country code stays.

    Area and exchange codes begin with 2 to 9 as before, or with 0 or 1 as before, so
    valid numbers stay valid.
    """
    def code(digits: Column, start: int) -> Column:
        number = F.substr(digits, F.length(digits) - start, F.lit(3)).cast("long")
        return F.struct(number.alias("n"), F.when(number < 200, 0).otherwise(200).alias("least"),
                        F.when(number < 200, 200).otherwise(800).cast("long").alias("size"))

    def renumbered(digits: Column) -> Column:
        line = F.right(digits, F.lit(4)).cast("long")
        return let(F.struct(code(digits, 9).alias("a"), code(digits, 6).alias("e")), lambda c: let(feistel(
            ((c["a"]["n"] - c["a"]["least"]) * c["e"]["size"] + c["e"]["n"] - c["e"]["least"]) * 10_000 + line,
            c["a"]["size"] * c["e"]["size"], F.lit(10_000).cast("long"), key), lambda v: F.concat(
                F.substr(digits, F.lit(1), F.length(digits) - 10), *[F.lpad(part.cast("string"), n, "0") for part, n in (
                    (F.call_function("div", v, c["e"]["size"] * 10_000) + c["a"]["least"], 3),
                    (F.call_function("div", v, F.lit(10_000)) % c["e"]["size"] + c["e"]["least"], 3), (v % 10_000, 4))])))

    return let(F.regexp_replace(found, "[^0-9]", ""), lambda d: _refilled(found, renumbered(d)))


def _social(found: Column, key: str) -> Column:
    """Area, group and serial number stay in use, or out of use, as they were.

    Out of use are the areas 000, 666 and 900 to 999, the group 00 and the serial 0000.
    """
    area, group, serial = (F.split(found, "-")[i].cast("long") for i in range(3))
    used = (area != 0) & (area != 666) & (area < 900)
    place = F.when(used, area - 1 - (area > 666).cast("long")).otherwise(
        F.when(area == 0, 0).when(area == 666, 1).otherwise(area - 898))
    groups, serials = F.when(group == 0, 1).otherwise(99).cast("long"), F.when(serial == 0, 1).otherwise(9999).cast("long")
    facts = F.struct(used.alias("used"), place.alias("area"), F.greatest(group - 1, F.lit(0)).alias("group"),
                     F.greatest(serial - 1, F.lit(0)).alias("serial"), groups.alias("groups"), serials.alias("serials"))

    def renumbered(s: Column, v: Column) -> Column:
        place = F.call_function("div", v, s["groups"] * s["serials"])
        area = F.when(s["used"], place + 1 + (place >= 665).cast("long")).otherwise(
            F.when(place == 0, 0).when(place == 1, 666).otherwise(place + 898))
        group = F.call_function("div", v, s["serials"]) % s["groups"] + (s["groups"] > 1).cast("long")
        serial = v % s["serials"] + (s["serials"] > 1).cast("long")
        return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in ((area, 3), (group, 2), (serial, 4))])

    return let(facts, lambda s: let(feistel(
        (s["area"] * s["groups"] + s["group"]) * s["serials"] + s["serial"],
        F.when(s["used"], 898).otherwise(102).cast("long") * s["groups"], s["serials"], key),
        lambda v: renumbered(s, v)))


def _address(found: Column, key: str) -> Column:
    value = F.aggregate(F.split(found, r"\."), F.lit(0).cast("long"),
                        lambda n, part: n * 256 + part.cast("long"))
    half = F.lit(65536).cast("long")
    return let(feistel(value, half, half, key), lambda v: F.concat_ws(".", *[
        (F.shiftright(v, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]))


def _date(found: Column, key: str) -> Column:
    """Keeps the order of year, month and day; a day above 12 tells which is which."""
    def moved(form: str) -> Column:
        day = F.try_to_timestamp(found, F.lit(form)).cast("date")
        left, right = (F.lit(n).cast("long") for n in _DAY_FACTORS)
        first = F.lit(_FIRST_DAY).cast("date")
        return F.date_format(F.date_add(first, feistel(
            F.datediff(day, first).cast("long"), left, right, key).cast("int")), form)

    return F.coalesce(F.when(found.contains("-"), moved("yyyy-MM-dd")).otherwise(
        F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))), found)


def _digest(value: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), value), 256)


def _secret(found: Column, key: str) -> Column:
    name = F.regexp_extract(found, r"""^([^"']*["'])""", 1)
    return F.concat(name, F.substring(_digest(found, key), 1, 24), F.right(found, F.lit(1)))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``_private``, or the match if it isn't valid."""
    return (F.when(found.rlike("[\"']"), _secret(found, key))
            .when(found.contains("@"), F.concat(
                F.lit("user."), F.substring(_digest(F.lower(found), key), 1, 12),
                F.lit("@example.com")))
            .when(found.rlike(rf"^{ADDRESS}$"), _address(found, key))
            .when(found.rlike(rf"^{DATE}$"), _date(found, key))
            .when(found.rlike(rf"^{SOCIAL}$"), _social(found, key))
            .when(found.rlike(rf"^{PHONE}$"), _phone(found, key))
            .otherwise(_card(found, key)))


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and n_private added.

    n_private counts the replaced values.  ``key`` selects the pseudonyms; keep it
    secret.  n_chars, where present, follows the new text, an earlier n_private is replaced,
    and other columns stay.  Repeated rows stay repeated.
    """
    forms, private = unused(documents, "forms"), unused(documents, "private")
    pattern = F.col(forms)
    changed = let(F.regexp_extract_all("text", pattern, F.lit(0)), lambda found: F.struct(
        found.alias("found"), F.transform(found, lambda m: pseudonym(m, key)).alias("new")))
    # Nothing private lacks both a digit and these signs, and most texts do.
    rows = documents.withColumn(forms, F.when(
        F.col("text").rlike(DIGIT_RUN), _private(F.col("text"))).otherwise(F.lit(PRIVATE)))
    rows = rows.withColumn(private, F.when(F.col("text").rlike("[0-9@\"']"), changed))
    between = F.split("text", pattern)
    new = F.col(private)["new"]
    text = F.when(F.size(new) > 0, F.array_join(F.flatten(F.zip_with(
        between, new, lambda gap, m: F.array(gap, F.coalesce(m, F.lit(""))))), "")
    ).otherwise(F.col("text"))
    replaced = F.size(F.filter(F.zip_with(new, F.col(private)["found"], lambda a, b: a != b), lambda x: x))
    rows = (rows.withColumn("n_private", F.when(F.size(new) > 0, replaced).otherwise(0).cast("long"))
            .withColumn("text", text).drop(private, forms))
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    return rows


@functools.lru_cache(maxsize=None)
def _drawn_key(application: str) -> str:
    return secrets.token_hex(32)


def key_of(spark: SparkSession) -> str:
    """The key of the setting ``spark.ridewise.pseudonymKey``, or one drawn for this application.

    Plans and event logs show a mark in its place.
    """
    chosen = spark.conf.get("spark.ridewise.pseudonymKey", None) or _drawn_key(spark.sparkContext.applicationId)
    hidden = spark.conf.get("spark.sql.redaction.string.regex", None)
    if _KEY_FORM not in (hidden or ""):
        spark.conf.set("spark.sql.redaction.string.regex", f"{hidden}|{_KEY_FORM}" if hidden else _KEY_FORM)
    return "pseudonym-key-" + hashlib.sha256(chosen.encode()).hexdigest()


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table under pseudonyms."""
    return pseudonymised(read(spark, sf_dir, "documents"), key_of(spark)).select(
        "doc_id", "text", "n_private")
