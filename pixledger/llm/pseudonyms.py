"""Replace personal data by pseudonyms of the same format.

Card, phone and social security numbers, IP addresses and dates are permuted within their own format
by a keyed Feistel network: a valid value becomes another valid value, different values stay
different, and equal values get the same pseudonym in every document. Card numbers keep a correct
check digit, dates stay dates. E-mail addresses and hexadecimal secrets become keyed hashes.
Everything is a Spark expression.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Possessive throughout and only tried where a name starts, so that endless names and domains take linear time.
EMAIL = (
    r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@(?=[A-Za-z0-9.\-]*\.[A-Za-z]{2})"
    r"(?:[A-Za-z0-9\-]++\.(?=[A-Za-z0-9\-]))++[A-Za-z0-9\-]++"
)
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
YEAR, MONTH, DAY = r"(?:1[89]|2[01])\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
#: Year first, or the day and month in either order before the year.
DATE = rf"(?<!\d)(?:{YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?<!\d[./\-])(?:" + "|".join(
    rf"(?:{DAY}{mark}{MONTH}|{MONTH}{mark}{DAY}){mark}{YEAR}" for mark in (r"\.", "/", "-")
) + r")(?![./\-]\d))(?!\d)"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"(?<!\d)(?:\+\d{1,2}[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?!\d)"
#: Area numbers 000, 666 and 900 to 999, group 00 and serial 0000 are never given out.
SSN = r"(?<![\d\-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d\-])"
#: Groups of digits that may hold card numbers; dates and the like next to them are left out.
DIGIT_GROUPS = rf"(?<!\d)(?=\d(?:[ \-]?\d){{12}})\d++(?:[ \-](?!{'|'.join([DATE, IP, SSN, PHONE])})\d++)*+"
#: Card layouts by their number of groups.
CARDS = {1: r"\d{13,19}", 3: r"\d{4}[ \-]\d{6}[ \-]\d{4,5}", 4: r"\d{4}(?:[ \-]\d{4}){3}", 5: r"\d{4}(?:[ \-]\d{4}){3}[ \-]\d{1,3}"}
ANY = "|".join([EMAIL, SECRET, DATE, IP, SSN, PHONE, DIGIT_GROUPS])
ROUNDS = 8
#: Dates lie in one whole Gregorian cycle, which has 27 * 5411 days.
FIRST_DAY, DAY_SIDES = "1800-01-01", (27, 5411)


def feistel(left: Column, right: Column, sides: tuple[Column, Column], key: Column) -> Column:
    """Permute the pairs of numbers below ``sides``: each round shifts one half by a hash of the other."""

    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        other, side = F.when(even, state["r"]).otherwise(state["l"]), F.when(even, sides[0]).otherwise(sides[1])
        digest = F.sha2(F.concat_ws(":", key, i.cast("string"), other.cast("string")), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        moved = (F.when(even, state["l"]).otherwise(state["r"]) + shift) % side
        return F.struct(
            F.when(even, moved).otherwise(state["l"]).alias("l"), F.when(even, state["r"]).otherwise(moved).alias("r")
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def permuted_digits(digits: Column, key: Column) -> Column:
    """Another string of as many digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    halves = feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), (power(half), power(rest)), key)
    return F.transform(
        F.array(halves), lambda h: F.concat(F.lpad(h["l"].cast("string"), half, F.lit("0")), F.lpad(h["r"].cast("string"), rest, F.lit("0")))
    )[0]


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum, doubling every second digit from the right, from the last (0) or the one before (1)."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == doubled, F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int")).cast("long"))
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + F.coalesce(b, F.lit(0)))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, punctuation kept."""
    place = lambda i: F.length(_digits(value.substr(F.lit(1), i + 1)))
    return F.array_join(F.transform(
        F.split(value, ""), lambda c, i: F.when(c.rlike(r"\d"), digits.substr(place(i), F.lit(1))).otherwise(c)), "")


def _card(value: Column, key: Column) -> Column:
    """A valid card number's pseudonym, with the same first and a correct check digit."""
    digits = _digits(value)
    body = F.concat(digits.substr(1, 1), permuted_digits(digits.substr(F.lit(2), F.length(digits) - 2), key))
    card = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))[0]
    return _refilled(value, card)


def _valid(value: Column) -> Column:
    return (_luhn_sum(_digits(value), 1) % 10 == 0) & ~_digits(value).startswith("0")


def _ssn(digits: Column, key: Column) -> Column:
    """Another number that may be given out: those are counted without gaps and permuted."""
    area, group, serial = (digits.substr(at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    place = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    moved = feistel(place, serial - 1, (F.lit(898 * 99), F.lit(9999)), key)

    def written(pair: Column) -> Column:
        area = F.floor(pair["l"] / 99) + 1
        return F.format_string("%03d%02d%04d", area + (area > 665).cast("int"), pair["l"] % 99 + 1, pair["r"] + 1)

    return F.transform(F.array(moved), written)[0]


def _cards_replaced(value: Column, key: Column) -> Column:
    """Struct of ``text``, the digit groups with valid card numbers replaced, and their number ``n``.

    Numbers beside a card stay. Groups in no usual layout count as a card only all together.
    """
    groups = F.split(value, r"(?=[ \-])")

    def step(state: Column, i: Column) -> Column:
        windows = F.array(*[
            F.struct(F.lit(n).alias("n"), F.array_join(F.slice(groups, i + 1, F.lit(n)), "").alias("text")) for n in CARDS
        ])
        fits = lambda w: F.coalesce(*[F.when(w["n"] == n, w["text"].rlike(f"^[ \\-]?{form}$")) for n, form in CARDS.items()])
        card = F.get(F.filter(windows, lambda w: F.when(fits(w), _valid(w["text"])).otherwise(False)), F.lit(0))
        replaced = lambda c: F.when(i < state["next"], state).when(
            c.isNull(), F.struct(F.concat(state["text"], groups[i]).alias("text"), state["n"].alias("n"), (i + 1).alias("next"))
        ).otherwise(F.struct(
            F.concat(state["text"], _card(c["text"], key)).alias("text"), (state["n"] + 1).alias("n"), (i + c["n"]).alias("next")
        ))
        return F.transform(F.array(card), replaced)[0]

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"), F.lit(0).alias("next"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step)
    whole = F.length(_digits(value)).between(13, 19) & _valid(value)
    return F.transform(F.array(found), lambda f: F.when(
        (f["n"] == 0) & whole, F.struct(_card(value, key).alias("text"), F.lit(1).alias("n"))
    ).otherwise(F.struct(f["text"].alias("text"), f["n"].alias("n"))))[0]


def pseudonym(value: Column, key: str) -> Column:
    """Struct of ``text``, one match with its values replaced, and their number ``n``.

    Values that fail their format's check stay as they are.
    """
    named = lambda kind: F.lit(f"{key}:{kind}")
    hashed = F.sha2(F.concat(named("text"), F.lower(value)), 256)
    secret = F.left(F.concat(hashed, hashed), F.length(value))
    digits = _digits(value)
    # The last ten digits of a phone number change, a country code stays.
    code = F.length(digits) - 10
    phone = F.concat(digits.substr(F.lit(1), code), permuted_digits(digits.substr(code + 1, F.lit(10)), named("phone")))
    # Dates with the year last count as day first where both orders are possible.
    parts = F.transform(F.split(value, r"\D"), lambda part: F.lpad(part, 2 + 2 * (F.length(part) > 2).cast("int"), F.lit("0")))
    year_first, month_first = F.length(parts[0]) == 4, parts[1] > "12"
    ordered = F.when(year_first, parts).when(month_first, F.array(parts[2], parts[0], parts[1])).otherwise(F.reverse(parts))
    day = F.datediff(F.try_to_timestamp(F.array_join(ordered, "-"), F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = feistel(F.floor(day / DAY_SIDES[1]), day % DAY_SIDES[1], tuple(map(F.lit, DAY_SIDES)), named("date"))
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["l"] * DAY_SIDES[1] + moved["r"]).cast("int")).cast("string")
    mark = F.regexp_extract(value, r"\D", 0)
    short = value.rlike(r"^\d\D|^\d\d\D\d\D")

    def in_format(iso: Column) -> Column:
        new = F.transform(F.split(iso, "-"), lambda part: F.when(short, part.cast("int").cast("string")).otherwise(part))
        last = F.when(month_first, F.array(new[1], new[2], new[0])).otherwise(F.reverse(new))
        return F.when(year_first, iso).otherwise(F.concat(last[0], mark, last[1], mark, last[2]))

    date = F.transform(F.array(date), in_format)[0]
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    pair = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (F.lit(65536), F.lit(65536)), named("ip"))
    address = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *[F.floor(p[h] / 256).cast("string") if high else (p[h] % 256).cast("string") for h in "lr" for high in (True, False)]))[0]
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    single = (
        F.when(whole(EMAIL), F.concat(F.lit("u"), F.left(hashed, F.lit(24)), F.lit("@mail.invalid")))
        .when(whole(SECRET), F.when(value != F.lower(value), F.upper(secret)).otherwise(secret))
        .when(whole(DATE), F.coalesce(date, value))
        .when(whole(IP), F.when(F.array_max(octets) <= 255, address).otherwise(value))
        .when(whole(SSN), _refilled(value, _ssn(digits, named("ssn"))))
        .when(whole(PHONE), _refilled(value, phone))
    )
    return F.transform(F.array(single), lambda text: F.when(text.isNull(), _cards_replaced(value, named("card"))).otherwise(
        F.struct(text.alias("text"), (text != value).cast("int").alias("n"))))[0]


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``n_replaced`` and ``text`` with every recognised value replaced.

    Keep ``key`` secret: who has it can undo the permutation. A null text stays null.
    """
    return (
        docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1)).alias("found"))
        .withColumn("replaced", F.transform("found", lambda v: pseudonym(v, key)))
        .select(
            "doc_id",
            F.coalesce(F.aggregate("replaced", F.lit(0), lambda n, r: n + r["n"]), F.lit(0)).cast("long").alias("n_replaced"),
            F.when(F.size("found") == 0, F.col("text")).otherwise(F.array_join(
                F.zip_with(F.split("text", ANY), "replaced.text", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
            )).alias("text"),
        )
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, under the session's ``pixledger.pseudonym.key``.

    Without that setting each call draws a key of its own: equal values are then linked within the
    result, but not with any other, and nobody can undo the pseudonyms.
    """
    key = spark.conf.get("pixledger.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymised(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)
