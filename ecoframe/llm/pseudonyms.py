"""Replace personal data by keyed pseudonyms of the same format, in column expressions only."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import documents

SECRET_CONF = "spark.ecoframe.pseudonym.secret"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What each kind looks like. Earlier kinds win where two could start.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "date": r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{3}-\d{2}-\d{4})(?!\d)",
    "number": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

_ROUNDS = 10
_DAYS = 146_097  # of the 400 years in which the Gregorian calendar repeats; 189 * 773
_FIRST_DAY = "1800-01-01"


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, tweak: Column) -> Column:
    """A keyed permutation of the pairs (left, right) with left < left_size and right < right_size.

    A Feistel network over two residues: each round adds a keyed hash of one
    half to the other, modulo that half's size, so every round can be undone
    and no two values share an image. Returns a struct (left, right).
    """

    def noise(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", tweak, i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["left"], pair["right"]
        even = i % 2 == 0
        return F.struct(
            F.when(even, (a + noise(i, b) % left_size) % left_size).otherwise(a).alias("left"),
            F.when(even, b).otherwise((b + noise(i, a) % right_size) % right_size).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn)


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permuted_digits(digits: Column, tweak: Column) -> Column:
    """Permute digit strings of 2 to 36 characters among those of the same length."""
    n = F.length(digits)
    a = F.floor(n / 2).cast("int")
    pair = permuted(
        F.substr(digits, F.lit(1), a), F.substr(digits, a + 1, n), _power(a), _power(n - a), F.concat_ws("|", tweak, n.cast("string"))
    )
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["left"].cast("string"), a, "0"), F.lpad(p["right"].cast("string"), n - a, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """Luhn checksum of a digit string; a valid card number gives a multiple of 10."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, n - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add)


def iban_remainder(iban: Column) -> Column:
    """Remainder by 97 of an IBAN without spaces; a valid one gives 1."""
    turned = F.concat(F.substr(iban, F.lit(5), F.length(iban)), F.substr(iban, F.lit(1), F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c)))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""

    def char(i: Column) -> Column:
        c = F.substr(shape, i, F.lit(1))
        at = F.length(F.regexp_replace(F.substr(shape, F.lit(1), i), "[^0-9]", ""))
        return F.when(c.rlike("[0-9]"), F.substr(digits, at, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), char), "")


def _date(value: Column, key: Column) -> Column:
    """Another day of the years 1800 to 2199 in the same notation; null for anything else."""
    out = F.lit(None).cast("string")
    # A slashed date is read day first, and month first only where that gives no date.
    for form in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        pair = permuted(F.floor(day / 773), day % 773, F.lit(189), F.lit(773), F.concat_ws("|", key, F.lit(form)))
        moved = F.transform(F.array(pair), lambda p: F.date_add(F.lit(_FIRST_DAY).cast("date"), (p["left"] * 773 + p["right"]).cast("int")))[0]
        out = F.when(day.between(0, _DAYS - 1), F.date_format(moved, form)).otherwise(out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one piece of personal data found by :data:`ANY`.

    * card numbers that pass the Luhn check, and IBANs that pass theirs, become
      other numbers that pass it; other long numbers keep their length
    * phone numbers keep country code and punctuation, addresses of machines
      stay valid addresses, dates stay dates in the same notation
    * e-mail addresses become a keyed name at a keyed domain under ``.invalid``
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)

    def tweak(kind: str) -> Column:
        return F.concat_ws("|", key, F.lit(kind))

    body = permuted_digits(F.substr(digits, F.lit(1), n - 1), tweak("card"))
    card = F.transform(F.array(body), lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))[0]
    number = F.when(luhn_sum(digits) % 10 == 0, card).otherwise(permuted_digits(digits, tweak("number")))

    code = F.length(F.regexp_replace(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0), "[^0-9]", ""))
    phone = F.concat(F.substr(digits, F.lit(1), code), permuted_digits(F.substr(digits, code + 1, n), tweak("phone")))

    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    net = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), tweak("ip"))
    ip = F.transform(F.array(net), lambda p: F.concat_ws(".", *[x.cast("long").cast("string") for h in ("left", "right") for x in (F.floor(p[h] / 256), p[h] % 256)]))[0]

    plain = F.regexp_replace(value, " ", "")
    own = F.regexp_replace(F.substr(plain, F.lit(5), F.length(plain)), "[^0-9]", "")
    zeroed = F.transform(F.array(permuted_digits(own, tweak("iban"))), lambda d: _refilled(value, F.concat(F.lit("00"), d)))[0]
    iban = F.transform(
        F.array(zeroed),
        lambda z: F.concat(F.substr(z, F.lit(1), F.lit(2)), F.lpad((98 - iban_remainder(F.regexp_replace(z, " ", ""))).cast("string"), 2, "0"), F.substr(z, F.lit(5), F.length(z))),
    )[0]

    name = F.substring(F.sha2(F.concat_ws("|", tweak("email"), F.lower(value)), 256), 1, 16)
    host = F.substring(F.sha2(F.concat_ws("|", tweak("host"), F.lower(F.substring_index(value, "@", -1))), 256), 1, 8)
    email = F.concat(F.lit("u"), name, F.lit("@h"), host, F.lit(".invalid"))

    def shaped(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(value.rlike("^[A-Z]"), F.when((iban_remainder(plain) == 1) & (F.length(own) > 1), iban).otherwise(value))
        .when(shaped("ip"), ip)
        .when(shaped("date"), F.coalesce(_date(value, tweak("date")), value))
        .when(shaped("phone"), _refilled(value, phone))
        .otherwise(_refilled(value, number))
    )


def pseudonymised(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` and add ``n_replaced``, the number of values replaced.

    Equal values get equal pseudonyms in every row, so documents stay linked;
    without ``secret`` they cannot be traced back. The secret is part of the
    plan, so keep plans and event logs of this job as safe as the secret.
    A null text stays null with 0 replaced; all other columns are unchanged.
    """
    text, key = F.col(text_col), F.sha2(F.lit(secret), 256)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    new = F.zip_with(F.split(text, ANY, -1), F.transform(found, lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new"))), lambda part, m: F.struct(part.alias("part"), m.alias("m")))
    rows = docs.withColumn("__new", F.when(text.rlike("[0-9@]"), new))
    changed = F.array_join(F.transform("__new", lambda x: F.concat(x["part"], F.coalesce(x["m"]["new"], F.lit("")))), "")
    count = F.size(F.filter("__new", lambda x: x["m"]["new"] != x["m"]["old"]))
    return rows.withColumns({
        text_col: F.coalesce(changed, text),
        "n_replaced": F.when(F.col("__new").isNull(), 0).otherwise(count),
    }).drop("__new")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced, under the session's secret.

    The secret comes from ``spark.ecoframe.pseudonym.secret``; where that is
    unset, each call draws its own, and pseudonyms differ between calls.
    """
    secret = spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    return pseudonymised(documents(spark, root).select("doc_id", "text"), secret)
