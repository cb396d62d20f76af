"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Digits are permuted by a keyed Feistel network over their own length, so a card number
becomes another valid card number, a date another date, and equal values stay equal in
every document.  Values are validated first; what only looks like one is left alone.
Everything runs as Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read_table

#: The session setting that holds the secret key, and the key where it is unset.
PSEUDONYM_KEY = ("spark.pulseboard.pseudonymKey", "pulseboard")
ROUNDS = 6
#: Days from 1900-01-01 that dates are permuted among, up to 2099-12-31.
DATE_DAYS = 73049

EMAIL = r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9_%+-])?@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
IP = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}"
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}"
#: Phone numbers, then card and identity numbers as they are usually grouped.
PHONE = (r"\+\d{1,3} ?\(\d{2,4}\) ?\d{3}[ -]\d{4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4}"
         r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}")
NUMBER = rf"{PHONE}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}|\d{{3}}-\d{{2}}-\d{{4}}|\d{{13,19}}"
#: Access tokens written as hexadecimal digits.
TOKEN = r"[0-9a-f]{32,64}|[0-9A-F]{32,64}"
#: What every value begins with, at the start of a word; most words are passed over by this alone.
BEGINNING = r"(?<!\w)(?=[+(]?\d|[A-Z]{2}\d|[0-9A-Fa-f]{32}|[A-Za-z0-9._%+-]{1,64}+@)"
VALUE = (rf"{BEGINNING}(?:(?<![A-Za-z0-9._%+-]){EMAIL}(?![A-Za-z0-9-])|(?<![\w.+-]){IP}(?![\w-]|\.\d)|(?<![\w.+-]){DATE}(?![\w-])"
         rf"|(?<![\w+-]){IBAN}(?!\w)|(?<!\w)(?:{TOKEN})(?!\w)|(?<![\w.+-])(?:{NUMBER})(?!\w|\.\d))")
#: Each value has one of these; a text without them needs no search at all.
MARK = "[0-9@]|[A-Fa-f]{32}"


def _digest(key: str, *parts: Column) -> Column:
    """48 keyed bits of ``parts`` as a number."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 12), 16, 10).cast("long")


def feistel(digits: Column, key: str) -> Column:
    """A keyed permutation of the digit strings of each length from 2 to 36.

    The halves of the string take turns: a keyed function of one is added to the other,
    modulo its number of values.  Shorter strings are returned as they are.
    """
    length = F.length(digits)
    left, right = F.floor(length / 2).cast("int"), F.ceil(length / 2).cast("int")
    state = F.struct(F.substring(digits, F.lit(1), left).alias("a"), F.substring(digits, left + 1, right).alias("b"))

    def step(s: Column, turn: Column) -> Column:
        size = F.length(s["a"])
        wide = F.rpad(F.lit("1"), size + 1, "0").cast("decimal(20,0)")
        moved = (s["a"].cast("decimal(20,0)") + _digest(key, length.cast("string"), turn.cast("string"), s["b"])) % wide
        return F.struct(s["b"].alias("a"), F.lpad(moved.cast("decimal(20,0)").cast("string"), size, "0").alias("b"))

    # An even number of turns leaves both halves at their own lengths.
    return F.when(length < 2, digits).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), state, step, lambda s: F.concat(s["a"], s["b"])))


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits where every second one from the right counts twice."""
    numbers = F.split(F.reverse(digits), "")
    return F.aggregate(
        F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda total, d: total + d)


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by those of ``digits``; marks stay in place."""
    marks = F.split(value, "")
    return F.aggregate(
        marks, F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, mark: F.when(mark.rlike("^[0-9]$"), F.struct(
            F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["text"], mark).alias("text"), s["next"].alias("next"))),
        lambda s: s["text"])


def _card(digits: Column, key: str) -> Column:
    """Another number that passes the same check: the body is permuted, the last digit follows."""
    body = feistel(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return F.concat(body, ((10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))


def _date(value: Column, key: str) -> Column:
    """Another date; days are permuted as five digits until they are within the range."""
    day = F.lpad(F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), F.lit("1900-01-01")).cast("string"), 5, "0")
    again = F.aggregate(F.sequence(F.lit(1), F.lit(40)), feistel(day, key),
                        lambda d, _: F.when(d.cast("int") < DATE_DAYS, d).otherwise(feistel(d, key)))
    return F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), again.cast("int")), "yyyy-MM-dd")


def _address(octets: Column, key: str) -> Column:
    """Another IPv4 address; its halves of 16 bits take turns as those of digit strings do."""
    number = F.transform(octets, lambda o: o.cast("long"))
    halves = F.struct((number[0] * 256 + number[1]).alias("a"), (number[2] * 256 + number[3]).alias("b"))

    def step(s: Column, turn: Column) -> Column:
        moved = (s["a"] + _digest(key, F.lit("ip"), turn.cast("string"), s["b"].cast("string"))) % 65536
        return F.struct(s["b"].alias("a"), moved.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: F.concat_ws(
        ".", *(F.floor(half / size) % 256 for half in (s["a"], s["b"]) for size in (256, 1))))


def _iban_rest(compact: Column) -> Column:
    """The letters-as-numbers remainder of 97, taken digit by digit; 1 where the check digits are right."""
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + F.try_to_number(c, F.lit("9")).cast("int")) % 97).otherwise(
        (r * 100 + F.ascii(c) - 55) % 97))


def _iban(value: Column, compact: Column, digits: Column, key: str) -> Column:
    """Another valid account number of the same country: its digits are permuted, the check digits follow."""
    account = feistel(F.substr(digits, F.lit(3)), key)
    check = 98 - _iban_rest(_refill(compact, F.concat(F.lit("00"), account)))
    return _refill(value, F.concat(F.lpad(check.cast("string"), 2, "0"), account))


def _token(value: Column, key: str) -> Column:
    """As many other hexadecimal digits, in the same case."""
    other = F.substring(F.sha2(F.concat(F.lit(key), value), 256), F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(other)).otherwise(other)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a matched ``value``, or ``value`` itself if it fails its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    octets = F.split(value, r"\.")
    name = _digest(key, F.lower(value))
    letters = F.regexp_replace(value, " ", "")
    is_date = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull() & F.substring(value, 1, 4).between("1900", "2099")
    is_phone = value.rlike(r"^\+|^\(|[ .()-]") & count.between(7, 15)
    return (F.when(value.contains("@"), F.concat(F.lit("user"), F.lpad(name.cast("string"), 15, "0"), F.lit("@example.org")))
            .when(value.rlike(f"^{IP}$"), F.when(
                F.forall(octets, lambda o: o.cast("int") < 256),
                _address(octets, key))
                .otherwise(value))
            .when(value.rlike(f"^{DATE}$"), F.when(is_date, _date(value, key)).otherwise(value))
            .when(value.rlike(f"^(?:{TOKEN})$"), _token(value, key))
            .when(value.rlike("^[A-Z]"), F.when(_iban_rest(letters) == 1, _iban(value, letters, digits, key)).otherwise(value))
            .when(count.between(13, 19) & (_luhn_sum(digits) % 10 == 0), _refill(value, _card(digits, key)))
            .when(is_phone | (count == 9), _refill(value, feistel(digits, key)))
            .otherwise(value))


def pseudonymised(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with each personal value of ``column`` replaced; all columns and rows stay.

    Null stays null, and empty texts and tables stay empty.  The same ``key`` gives the same
    pseudonyms; repeated rows stay equal.
    """
    # The text between values alternates with the values, each of which is replaced once.
    found = F.regexp_extract_all(column, F.lit(VALUE), F.lit(0))
    between = F.split(column, VALUE, -1)
    renamed = F.transform(found, lambda v: pseudonym(v, key))
    joined = F.array_join(F.flatten(F.transform(
        F.arrays_zip(between.alias("a"), renamed.alias("b")), lambda p: F.array(p["a"], F.coalesce(p["b"], F.lit(""))))), "")
    return docs.withColumn(column, F.when(F.col(column).rlike(MARK) & F.col(column).rlike(VALUE), joined).otherwise(F.col(column)))


def private_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal values under pseudonyms."""
    return pseudonymised(read_table(spark, base, "documents"), spark.conf.get(*PSEUDONYM_KEY))
