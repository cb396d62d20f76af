"""Pseudonyms keep formats and links; all values here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from pulseboard.llm.privacy import BEGINNING, MARK, VALUE, feistel, pseudonymised

DOCS = "doc_id long, text string, digits string, key string"


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def iban_valid(number):
    compact = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def test_addresses_stay_apart(spark):
    octets = F.concat_ws(".", F.lit("10"), F.lit("7"), F.floor(F.col("id") / 256), F.col("id") % 256)
    out = pseudonymised(spark.range(65536).select(octets.alias("text")), "k").toPandas().text
    assert out.nunique() == 65536
    assert all(len(a) == 4 and all(0 <= int(o) < 256 for o in a) for a in out.str.split("."))


def test_feistel_permutes_each_length(spark):
    for width in (2, 3):
        numbers = spark.range(10 ** width).select(F.lpad(F.col("id").cast("string"), width, "0").alias("d"))
        got = [r[0] for r in numbers.select(feistel(F.col("d"), "k")).collect()]
        assert sorted(got) == [str(i).zfill(width) for i in range(10 ** width)]


def test_values_and_odd_texts(spark):
    card, phone, mail, date, ip, iban = ("4111-1111-1111-1111", "+1 (415) 555-2671", "jo.doe@mail.example.com", "1984-02-29",
                                         "192.168.10.4", "GB82 WEST 1234 5698 7654 32")
    line = f"Pay {card}, call {phone}; write {mail}. Born {date} at {ip}: {iban}."
    plain = "Version 2.0 of 1234567 rows, 4111-1111-1111-1112, 1984-02-31, 999.1.1.1 and a@b stay."
    rows = [(1, line), (2, f"again {card} {phone} {mail}"), (3, plain), (4, None), (5, ""), (6, "word " * 30000 + date), (6, mail)]
    df = spark.createDataFrame([(*r, "d", "k") for r in rows], DOCS)
    out = pseudonymised(df, "secret")
    assert out.schema == df.schema
    got = {r["doc_id"]: r["text"] for r in out.filter("text != '' OR text IS NULL OR doc_id = 5").collect() if r["doc_id"] != 6}
    for value in (card, phone, mail, date, ip, iban):
        assert value not in got[1]
    found = re.fullmatch(r"Pay ([\d-]{19}), call (\+\d \(\d{3}\) \d{3}-\d{4}); write (\S+@\S+)\. Born (\d{4}-\d\d-\d\d) at ([\d.]+): (.+)\.", got[1])
    assert found and luhn(found[1]) and iban_valid(found[6]) and found[6][:2] == "GB"
    assert got[2] == f"again {found[1]} {found[2]} {found[3]}"
    assert got[3] == plain and got[4] is None and got[5] == ""
    assert pseudonymised(df.limit(0), "secret").count() == 0


def test_search_passes_over_plain_words_only(spark):
    # All values here are made up for the test.
    rng = random.Random(6)
    parts = ["jo.doe@mail.example.com", "a" * 64 + "@example.org", "a" * 65 + "@example.org", "%", "_", ".", "+", "-", " ", " ", " ", "(", ")", "@",
             "10.7.0.12", "1984-02-29", "GB82 WEST 1234 5698 7654 32", "DE", "abcdef" * 6, "ABCDEF" * 6, "0a" * 16, "+1 (415) 555-2671",
             "(415) 555-2671", "415.555.2671", "4111-1111-1111-1111", "4111111111111111", "123-45-6789", "word", "\u00e9", "\n"]
    rows = [("".join(rng.choices(parts, k=rng.randint(1, 9))),) for _ in range(5000)] + [(part,) for part in parts]
    text, alone = F.col("text"), VALUE.removeprefix(BEGINNING)
    assert alone != VALUE
    found = spark.createDataFrame(rows, "text string").select(
        "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(n) for n, p in (("quick", VALUE), ("whole", alone))), text.rlike(MARK).alias("mark"))
    assert found.filter("size(whole) > 0").count() > 2000
    assert found.filter("quick <> whole OR size(whole) > 0 AND NOT mark").collect() == []
    # Only a digit, an address or a token makes a word worth a closer look.
    prose = spark.createDataFrame([("Plain words, A-Z names and so on: none can begin a value (nor end one).",)], "text string")
    assert prose.select(F.regexp_count("text", F.lit(BEGINNING))).first()[0] == 0
