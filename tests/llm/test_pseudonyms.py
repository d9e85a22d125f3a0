"""Pseudonyms keep their format, link equal values and can be reversed.

All personal data here is made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from shoplens.llm.pseudonyms import pseudonym, pseudonymise, pseudonymised

VALUES = ["+1 (499) 555-6503", "(499) 555-6503", "499-555-6503", "+49 30 1234 5678",
          "9807915762804490", "4539 1488 0343 6467", "4539148803436467", "129.38.82.176", "0.0.0.0",
          "255.255.255.255", "2024-02-29", "1900-01-01", "2099-12-31", "31/12/1999", "12/31/1999",
          "05.06.1987", "123-45-6789", "that.92@mail2.example.com", "a@b.org", "X_y+z%1@sub.Host-9.co"]


def _luhn(number):
    digits = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def test_pseudonyms_keep_the_format_and_can_be_reversed(spark):
    rows = spark.createDataFrame([(v,) for v in VALUES], "v string").repartition(1).select(
        "v", pseudonym(F.col("v"), "k").alias("p"), pseudonym(F.col("v"), "other").alias("q")).select(
        "v", "p", "q", pseudonym(F.col("p"), "k", reverse=True).alias("back")).collect()
    shape = lambda v: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", v)))
    for row in rows:
        assert row.back == row.v and row.p != row.v and row.q != row.p, row
        if re.fullmatch(r"[0-9.]{7,}", row.v) and row.v.count(".") == 3:
            assert all(0 <= int(o) <= 255 for o in row.p.split("."))
        else:
            assert shape(row.p) == shape(row.v)
        if len(re.sub("[^0-9]", "", row.v)) == 16:
            assert _luhn(row.p) == _luhn(row.v)
        if re.fullmatch("[0-9]{4}-.*", row.v):
            assert "1900-01-01" <= row.p <= "2099-12-31"


def test_different_values_get_different_pseudonyms(spark):
    days = spark.range(3000).select(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    assert days.select(pseudonym(F.col("v"), "k")).distinct().count() == 3000


def test_dates_with_slashes_are_one_set(spark):
    """All dates of two years, day or month first: none collide, all come back."""
    forms = [F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")), form)
             for form in ("dd/MM/yyyy", "MM/dd/yyyy")]
    dates = spark.range(731).select(F.explode(F.array(*forms)).alias("v")).distinct()
    found = dates.select("v", pseudonym(F.col("v"), "k").alias("p")).select(
        "v", "p", pseudonym(F.col("p"), "k", reverse=True).alias("back")).collect()
    assert all(r.back == r.v for r in found) and len({r.p for r in found}) == len(found) == 1174


def _replaced(spark, texts):
    """Each text with what it becomes and what that is turned back into."""
    docs = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", pseudonymise(F.col("text"), "k").alias("new"))
    return docs.select("text", "new", pseudonymise(F.col("new"), "k", reverse=True).alias("back")).collect()


def test_account_numbers_keep_right_check_digits(spark):
    values = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    for row in _replaced(spark, [f"Pay to {value}." for value in values]):
        value, account = (text[7:-1].replace(" ", "") for text in (row.text, row.new))
        assert account != value and account[:2] == value[:2], row
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1, row


def test_grouped_numbers_are_replaced_in_texts(spark):
    values = [
        "555 123 4567", "020 7946 0958", "06 12 34 56 78", "06.12.34.56.78", "03-1234-5678", "0161 496 0123",
        "01632 960 983", "01632 960983", "030 1234567", "044 668 18 00", "0470 12 34 56", "3714 496353 98431",
        "3714-496353-98431", "3056 930902 5904"]
    rows = {row.text: row for row in _replaced(spark, [f"Call or pay 24 hours: {v}, thanks." for v in values])}
    for value in values:
        row = rows[f"Call or pay 24 hours: {value}, thanks."]
        assert value not in row.new and row.back == row.text
        assert re.sub("[0-9]", "9", row.new) == re.sub("[0-9]", "9", row.text)
        if len(re.sub("[^0-9]", "", value)) > 12:
            assert _luhn(re.sub("[^0-9]", "", row.new)[2:]) == _luhn(value)


def test_other_text_stays(spark):
    texts = [
        "1 234 567 890 people", "612 345 678 yen", "from 2019 2020 2021", "05 06 2024", "at 09 30 45",
        "100 200 3000", "0.12 3456 7890", "pages 12 34 56 78", "10 000 000", "room 0123 456",
        "", "No data here.", "Version 4.0. Chapter 3.", "2024-02-31", "300.1.1.1", "price 12,345,678.90",
        "at 1700000000123", "ISBN 9780306406157", "DE00370400440532013000", "1234567890123456789",
        "deadbeef0123456789012345678901234567", "1.2.3.4.5", "x = 3.14159265358979", "a @ b", "007"]
    rows = _replaced(spark, texts)
    assert len(rows) == len(texts) and [r for r in rows if r.new != r.text] == []


def test_equal_values_stay_linked_in_whole_texts(spark):
    rng = random.Random(5)
    text = "é" * 50 + " Call +1 (499) 555-6503*** or\nmail that.92@mail2.example.com, card 9807915762804490!! " + "word " * 50000
    rows = [(1, text, "x"), (1, text, "x"), (2, "+1 (499) 555-6503", None), (None, None, None),
            (3, "the" * 50000 + " 1" * 20000 + "@" + "a.b" * 9999, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string")
    out = pseudonymised(docs, "k")
    assert out.columns == docs.columns
    found = sorted(out.collect(), key=str)
    texts = [r.text for r in found if r.doc_id == 1]
    phone = next(r.text for r in found if r.doc_id == 2)
    assert len(texts) == 2 and texts[0] == texts[1] and phone in texts[0]
    assert not any(v in texts[0] for v in ("499) 555-6503", "that.92@", "9807915762804490"))
    assert len(texts[0]) == len(text) and texts[0].endswith("word " * 50000)
    assert [r.text for r in found if r.doc_id is None] == [None]
    assert pseudonymised(docs.limit(0), "k").count() == 0
