"""Scalar clean-up functions on hand-picked values, odd ones included."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from ballotlake.functions import text

NB = "\u00a0"


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_text_removes_unicode_space_only_at_ends(spark):
    got = _apply(spark, text.strip_text, [f"{NB} 1{NB}234 {NB}", "\t a  b \n", "", None, " x "])
    assert got == [f"1{NB}234", "a  b", "", None, "x"]


def test_remove_nbsp_and_label(spark):
    assert _apply(spark, text.remove_nbsp, [f"1{NB}234", None]) == ["1234", None]
    label = lambda c: text.remove_label(c, "Kraj: ")
    assert _apply(spark, label, ["Kraj: Alpha", "Kraj:Alpha", "Kraj: Kraj: B"]) == ["Alpha", "Kraj:Alpha", "B"]


def test_rewrite_url_for_year(spark):
    df = spark.createDataFrame([("/ps2017nss/x", "ps2013"), ("/ps2017nss/x", "ps2021"),
                                ("/ps2017nss/x", "ps2017nss"), ("/PS2017NSS/x", "ps2013"),
                                ("/ps2017nss/ps2017nss", "ps2021")], "url string, token string")
    got = [r[0] for r in df.select(text.rewrite_url_for_year("url", "token")).collect()]
    assert got == ["/ps2013/x", "/ps2021/x", "/ps2017nss/x", "/PS2017NSS/x", "/ps2021/ps2021"]


def test_default_if_empty_keeps_dash(spark):
    assert _apply(spark, text.default_if_empty, ["", "-", "5", None]) == ["0", "-", "5", None]


def test_normalize_key(spark):
    assert _apply(spark, text.normalize_key, ["cz0201", "CZ0212 ", None]) == ["CZ0201", "CZ0212 ", None]


@pytest.mark.parametrize("value, expected", [
    ("12.7", 12), ("-3.9", -3), ("1e3", 1000), (f"1{NB}234", 1234), ("12,5", 0), ("-", 0),
    ("", 0), (None, 0), ("12d", 0), ("0x10", 0), ("NaN", 0), ("1_000", 0), (" 7 ", 7),
    ("+5", 5), ("9223372036854775807", 9223372036854775807),
])
def test_lenient_int(spark, value, expected):
    assert _apply(spark, text.lenient_int, [value]) == [expected]


def test_strict_integer_reading(spark):
    values = ["12", " -3 ", "+4", "1 234", f"1{NB}234", "-", "", "1.0", None]
    assert _apply(spark, text.is_strict_integer, values) == [True, True, True, False, False, False, False, False, False]


def test_count_and_percent_text(spark):
    assert _apply(spark, text.count_text_to_long, [f"2{NB}500", "1 500", "-", "12,5", "", "+3"]) == \
        [2500, 1500, None, None, None, 3]
    got = _apply(spark, text.percent_text_to_double, ["60,00", "100", "-", "1,2,3", f"9{NB}9,5", ""])
    assert got == [60.0, 100.0, None, None, 99.5, None]


def test_fold_whitespace_and_nfc(spark):
    decomposed = unicodedata.normalize("NFD", "Unie \u010cist\u00fdch \u0159ek")
    got = _apply(spark, lambda c: text.fold_whitespace(text.nfc(c)), [decomposed, f" A  B{NB}", None])
    assert got == [unicodedata.normalize("NFC", decomposed), "A B", None]
    assert got[0] != decomposed


def test_format_template_keeps_percent_signs(spark):
    df = spark.range(1, 3)
    got = [r[0] for r in df.select(text.format_template("a%20b?x={}", F.col("id"))).collect()]
    assert got == ["a%20b?x=1", "a%20b?x=2"]


def test_whole_numbers_are_digits_only(spark):
    texts = ["12", "+7", "-0", " 12 ", "12\n", "1.0", "", "-", None, "9223372036854775807", "9223372036854775808", "\u0661"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(text.whole_number("t")).collect()
    assert [r[0] for r in got] == [12, 7, 0, *[None] * 6, 9223372036854775807, None, None]
