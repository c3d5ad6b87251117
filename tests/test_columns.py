"""Column rules: valid text, relative dates, city, postal code, timestamps, rounding."""

import datetime as dt

import pytest

from branchlens.functions import columns as C

BASE = "2025-03-31T00:30:00"

DATE_VECTORS = [
    ("today", "2025-03-31"), ("Yesterday", "2025-03-30"), ("3 days ago", "2025-03-28"),
    ("2 weeks ago", "2025-03-17"), ("a month ago", "2025-02-28"), ("11 months ago", "2024-04-30"),
    ("4 years ago", "2021-03-31"), ("an hour ago", "2025-03-30"), ("45 minutes ago", "2025-03-30"),
    ("10 minutes ago", "2025-03-31"), ("2 days", "2025-03-29"), ("a few days ago", "2025-03-31"),
    ("Edited 2 months ago", "2025-03-31"), ("il y a 2 mois", "2025-03-31"), (None, "2025-03-31"),
    ("", "2025-03-31"), ("  NOW  ", "2025-03-31"), ("30 seconds ago", "2025-03-31"), ("New", "2025-03-31"),
    ("99999999999999 years ago", None),
]


def test_relative_dates(spark):
    df = spark.createDataFrame([(t, BASE) for t, _ in DATE_VECTORS], "review_date string, scraped_at string")
    base = C.parse_iso_local("scraped_at")
    out = df.select("review_date", C.normalize_relative_date("review_date", base).alias("d")).collect()
    staged = C.with_relative_date(df.withColumn("b", base), "review_date", "b", "d").collect()
    for (text, want), row, row2 in zip(DATE_VECTORS, out, staged):
        expected = dt.date.fromisoformat(want) if want else None
        assert row["d"] == expected, text
        assert row2["d"] == expected, text


def test_unparsable_scrape_time_gives_null(spark):
    df = spark.createDataFrame([("today", x) for x in ["", "N/A", "2025-02-30T10:00:00", "2025-03-02"]],
                               "review_date string, scraped_at string")
    out = df.select(C.normalize_relative_date("review_date", C.parse_iso_local("scraped_at")).alias("d")).collect()
    assert all(r["d"] is None for r in out)
    ok = spark.createDataFrame([("2025-03-02 10:43:03",), ("2025-03-02T10:43:03.695786",)], "s string")
    assert all(r[0] is not None for r in ok.select(C.parse_iso_local("s")).collect())


@pytest.mark.parametrize("text,keep", [
    (None, False), ("", False), ("   ", False), ("!!!", False), ("ok", False), ("12345", False),
    ("été", False), ("خدمة سيئة", False), ("bad", True), ("a b c", True), ("très", True),
])
def test_valid_text(spark, text, keep):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.where(C.is_valid_review_text("t")).count() == (1 if keep else 0)


@pytest.mark.parametrize("address,city", [
    ("Route de Rabat, Casablanca", "Casablanca"), ("FÈS", "Fès"), ("Bd des Professeurs Oujda", "Fès"),
    ("Salé", "Other"), (None, "Other"), ("", "Other"), ("RABAT 10000", "Rabat"), ("Marrakesh", "Marrakech"),
    ("Tangier", "Tanger"), ("meknès", "Meknès"),
])
def test_city(spark, address, city):
    df = spark.createDataFrame([(address,)], "a string")
    assert df.select(C.classify_city("a")).first()[0] == city


@pytest.mark.parametrize("address,code", [
    ("Rabat 10000", "10000"), ("tel 0522123456", "05221"), ("1234", None), (None, None), ("٠١٢٣٤٥", None),
])
def test_postal_code(spark, address, code):
    df = spark.createDataFrame([(address,)], "a string")
    assert df.select(C.postal_code("a")).first()[0] == code


def test_round_half_up_and_iso_text(spark):
    df = spark.createDataFrame([(1.005, 2.675, -1.005)], "a double, b double, c double")
    r = df.select(C.round_half_up("a", 2), C.round_half_up("b", 2), C.round_half_up("c", 2)).first()
    assert tuple(r) == (1.01, 2.68, -1.01)
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 7, 15, 24, 13),), (dt.datetime(2024, 1, 7, 15, 24, 13, 5),)],
                               "t timestamp_ntz")
    assert [r[0] for r in ts.select(C.iso_text("t")).collect()] == ["2024-01-07T15:24:13", "2024-01-07T15:24:13.000005"]


def test_strip_is_unicode_aware(spark):
    df = spark.createDataFrame([("  x y \t\n",)], "s string")
    assert df.select(C.strip_ws("s"), C.squeeze_ws("s")).first()[:] == ("x y", "x y")
