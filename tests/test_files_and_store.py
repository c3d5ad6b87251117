"""File round trips, run-file lookup and the table store's all-or-nothing writes."""

import datetime as dt
import os
import tempfile

import pytest

from branchlens import schemas
from branchlens.sources import files


def _fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_csv_round_trip_keeps_hard_text(spark):
    # Made-up review rows with quotes, commas, newlines, tabs, padding, Arabic script and emoji.
    rows = [
        (1, "Bank", "Agence", "1 Rue, Rabat", "u1", "Sam", 4.0, 'He said "fine", then\nleft\tfast', "a day ago", 0,
         None, "2025-03-02T10:43:03.695786"),
        (2, "Bank", "Agence", "  padded  ", "u2", "سامي", float("nan"), "خدمة 👍 très bien", "", 0, None, ""),
        (3, "Bank", "Agence", None, None, None, None, None, None, 0, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.struct(schemas.RAW_REVIEWS_DDL))
    path = files.write_csv(df, os.path.join(_fresh(), "reviews"))
    back = {r["seq"]: r for r in files.read_csv(spark, path, schemas.RAW_REVIEWS_DDL).collect()}
    assert back[1]["review_text"] == rows[0][7] and back[1]["branch_address"] == "1 Rue, Rabat"
    assert back[2]["branch_address"] == "  padded  " and back[2]["reviewer_name"] == "سامي"
    assert back[2]["review_text"] == "خدمة 👍 très bien"
    assert back[2]["rating"] != back[2]["rating"]
    assert back[2]["review_date"] == "" and back[3]["review_text"] is None


def test_locate_newest_run(spark):
    folder = _fresh()
    df = spark.createDataFrame([(1, "b")], "seq bigint, bank_name string")
    for stamp in (dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 4), dt.datetime(2025, 5, 20)):
        files.write_run_csv(df, folder, files.BRANCHES_PREFIX, stamp)
        files.write_run_csv(df, folder, files.REVIEWS_PREFIX, stamp)
    got = {r["kind"]: r["stamp"] for r in files.locate_run_files(spark, folder).collect()}
    assert got == {"branches": "20250604_000000", "reviews": "20250604_000000"}
    with pytest.raises(FileNotFoundError):
        files.locate_run_files(spark, _fresh())
    assert files.write_run_csv(df.limit(0), folder, files.BRANCHES_PREFIX, dt.datetime(2030, 1, 1)) is None


def test_address_map_json_reload(spark):
    folder = _fresh()
    legacy = os.path.join(folder, "legacy.json")
    with open(legacy, "w", encoding="utf-8") as fh:
        fh.write('{\n  "u1": "12 Rue Atlas",\n  "u2": NaN,\n  "u3": null\n}')
    got = {r["url"]: r["address"] for r in files.read_address_map(spark, legacy).collect()}
    assert got == {"u1": "12 Rue Atlas", "u2": None, "u3": None}
    amap = spark.createDataFrame([("u1", "A"), ("u2", None)], "url string, address string")
    path = files.address_map_to_json(amap, os.path.join(folder, "records"))
    assert {r["url"]: r["address"] for r in files.read_address_map(spark, path).collect()} == {"u1": "A", "u2": None}
