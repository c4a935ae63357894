"""Text typing rules on hand-made values, including malformed ones."""

import datetime as dt

from lakegate.functions import parse_date, parse_signed_int, parse_timestamp, \
    parse_timestamp_strict


def test_timestamps(spark):
    rows = [("2025-02-03 01:02:03",), ("2025-02-03T01:02:03",), ("2025-02-03T01:02:03.905",),
            ("2025-02-30 00:00:00",), ("",), ("N/A",), ("yesterday",), (None,),
            ("2025-02-03 01:02:03\n",), ("2025-02-03",), (" 2025-02-03 01:02:03",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [dt.datetime(2025, 2, 3, 1, 2, 3), dt.datetime(2025, 2, 3, 1, 2, 3),
                   dt.datetime(2025, 2, 3, 1, 2, 3, 905000), None, None, None, None, None,
                   None, None, None]
    strict = [r[0] for r in df.select(parse_timestamp_strict("t")).collect()]
    assert strict[0] == dt.datetime(2025, 2, 3, 1, 2, 3)
    assert strict[1] is None and strict[2] is None


def test_dates_and_ratings(spark):
    df = spark.createDataFrame([("2023-02-22", " 4 "), ("02/22/2023", "4.5"), ("2023-02-30", "five"),
                                (None, ""), ("2023-2-2", "-1"), ("2024-02-29", "+6")],
                               "d string, r string")
    out = df.select(parse_date("d").alias("d"), parse_signed_int("r").alias("r")).collect()
    assert [o.d for o in out] == [dt.date(2023, 2, 22), None, None, None, None, dt.date(2024, 2, 29)]
    assert [o.r for o in out] == [4, None, None, None, -1, 6]


def test_review_text_keeps_tabs(spark):
    from lakegate.specs import REVIEWS
    df = spark.createDataFrame([("  Mint\tCONDITION  ",), ("\tÉCLAT ",)], "review_text string")
    out = df.select(REVIEWS.typed["review_text"]("review_text")).collect()
    assert [r[0] for r in out] == ["mint\tcondition", "\téclat"]
