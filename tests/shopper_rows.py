"""Made-up shopper feeds for tests: a few ingestion days with late rows,
re-ingested and edited rows, null and invalid times, unknown currencies,
unknown users and edited reviews."""

import datetime as dt
import os

D = dt.datetime(2025, 3, 1)


def at(day, hour=0, minute=0, second=0):
    return D + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def ts(day, hour=0, minute=0, second=0, sep=" "):
    return at(day, hour, minute, second).strftime(f"%Y-%m-%d{sep}%H:%M:%S")


USERS = [  # user_id, email, country, signup_at, _ingested_at
    (1, "a@x.test", "US", "2024-01-01T00:00:00", at(0, 1)),
    (2, "b@x.test", "FR", "2024-01-02T00:00:00", at(0, 1)),
    (3, "c@x.test", "DE", "2024-01-03T00:00:00", at(2, 1)),     # arrives later
    (2, "b@x.test", "BE", "2024-01-02T00:00:00", at(3, 1)),     # new country
    (None, None, None, None, at(1, 1)),
]

TX = [  # transaction_id, user_id, transacted_at, amount, currency, _ingested_at
    (1, 1, ts(0, 10), 10.0, "USD", at(0, 11)),
    (2, 1, ts(0, 10, 30), 5.0, "EUR", at(0, 11)),
    (3, 2, ts(0, 23), 7.0, "USD", at(1, 1)),
    (4, 3, ts(1, 9), 8.0, "USD", at(1, 10)),
    (5, 1, ts(1, 12, sep="T") + ".250", -2.0, "USD", at(1, 13)),   # refund, fraction
    (6, 2, ts(0, 8), 20.0, "USD", at(3, 2)),                        # late: day 0 frozen by then
    (7, 9, ts(2, 4), 3.0, "USD", at(2, 5)),                         # unknown user
    (8, 1, "yesterday", 4.0, "USD", at(0, 12)),                     # invalid time
    (9, 2, ts(2, 6), 6.0, "usd", at(2, 7)),                         # lower-case currency
    (3, 2, ts(0, 23), 7.0, "USD", at(2, 3)),                        # re-ingested unchanged
    (10, 1, ts(3, 6), None, "USD", at(3, 7)),                       # null amount
    (11, None, ts(3, 7), 9.0, "GBP", at(3, 8)),                     # null user
    (12, 3, ts(2, 23, 59, 59), 1.0, "USD", at(4, 1)),               # late by one day
    (None, 1, ts(4, 1), 2.0, "USD", at(4, 2)),                      # null id
    (13, 1, ts(5, 1), 2.0, "USD", at(5, 2)),
    (2, 1, ts(0, 10, 30), 6.0, "EUR", at(4, 3)),                    # edited amount, late
    (13, 99, None, 5.0, "USD", at(5, 2)),                           # tie: greater row, no time
]

REVIEWS = [  # review_id, user_id, rating, review_text, helpful_votes, created_at, _ingested_at
    (1, 1, "5", "  Great\tCARD ", 2, ts(0, 12), at(0, 13)),
    (2, 2, " 3 ", "ok", None, ts(0, 13), at(0, 14)),
    (3, 3, "4.5", "hmm", 1, ts(1, 1), at(1, 2)),
    (1, 1, "1", "changed my mind", 2, ts(0, 12), at(2, 9)),         # edited
    (4, 9, "4", "unknown user", 0, ts(1, 1), at(1, 3)),
    (5, 3, "2", "fine", 3, ts(2, 1), at(2, 2)),
    (6, 2, "0", "out of range", 0, ts(3, 1), at(3, 2)),
]

RATES = [("USD", 1.0), ("EUR", 1.1), ("GBP", 1.25)]


def write_tables(spark, root):
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame(
        [u + ("users",) for u in USERS],
        "user_id bigint, email string, country string, signup_at string, "
        "_ingested_at timestamp, _source string").write.parquet(f"{root}/users_raw.parquet")
    spark.createDataFrame(
        [t + ("transactions",) for t in TX],
        "transaction_id bigint, user_id bigint, transacted_at string, amount double, "
        "currency string, _ingested_at timestamp, _source string"
    ).write.parquet(f"{root}/transactions_raw.parquet")
    spark.createDataFrame(
        [r + ("reviews",) for r in REVIEWS],
        "review_id bigint, user_id bigint, rating string, review_text string, "
        "helpful_votes bigint, created_at string, _ingested_at timestamp, _source string"
    ).write.parquet(f"{root}/reviews_raw.parquet")
    spark.createDataFrame(RATES, "currency string, rate_to_usd double") \
        .write.parquet(f"{root}/fx_rates.parquet")
    return root
