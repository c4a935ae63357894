import pytest
from made_up import prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and white texts, a very long one, repeated rows, repeated
    and null ids, and extra columns with names that operators use themselves."""
    rows = [(1, prose(1, 80)), (2, None), (3, ""), (4, " \t\n "), (5, prose(5, 60_000)), (6, prose(1, 80)),
            (6, prose(1, 80)), (7, "one"), (None, prose(1, 80)), (8, "Ünïcode \x00 wörds " * 30)]
    columns = "shard int, score string, leak int, repeats int, bits int, rejected_by int, ids int, label int, row int"
    return spark.createDataFrame([(*r, *[None] * 9) for r in rows], f"doc_id long, text string, {columns}")
