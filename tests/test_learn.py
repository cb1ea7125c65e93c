import pytest

from brook.plans import incremental, words
from brook.plans.telemetry import silver_readings
from brook.session import run_folder
from brook.sources.tables import read_table
from conftest import data_dir

ODD = "odd"


def root_of(scale):
    return data_dir("0.001").replace("sf0.001", "odd") if scale == ODD else data_dir(scale)


def as_dict(df):
    return {r["Word"]: r["Count"] for r in df.collect()}


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_incremental_totals_equal_word_count(spark, scale):
    root = root_of(scale)
    want = as_dict(words.word_count_query(spark, root))
    assert as_dict(incremental.incremental_word_count_query(spark, root)) == want


def test_rerun_counts_no_book_twice(spark):
    root = root_of("0.01")
    books = read_table(spark, root, "books")
    state = run_folder(spark, "incremental_test")
    first = books.orderBy("modified").limit(4)
    incremental.count_new_books(spark, first, state)
    incremental.count_new_books(spark, first, state)
    # A run stopped before its commit leaves an uncommitted version behind.
    books.limit(1).select("book_id").write.parquet(f"{state}/ledger/v=2")
    incremental.count_new_books(spark, books, state)
    assert as_dict(incremental.stored_totals(spark, state)) == as_dict(words.word_count(books))
