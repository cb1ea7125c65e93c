import random
import re

import pytest

from brook.plans import reuse
from brook.sources.tables import read_table
from test_lookup import ODD, root_of

KEPT = re.compile("[^a-z0-9áàâäéèêëíìîïóòôöúùûüñ]")


def plain_passages(books):
    """Each pair of books by the common runs that end at each pair of words."""
    words = {i: [w for t in re.split("[ \t\n\x0b\f\r]+", text) for w in [KEPT.sub("", t.lower())] if w] for i, text in books}
    rows = []
    for i, own in words.items():
        others = {j: other for j, other in words.items() if other and other != own}
        best = (0, 0)
        for other in others.values():
            places = {}
            for k, word in enumerate(other):
                places.setdefault(word, []).append(k)
            ends = {}
            for k, word in enumerate(own):
                ends = {p: ends.get(p - 1, 0) + 1 for p in places.get(word, [])}
                for length in ends.values():
                    best = max(best, (length, length - 2 - k))  # the longest, then the one that starts first
        length, start = best[0], -best[1]
        if length:
            passage = " ".join(own[start - 1:start - 1 + length])
            holders = [j for j, other in others.items() if f" {passage} " in f" {' '.join(other)} "]
            rows.append((i, start, length, passage, len(holders), min(holders)))
    return sorted(rows)


def test_passages_equal_comparing_all_books(spark):
    rand = random.Random(11)
    words = ["uno", "dos", "Tres", "cuatro,", "--", "cinco", "SEIS\n", "siete\t", "ocho"]
    texts = [" ".join(rand.choices(words, k=rand.randint(0, 60))) for _ in range(40)]
    shared = " ".join(f"w{k}" for k in range(75))
    texts += [f"{rand.choice(words)} {k} {shared} x{k}" for k in range(4)] + [shared, texts[3], texts[3].upper(), "", " ", "alone", "-"]
    texts += [" ".join(f"w{k}" for k in range(a, a + n)) + f" end{a}" for a, n in ((5, 33), (20, 47), (0, 64), (1, 63))]
    books = list(enumerate(texts))
    got = reuse.repeated_passages(spark.createDataFrame(books, "book_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_passages(books)


@pytest.mark.parametrize("scale", ["0.001", ODD])
def test_passages_of_stored_books(spark, scale):
    books = read_table(spark, root_of(scale), "books").select("book_id", "text")
    assert sorted(map(tuple, reuse.repeated_passages(books).collect())) == plain_passages(list(map(tuple, books.collect())))


def test_books_that_share_nothing(spark):
    books = spark.createDataFrame([(1, "a b"), (2, "c"), (3, "c")], "book_id long, text string")
    assert reuse.repeated_passages(books).collect() == []


def test_few_windows_are_stored(spark, monkeypatch):
    """Words that all books share are not stored place by place; only the passage is."""
    rand, stored, stage = random.Random(3), [], reuse.stage
    passage = " ".join(f"w{k}" for k in range(30))
    texts = [" ".join([*rand.choices([f"v{k}" for k in range(90)], k=400), passage]) for _ in range(6)]

    def counted(table, name):
        stored.append(stage(table, name))
        return stored[-1]

    monkeypatch.setattr(reuse, "stage", counted)
    books = list(enumerate(texts))
    got = reuse.repeated_passages(spark.createDataFrame(books, "book_id long, text string")).collect()
    assert sorted(map(tuple, got)) == plain_passages(books)
    assert sum(table.count() for table in stored) < 430 * 6
