import random
from collections import Counter

import pytest

from brook.plans import suggest
from brook.sources.tables import read_table
from test_lookup import root_of


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(requests, table):
    """Every missed value compared with every stored Word."""
    plain = lambda word: word.strip(" \t\n\x0b\f\r").lower()
    counts = {}
    for word, count in table:
        if word is not None:
            good = count is not None and count.isascii() and count.isdigit() and int(count) < 2**63
            counts[word] = max(counts.get(word, 0), int(count) if good else 0)
    rows = []
    for value, n in Counter(requests).items():
        if value not in counts:
            asked = plain(value)
            found = [(distance(asked, plain(w)), -c, w) for w, c in counts.items() if abs(len(plain(w)) - len(asked)) <= 2]
            d, _, word = min((f for f in found if f[0] <= 2 and f[0] < len(asked)), default=(None, None, None))
            rows.append((value, n, word, d))
    return sorted(rows)


def test_suggestions_equal_comparing_all_words(spark):
    rand = random.Random(4)
    word = lambda least, most: "".join(rand.choice("abcñé🙂") for _ in range(rand.randint(least, most)))
    table = [(word(0, 12), str(rand.randint(0, 5))) for _ in range(600)]
    # Odd stored rows made up for the test.
    table += [(None, "3"), (" Padded ", "7"), ("PADDED", "n/a"), ("padded", "9999999999999999999"), ("", "1"), ("x" * 300, "1")]
    requests = [word(0, 13) for _ in range(300)] + [w[1:] + "a" for w, _ in table if w] + ["padded\r", "paded", "x" * 298 + "yy", " ", "\t"]
    got = suggest.suggestions(spark.createDataFrame([(v,) for v in requests], "value string"),
                              spark.createDataFrame(table, "Word string, Count string"))
    assert sorted(map(tuple, got.collect())) == nearest(requests, table)


def test_repeating_stored_rows_changes_no_suggestion(spark):
    requests, table = (read_table(spark, root_of("0.001"), name) for name in ("lookup_requests", "word_table"))
    once, twice = (sorted(map(tuple, suggest.suggestions(requests, t).collect()), key=str) for t in (table, table.union(table)))
    assert once == twice and any(row[3] == 1 for row in once)
