"""Tokenizer alignment against a plain version that compares all byte ranges of a text."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from brook.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def plain(texts):
    """Links by comparing every token with every other, groups by common ends."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
    rows, links, seen = [], [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
            a, b = [], []
        a, b = spans(a), spans(b)
        found = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
            for low, high in zip([0, *ends], ends)]
        rows.append([len(a), len(b), len(ends), len(found), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
        links.append(found)
        seen.update(set(found))
    most = defaultdict(int)
    for (i, _), count in seen.items():
        most[i] = max(most[i], count)
    return [(*row[:4], sum(seen[p] == most[p[0]] for p in found), sum(seen[p] for p in found), row[4])
            for row, found in zip(rows, links)]


TEXTS = [
    None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "  two  spaces\t\tand\n\nlines ",
    "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "naïve café 中文字 🙂🙂 ½٣ \x00\x85", "a" * 700, "don't we'll they've 12345 {}[]",
    *(f"the number {n} of the words in passage {n % 7}, unterschiedlich gezählt" for n in range(60)),
]


@pytest.mark.parametrize("fan_in", [64, 2])
def test_alignment_equals_all_pairs_of_tokens(spark, monkeypatch, fan_in):
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(5)
    rows = alignment.align(docs, *map(alignment._content, ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain(TEXTS)


def test_alignment_keeps_every_row(spark):
    """Rows without or with the same id stay; a table without rows gives none."""
    files = [alignment._content(name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(None, "one"), (1, "one"), (1, "two"), (2, None)], "doc_id long, text string")
    rows = alignment.align(docs, *files).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in rows) == [(0, 1), (1, 1), (1, 1), (2, 0)]
    assert alignment.align(docs.where("false"), *files).collect() == []
