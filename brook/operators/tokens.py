"""Exploding texts into tokens with each expensive expression evaluated once.

The trailing-delimiter cut is computed in a projection and the split is exploded from
an expression over it. Exploding a precomputed array column instead would let the
optimizer infer a ``size(...) > 0`` filter and push it into the scan, evaluating the
regular expressions again; keeping the generator input an expression avoids that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.functions.text import TOKENIZERS, split_trimmed, trim_trailing


def explode_tokens(df: DataFrame, text: Column, keep: Sequence[str] = (),
                   tokenizer: str = "whitespace", name: str = "token") -> DataFrame:
    """One row per token of ``text``: the ``keep`` columns and the token as ``name``."""
    delimiter_class, runs, lower = TOKENIZERS[tokenizer]
    keep = list(keep)
    source = F.lower(text) if lower else text
    staged = df.select(*keep, source.alias("_src"),
                       trim_trailing(source, delimiter_class).alias("_trim"))
    pieces = split_trimmed(F.col("_trim"), F.col("_src"), delimiter_class, runs)
    return staged.select(*keep, F.explode(pieces).alias(name))
