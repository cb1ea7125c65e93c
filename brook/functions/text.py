"""Tokenizers and word normalization as built-in Column expressions.

All three tokenizers reproduce Java's ``String.split`` semantics, which differ from
Spark's ``split``: trailing empty pieces are dropped, a leading delimiter yields a
leading empty piece, the empty string yields one empty piece, and a string made only
of delimiters yields no pieces.  ``F.split`` keeps trailing empties, so the trailing
delimiter run is cut first.  The cut uses a negative lookbehind so that it only
starts at the beginning of the final run, keeping the regex linear on long runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s class: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Java's \W class (ASCII only): anything but ASCII letters, digits and underscore.
NONWORD_CLASS = "[^a-zA-Z0-9_]"
# The single space character of the single-space tokenizer.
SPACE_CLASS = " "
# Characters that survive batch normalization; everything else is deleted.
KEPT_CHARACTERS = "a-z0-9áàâäéèêëíìîïóòôöúùûüñ"


def trim_trailing(text: Column, delimiter_class: str) -> Column:
    """``text`` without its final run of delimiters."""
    return F.regexp_replace(text, f"(?<!{delimiter_class}){delimiter_class}++\\z", "")


def split_trimmed(trimmed: Column, text: Column, delimiter_class: str, runs: bool = True) -> Column:
    """Java split pieces of ``text`` given ``trimmed = trim_trailing(text, ...)``.

    A non-empty text that trims to nothing has no pieces; otherwise the trimmed text is
    split, so a leading delimiter gives a leading empty piece and "" gives [""].
    """
    pattern = f"{delimiter_class}+" if runs else delimiter_class
    return (
        F.when((F.length(trimmed) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern))
    )


def java_split(text: Column, delimiter_class: str, runs: bool = True) -> Column:
    """Split like Java's ``String.split`` on a delimiter class.

    ``runs=True`` splits on runs of the class (``C+``); ``runs=False`` on each single
    occurrence (two delimiters in a row give an empty piece between them).
    NULL text gives NULL.
    """
    return split_trimmed(trim_trailing(text, delimiter_class), text, delimiter_class, runs)


def whitespace_tokens(text: Column) -> Column:
    """Raw tokens of the batch jobs: split on runs of ASCII white space."""
    return java_split(text, WHITESPACE_CLASS, runs=True)


def nonword_tokens(text: Column) -> Column:
    """Words of the streaming job: lower-case, then split on runs of ``\\W``."""
    return java_split(F.lower(text), NONWORD_CLASS, runs=True)


def space_tokens(text: Column) -> Column:
    """Words of the single-space variant: lower-case, then split at every single space."""
    return java_split(F.lower(text), SPACE_CLASS, runs=False)


def normalize_word(token: Column) -> Column:
    """Batch normalization of one token: lower-case, then delete disallowed characters.

    No Unicode normalization is applied, so a decomposed accent loses its combining
    mark and keeps its base letter.
    """
    return F.regexp_replace(F.lower(token), f"[^{KEPT_CHARACTERS}]", "")


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, turning each invalid sequence into U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Tokenizers by name: (delimiter class, split on runs, lower-case the text first).
TOKENIZERS = {
    "whitespace": (WHITESPACE_CLASS, True, False),
    "nonword": (NONWORD_CLASS, True, True),
    "space": (SPACE_CLASS, False, True),
}
