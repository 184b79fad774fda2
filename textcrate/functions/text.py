"""Column expressions for text: stripping, name lists, normalisation, tokens,
chunks and entity masks. All are built-in JVM expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip(): Unicode white space at both ends.
STRIP_PATTERN = r"(?U)^\s+|\s+$"
# Normalisation, first pass: every run of non-ASCII characters -> one space.
NON_ASCII_RUN = r"[^\x00-\x7F]+"
# Normalisation, second pass: each ASCII punctuation mark, digit, CR, tab, LF -> one space.
PUNCT_DIGIT_BREAK = r"[\p{Punct}0-9\r\t\n]"
# Word tokens of normalised text.
WORD = r"[a-z]+"
# The same tokens found in raw text: maximal runs of ASCII letters.
ASCII_WORD = r"[A-Za-z]+"
# Separators inside one comma-separated cast piece, in priority order.
NAME_SEPARATORS = (" and ", " & ", "\r\n")


def strip(c: Column) -> Column:
    """Remove Unicode white space from both ends, like ``str.strip()``."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def split_names(cast_list: Column, min_chars: int = 3) -> Column:
    """Array of credited names in list order.

    Split on commas and strip; split each piece on every occurrence of the
    first separator it contains among ' and ', ' & ' and CRLF; strip again and
    keep names longer than ``min_chars`` characters. A lone LF does not split.
    """
    return F.filter(all_name_pieces(cast_list), lambda n: F.length(n) > min_chars)


def all_name_pieces(cast_list: Column) -> Column:
    """Stripped name pieces before the length filter (empty strings kept)."""
    pieces = F.transform(F.split(cast_list, ",", -1), strip)

    def by_separator(p: Column) -> Column:
        a, b, c = NAME_SEPARATORS
        return (F.when(F.instr(p, a) > 0, F.split(p, a, -1))
                .when(F.instr(p, b) > 0, F.split(p, b, -1))
                .when(F.instr(p, c) > 0, F.split(p, c, -1))
                .otherwise(F.array(p)))

    return F.transform(F.flatten(F.transform(pieces, by_separator)), strip)


def normalize(text: Column) -> Column:
    """Non-ASCII runs to one space, lower case, then each ASCII punctuation
    mark, digit, CR, tab and LF to one space. Nothing else changes."""
    first = F.lower(F.regexp_replace(text, NON_ASCII_RUN, " "))
    return F.regexp_replace(first, PUNCT_DIGIT_BREAK, " ")


def tokens(text: Column) -> Column:
    """Word tokens (maximal a-z runs) of the normalised text, in order.

    Normalisation only turns characters outside a-z into separators and
    lower-cases ASCII letters, so the tokens are exactly the maximal runs of
    ASCII letters in the raw text, each lower-cased. One regular-expression
    pass replaces three. Lower-casing comes after extraction: Java maps some
    non-ASCII letters (such as a dotted capital I) to ASCII ones."""
    return F.transform(F.regexp_extract_all(text, F.lit(ASCII_WORD), 0), F.lower)


def chunk_starts(text: Column, size: int) -> Column:
    """0-based chunk numbers of a text longer than ``size``; empty otherwise.

    ``sequence(0, -1)`` is not empty in Spark, so short texts are guarded.
    """
    n = F.floor(F.length(text) / F.lit(size)).cast("int")
    return F.when(F.length(text) > size, F.sequence(F.lit(0), n - 1)).otherwise(
        F.array().cast("array<int>"))


def chunk(text: Column, chunk_no: Column, size: int) -> Column:
    """Characters ``chunk_no*size+1 .. (chunk_no+1)*size`` (code points)."""
    return F.substring(text, chunk_no * size + 1, F.lit(size))


def quoted(s: Column) -> Column:
    """Literal regex for ``s`` (\\Q..\\E, with any \\E inside kept literal)."""
    return F.concat(F.lit(r"\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _dot_wild(s: Column) -> Column:
    """Regex for ``s`` where '.' matches any character and all else is literal."""
    return F.replace(quoted(s), F.lit("."), F.lit(r"\E.\Q"))


def _words(name: Column) -> Column:
    return F.filter(F.split(name, " ", -1), lambda w: F.length(w) > 0)


def whole_word_mask_pattern(name: Column) -> Column:
    """Full name first, then each word of it, all literal, case-sensitive,
    matching only where no letter, digit or underscore touches either side."""
    alts = F.array_join(F.transform(F.concat(F.array(name), _words(name)), quoted), "|")
    return F.concat(F.lit(r"(?U)(?<!\w)(?:"), alts, F.lit(r")(?!\w)"))


def substring_mask_pattern(name: Column) -> Column:
    """Full name first, then each word, as unanchored alternatives where '.'
    matches any character, line breaks too (the original masking rule of the cast files)."""
    alts = F.concat(F.array(name), _words(name))
    return F.concat(F.lit("(?s)"),
                    F.array_join(F.transform(alts, lambda a: F.concat(F.lit("("), _dot_wild(a), F.lit(")"))), "|"))


def mask(text: Column, name: Column, mode: str = "word", token: str = "UNK") -> Column:
    """Replace the row's own name in ``text`` by ``token``.

    ``word`` (default) matches the name or its words as whole words, once.
    ``substring`` reproduces the cast files: unanchored, '.' as a wildcard,
    applied twice.
    """
    if mode == "word":
        return F.regexp_replace(text, whole_word_mask_pattern(name), F.lit(token))
    if mode == "substring":
        pat = substring_mask_pattern(name)
        once = F.regexp_replace(text, pat, F.lit(token))
        return F.regexp_replace(once, pat, F.lit(token))
    raise ValueError(f"unknown mask mode {mode!r}")
