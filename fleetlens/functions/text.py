"""Statement text functions: cutting statements out of batches and normalising them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string literal: optional N/n prefix, quotes with '' as an escaped quote; an
# unterminated literal runs to the end of the text.
STRING_LITERAL = r"[Nn]?'(?:[^']++|'')*+(?:'|\z)"
# A run of digits, optionally with a fraction, not directly after a letter, digit, _, @, # or $.
NUMBER = r"(?<![\p{L}\p{Nd}_@#$])[0-9]+(?:\.[0-9]+)?"
WHITESPACE_RUN = r"[ \t\r\n]+"


def utf16_slice(text: Column, start_offset: Column, end_offset: Column) -> Column:
    """Cut a statement out of its batch by byte offsets into the batch's UTF-16 text.

    Offsets count two bytes per UTF-16 code unit; ``end_offset`` -1 means to the
    end. The slice runs on the UTF-16LE bytes, so characters outside the Basic
    Multilingual Plane count as two code units; offsets past the end clip. Half of
    such a character, where an offset cuts it in two, becomes U+FFFD.
    """
    data = F.encode(text, "UTF-16LE")
    start_b = F.call_function("div", start_offset, F.lit(2)) * 2
    end_b = F.when(end_offset == -1, F.length(data)).otherwise(F.call_function("div", end_offset, F.lit(2)) * 2)
    length = F.greatest(end_b - start_b, F.lit(0))
    cut = F.call_function("substring", data, (start_b + 1).cast("int"), length.cast("int"))
    half = F.unhex(F.lit("FDFF"))
    cut = F.when(F.hex(F.substring(cut, 2, 1)).between("DC", "DF"), F.concat(half, F.substring(cut, 3, 1 << 30))).otherwise(cut)
    cut = F.when(F.hex(F.substring(cut, -1, 1)).between("D8", "DB"), F.concat(
        F.substring(cut, F.lit(1), F.length(cut) - 2), half)).otherwise(cut)
    return F.decode(cut, "UTF-16LE")


def simple_lower(text: str | Column) -> Column:
    """Small letters, one for each capital, wherever it stands in a word."""
    return F.lower(F.translate(text, "Σİ", "σi"))


# A name in brackets, in double quotes, or plain; the closing sign is doubled inside.
NAME = r"""(?:\[(?:[^\]]++|\]\])++\]|"(?:[^"]++|"")++"|[\p{L}\p{Nd}_@#$]++)"""
SPACES = r"[\s\p{Z}\x{85}]*+"
# Comments and literals come first, so that no name is found inside them; unclosed ones run to the end.
SQL_TOKEN = (r"--[^\r\n]*+|/\*(?s:.*?)(?:\*/|\z)|'(?:[^']++|'')*+(?:'|\z)|"
             rf"{NAME}(?:{SPACES}\.{SPACES}{NAME})*+")


def named_pairs(statement: str | Column) -> Column:
    """Every two names with a dot between them in a SQL text, as structs of ``schema`` and ``name`` in small letters."""
    chains = F.filter(F.regexp_extract_all(statement, F.lit(SQL_TOKEN), F.lit(0)), lambda t: ~t.rlike("^(--|/\\*|')"))

    def plain(name: Column) -> Column:
        inner = F.substring(name, F.lit(2), F.length(name) - 2)
        return simple_lower(F.when(name.startswith("["), F.replace(inner, F.lit("]]"), F.lit("]")))
                            .when(name.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(name))

    def pairs(chain: Column) -> Column:
        names = F.transform(F.regexp_extract_all(chain, F.lit(NAME), F.lit(0)), plain)
        return F.zip_with(F.slice(names, F.lit(1), F.size(names) - 1), F.slice(names, F.lit(2), F.size(names)),
                          lambda schema, name: F.struct(schema.alias("schema"), name.alias("name")))

    return F.array_distinct(F.flatten(F.transform(chains, pairs)))


def fingerprint(text: Column) -> Column:
    """Normal form of a statement: literals and numbers become ?, lower case, single spaces, trimmed."""
    out = F.regexp_replace(text, STRING_LITERAL, "?")
    out = F.regexp_replace(out, NUMBER, "?")
    out = simple_lower(out)
    out = F.regexp_replace(out, WHITESPACE_RUN, " ")
    return F.btrim(out, F.lit(" "))
