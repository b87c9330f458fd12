"""Column expressions for cleaning and tokenising post text.

All of them are built from Spark's JVM-side string, regex and higher-order
array functions, so they stay inside whole-stage code generation and work the
same on batch and streaming DataFrames. Regexes use the Java dialect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace by the cleaning steps: Unicode space
# separators (category Z), U+0009..U+000D, U+001C..U+001F and U+0085.
# U+200B (zero width space) is deliberately not whitespace.
WS_CLASS = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"
NON_WS_RUN = r"[^\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+"

# A word token: a maximal run of Unicode letters, numbers and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"

# Image-viewer debris: the shortest span from '{' to the next '}' holding no
# '}' or newline. Nesting is ignored on purpose.
BRACE_BLOCK = r"\{[^}\n]*\}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (in the WS_CLASS sense)."""
    return F.regexp_replace(_col(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def flatten_lines(fragments: Column | str) -> Column:
    """In every fragment, tabs and newlines become spaces, then ends are stripped.

    A null array stays null, an empty array stays empty and a null fragment
    stays null; runs of inner whitespace are kept.
    """
    return F.transform(_col(fragments),
                       lambda x: strip_ws(F.translate(x, "\t\n", "  ")))


def strip_brace_blocks(fragments: Column | str) -> Column:
    """Fragment 0 with every brace block deleted, left to right, no overlap."""
    return F.regexp_replace(F.get(_col(fragments), 0), BRACE_BLOCK, "")


def strip_brace_blocks_text(text: Column | str) -> Column:
    """Brace-block removal on a plain string column."""
    return F.regexp_replace(_col(text), BRACE_BLOCK, "")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to one space and trim both ends. Idempotent."""
    return strip_ws(F.regexp_replace(_col(text), f"{WS_CLASS}+", " "))


def word_tokens(text: Column | str) -> Column:
    """Lower-case word tokens in order; ``don't`` gives ``don``, ``t``.

    Null gives null and '' gives an empty array. Emoji, punctuation and
    U+200B separate tokens.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), 0)


def ws_tokens(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(NON_WS_RUN), 0)


def is_symbol_token(token: Column) -> Column:
    """True for a token made only of punctuation, only of currency signs or
    only of decimal digits. Mixed tokens such as ``2.5`` or ``3k`` are not."""
    return token.rlike(r"^(?:\p{P}+|\p{Sc}+|\p{Nd}+)$")


def drop_symbol_tokens(tokens: Column | str) -> Column:
    return F.filter(_col(tokens), lambda t: ~is_symbol_token(t))


def remove_symbol_tokens(text: Column | str) -> Column:
    """Drop symbol-only tokens and rejoin the rest with single spaces."""
    return F.array_join(drop_symbol_tokens(ws_tokens(text)), " ")


def space_pieces(text: Column | str) -> Column:
    """Pieces of the text split on every single U+0020; empty pieces kept."""
    return F.split(_col(text), " ", -1)


def split_fields(text: Column | str, sep: str = '",') -> list[Column]:
    """Split delimited text on ``sep`` and return pieces 0, 1 and 2.

    Missing pieces are null and pieces after the third are dropped, as the
    first streaming jobs did with the raw message text.
    """
    parts = F.split(_col(text), _java_literal(sep), -1)
    return [F.get(parts, i) for i in range(3)]


def strip_field_label(text: Column | str) -> Column:
    """The text between the first and the second ': ' (or to the end).

    Null when the text is null or holds no ': '.
    """
    parts = F.split(_col(text), ": ", -1)
    return F.when(F.size(parts) >= 2, F.get(parts, 1))


def join_date_year(join_date: Column | str) -> Column:
    """Join year: the last four characters read as a decimal integer.

    Shorter strings are read whole; anything that is not a plain decimal
    integer (``1,234``, ``Yesterday``) gives null.
    """
    tail = F.substring(_col(join_date), -4, 4)
    return F.when(tail.rlike(r"^[+-]?[0-9]+$"), tail.try_cast("int"))


def _java_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
