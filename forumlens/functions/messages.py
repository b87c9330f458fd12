"""Column expressions for post messages: text decoding, JSON decoding, encoding.

Messages are JSON objects ``{"topic", "author", "content"}``; ``content`` is
either a string or an array of strings depending on which crawler produced
the message. ``content`` is read as a VARIANT, so both shapes are read in one
pass, and malformed values are flagged rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(value: Column | str = "value") -> Column:
    """A binary message value as UTF-8 text; invalid bytes become U+FFFD."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_object(text: Column, fields: str) -> tuple[Column, Column]:
    """Whether a text is one JSON object, and its ``fields`` as a struct (null if it is not)."""
    # The parser stops after the first value. Read as a list that must end with
    # the text's own hash, a text with more than one value does not pass.
    mark = F.xxhash64(text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"mark":'), mark.cast("string"), F.lit("}]")),
                         f"array<struct<{fields}, mark bigint>>", _STRICT)
    is_object = F.coalesce(text.rlike(r"^[ \t\n\r]*\{") & (F.size(parsed) == 2)
                           & (F.get(parsed, F.lit(1))["mark"] == mark), F.lit(False))
    return is_object, F.when(is_object, F.get(parsed, F.lit(0)))


def decode_post_fields(text: Column) -> dict[str, Column]:
    """Decode JSON post text into topic, author, joinDate, content and malformed.

    A value that is null, empty, truncated, followed by anything but white
    space, or not a JSON object gives null fields and ``malformed`` true.
    Array content is joined with one space. Of a repeated key the last value
    counts. Other keys are ignored.
    """
    is_object, post = _only_object(text, "topic string, author string, joinDate string, content variant")
    content = post["content"]
    return {
        "topic": post["topic"],
        "author": post["author"],
        "joinDate": post["joinDate"],
        "content": F.coalesce(F.array_join(F.try_variant_get(content, "$", "array<string>"), " "),
                              F.try_variant_get(content, "$", "string")),
        "malformed": ~is_object,
    }


def encode_json(*cols: str | Column) -> Column:
    """One JSON object per row from the given columns; null fields are left out."""
    return F.to_json(F.struct(*cols))


def text_author(text: Column) -> Column:
    """The author of a message that is one JSON object; null if it is missing or no string."""
    author = _only_object(text, "author variant")[1]["author"]
    return F.when(F.schema_of_variant(author) == "STRING", F.try_variant_get(author, "$", "string"))
