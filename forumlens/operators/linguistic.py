"""Token-level cleaning: stop tokens, symbol tokens and lemmas.

Tokens are looked up in word lists (a stop list, a lemma lexicon), which are dictionaries of a
language and do not grow with the posts. A list travels to the tasks once, as an Arrow table, and
each batch of rows looks all its tokens up in one call. Lists of any size take the same way, and
tokens never leave their row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import drop_symbol_tokens, ws_tokens


def exchange_tokens(words: DataFrame, tokens: Column, keys: Column) -> Column:
    """The tokens as text, joined by one space, after a look at ``words (key, value)``.

    A token whose key is in the list becomes the value there, or goes if the value is null; others
    stay. Of several values for one key the first in code-point order counts. Null stays null.
    """
    table = words.groupBy("key").agg(F.min("value").alias("value")).toArrow().combine_chunks()
    # The whole list travels once to each executor, not with each task.
    shared = words.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def exchange(tokens: pa.Array, keys: pa.Array) -> pa.Array:
        known = shared.value
        own = tokens.flatten()
        found = keys.flatten().dictionary_encode()
        at = pc.index_in(found.dictionary, value_set=known["key"]).take(found.indices)
        values = known["value"].combine_chunks().take(at)
        kept = pc.or_(at.is_null(), values.is_valid())
        before = np.concatenate(([0], np.cumsum(kept.to_numpy(zero_copy_only=False))))
        ends = np.cumsum(np.concatenate(([0], pc.fill_null(tokens.value_lengths(), 0).to_numpy())))
        rows = pa.ListArray.from_arrays(pa.array(before[ends].astype(np.int32)),
                                        pc.if_else(at.is_null(), own, values).filter(kept))
        return pc.if_else(tokens.is_null(), None, pc.binary_join(rows, " "))

    return exchange(tokens, keys)


def remove_stop_tokens(df: DataFrame, stop: DataFrame, text_col: str = "content", split: str = "ws") -> DataFrame:
    """Drop tokens whose lower-case form equals a lower-cased stop word.

    ``split='ws'`` tokenises on whitespace runs, ``split='space'`` on single
    spaces. Kept tokens keep their case and are joined with one space; null
    stays null and a body of only stop words becomes ''.
    """
    words = stop.select(F.lower("word").alias("key"), F.lit(None).cast("string").alias("value"))
    tokens = _tokens(F.col(text_col), split)
    return df.withColumn(text_col, exchange_tokens(words, tokens, F.transform(tokens, F.lower)))


def remove_symbol_tokens(df: DataFrame, text_col: str = "content", split: str = "ws") -> DataFrame:
    """Drop tokens that are only punctuation, only currency signs or only digits."""
    return df.withColumn(text_col, F.array_join(drop_symbol_tokens(_tokens(F.col(text_col), split)), " "))


def lemmatize(df: DataFrame, lexicon: DataFrame, text_col: str = "content", split: str = "ws") -> DataFrame:
    """Replace each token equal to a lexicon form (case-sensitive) by its lemma.

    Other tokens stay; order is kept; tokens are joined with one space.
    Repeated lexicon rows change nothing, and of two
    lemmas of a form the first in code-point order counts.
    """
    tokens = _tokens(F.col(text_col), split)
    words = lexicon.select(F.col("form").alias("key"), F.col("lemma").alias("value"))
    return df.withColumn(text_col, exchange_tokens(words.where("value IS NOT NULL"), tokens, tokens))


def _tokens(text: Column, split: str) -> Column:
    if split == "ws":
        return ws_tokens(text)
    if split == "space":
        return F.split(text, " ", -1)
    raise ValueError(f"unknown split {split!r}")
