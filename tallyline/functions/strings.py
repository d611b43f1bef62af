"""String trimming, tokenization and word normalization."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
)

_TRIM_CHARS = "".join(map(chr, range(0x21)))

# The only word delimiters besides space: tab, line feed, carriage return and form feed.
_WORD_SEPARATORS = "\t\n\r\f"

_LETTER_MARK_OR_NUMBER = r"[\p{L}\p{M}\p{N}]"


def trim_control_and_space(text: Column) -> Column:
    """Strip all characters up to U+0020 from both ends. Spark's ``trim`` would leave tabs."""
    return btrim(text, lit(_TRIM_CHARS))


def split_on_whitespace(text: Column, extra_delimiters: str) -> Column:
    """Split text on spaces and the control characters in ``extra_delimiters``, dropping empty tokens."""
    # Fast path: splitting on a single literal character avoids a regex and is sufficient for most lines.
    space_tokens = array_remove(split(text, " "), "")
    needs_regex = reduce(or_, map(text.contains, extra_delimiters))
    return when(
        needs_regex, regexp_extract_all(text, lit(f"[^ {extra_delimiters}]+"), 0)
    ).otherwise(space_tokens)


def words_of(text: Column) -> Column:
    """Tokenize text into an array of words, preserving order, case and punctuation."""
    return split_on_whitespace(text, _WORD_SEPARATORS)


def normalized(word: Column) -> Column:
    """Lowercase a word and strip surrounding punctuation. Return an empty string if nothing remains."""
    pattern = rf"(?s){_LETTER_MARK_OR_NUMBER}(?:.*{_LETTER_MARK_OR_NUMBER})?"
    return lower(regexp_extract(word, pattern, 0))
