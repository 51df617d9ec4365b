"""Column expressions for tokenising text, splitting sentences and extracting fields."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    get,
    left,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substr,
    upper,
    when,
)

# Token patterns: runs of letters; whitespace-delimited tokens of only letters; tokens with at least one letter.
LETTER_RUN_PATTERN = r"\p{L}+"
TOKEN_PATTERNS = {
    "letter_runs": LETTER_RUN_PATTERN,
    "alphabetic": r"(?<!\S)\p{L}+(?!\S)",
    "with_a_letter": r"(?<!\S)[^\s\p{L}]*+\p{L}\S*",
}

STEM_SUFFIXES = ("ing", "ed", "es", "ly", "s")
WHITESPACE = " \t\n\r"


def words(
    text: Column | str, pattern: str = LETTER_RUN_PATTERN, lower: bool = True
) -> Column:
    """Tokenise text into an ordered array of words. By default, anything but a Unicode letter is a delimiter."""
    return regexp_extract_all(F.lower(text) if lower else text, lit(pattern), 0)


def common_words(text: Column | str) -> Column:
    """Return only the words written in lower case, which excludes proper nouns."""
    return F.filter(words(text, lower=False), lambda word: word == F.lower(word))


def sentences(text: Column | str) -> Column:
    """Split text into sentences at ``.``, ``!`` or ``?`` followed by whitespace, dropping those without letters."""
    return F.filter(
        split(text, f"[.!?][{WHITESPACE}]"), lambda segment: segment.rlike(r"\p{L}")
    )


def stem(
    word: Column, suffixes: Sequence[str] = STEM_SUFFIXES, min_length: int = 3
) -> Column:
    """Strip the longest of ``suffixes`` that leaves at least ``min_length`` characters."""
    length = F.length(word)
    stems = [
        when(
            word.endswith(suffix) & (length >= min_length + len(suffix)),
            left(word, length - len(suffix)),
        )
        for suffix in sorted(suffixes, key=len, reverse=True)
    ]
    return coalesce(*stems, word)


def capitalise_first(word: Column) -> Column:
    """Upper-case the first character, leaving the rest unchanged."""
    return concat(upper(left(word, lit(1))), substr(word, lit(2)))


def normalise_unicode(text: Column, form: str = "NFKD") -> Column:
    """Apply Unicode normalisation. Uses a vectorised Arrow UDF because Spark has no built-in for this."""

    @arrow_udf("string")
    def normalise(batch: pa.Array) -> pa.Array:
        return pc.utf8_normalize(batch, form)

    return normalise(text)


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def remove_non_ascii(text: Column | str) -> Column:
    """Remove characters above code point 127."""
    return regexp_replace(text, r"[^\x00-\x7F]", "")


def full_stops(text: Column | str) -> Column:
    """Count ``.`` characters as an approximate sentence count."""
    return octet_length(text) - octet_length(replace(text, lit(".")))


def split_subject_and_body(text: Column) -> tuple[Column, Column]:
    """Split email-style text at the first blank line. Without a ``Subject:`` header, the entire text is the body."""
    parts = split(text, "\n\n", 2)
    header = get(parts, 0)
    subject_pattern = r"(?:\A|\n)Subject:([^\n]*)"
    is_email = (
        text.contains("Subject:") & (size(parts) == 2) & header.rlike(subject_pattern)
    )
    subject = when(is_email, regexp_extract(header, subject_pattern, 1)).otherwise("")
    return subject, when(is_email, get(parts, 1)).otherwise(text)


def street(address: Column | str) -> Column:
    """Extract the street, from the first ``[A-z]`` character to the end of its line, skipping the house number."""
    return regexp_substr(address, lit(r"[A-z][^\n]*"))


def extract_postal_code(address: Column | str) -> Column:
    """Extract the trailing digits of an address, as a string to preserve leading zeros."""
    return regexp_substr(address, lit(r"(?<![0-9])[0-9]++\z"))
