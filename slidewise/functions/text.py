"""Word extraction from text lines.

A word is a maximal run of characters matched by a character class.  The
default class is the ASCII word class of the text-stream jobs: letters A-Z
and a-z, digits 0-9 and underscore; every other character separates words
and is dropped, so ``café`` gives ``caf`` and CJK text gives nothing.  The
Unicode class keeps letters, combining marks and decimal digits of every
script.  Extraction is ``regexp_extract_all`` in the JVM, never a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII letters, digits and underscore.
ASCII_WORD = r"[A-Za-z0-9_]+"
# Maximal runs of Unicode letters (L), combining marks (M), decimal digits (Nd)
# and underscore.
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def words(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Array of the words of ``text``, in order, case kept."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(pattern), 0)
