"""Hashtag extraction as a built-in regular-expression expression.

A hashtag is a ``#`` at the start of the text or right after a white-space character,
followed by one or more letters, digits or underscores in any script.  The tag is
lower-cased with Unicode rules.  ``C#``, ``mid#word`` and URL fragments give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one hashtag; group 1 is the tag without its '#'.
HASHTAG_PATTERN = r"(?:^|\p{IsWhite_Space})#([\p{L}\p{N}_]+)"


def hashtags(text: Column | str) -> Column:
    """Array of the lower-cased hashtags in ``text``, in order, repeats kept.

    NULL text gives an empty array, so exploding it yields no rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)
    return F.coalesce(
        F.transform(found, lambda t: F.lower(t)), F.array().cast("array<string>")
    )
