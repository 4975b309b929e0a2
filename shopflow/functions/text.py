"""Word tokens of free text.

Splitting, trimming and counting are built-in expressions. Unicode normalization (NFC) has no
built-in Spark function, so it is the one step done in Python, as an Arrow-batched pandas UDF that
sees whole column batches rather than single rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space that separates raw tokens: space, tab, LF, CR, form feed, vertical tab.
ASCII_SPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"
# Any Unicode white space (the no-break space included).
UNICODE_SPACE_RUN = "(?U)\\s+"
# Unicode punctuation at either end of a token.
EDGE_PUNCTUATION = "^\\p{P}+|\\p{P}+$"


@F.pandas_udf(T.StringType())
def nfc_lower(text: pd.Series) -> pd.Series:
    """Unicode NFC form, then lower case."""
    return text.str.normalize("NFC").str.lower()


def raw_tokens(col: str | Column) -> Column:
    """Tokens between runs of ASCII white space, case and punctuation kept, empties dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, ASCII_SPACE_RUN), lambda t: t != "")


def normalized_tokens(col: str | Column) -> Column:
    """NFC, lower-cased tokens split on Unicode white space, edge punctuation removed."""
    c = F.col(col) if isinstance(col, str) else col
    words = F.transform(F.split(nfc_lower(c), UNICODE_SPACE_RUN),
                        lambda t: F.regexp_replace(t, EDGE_PUNCTUATION, ""))
    return F.filter(words, lambda t: t != "")
