"""Token splitting with the JVM ``String.split`` rule.

Trailing empty tokens are dropped, a line made only of separators gives no
token, an empty line gives one empty token, and inner empty tokens stay.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str, sep: str = " ") -> Column:
    """ARRAY<STRING> of the tokens of ``line`` split on the literal ``sep``."""
    c = F.col(line) if isinstance(line, str) else line
    pattern = re.escape(sep)
    # Trimming is linear; the pattern, needed for longer separators, is not on long runs of them.
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )
