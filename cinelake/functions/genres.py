"""Genre tokenisation of the catalog's pipe-joined genres field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a genre token.
GENRE_PADDING = " \t\r\n"


def genre_list(genres: Column) -> Column:
    """Clean list of genre tokens.

    NULL becomes empty text, the text is split on the literal ``|``, each
    token is stripped of spaces, tabs, CR and LF, and empty tokens are
    dropped.  Order, repeats and case are kept.
    """
    tokens = F.split(F.coalesce(genres, F.lit("")), r"\|", -1)
    stripped = F.transform(tokens, lambda t: F.btrim(t, F.lit(GENRE_PADDING)))
    return F.filter(stripped, lambda t: t != F.lit(""))
