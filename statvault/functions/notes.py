"""Footnotes of labour-statistics observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOOTNOTES_TYPE = "array<struct<ref:string,text:string>>"


def clean_footnotes(notes: Column) -> Column:
    """Notes with non-empty code and text as {ref, text}, in order; NULL when none remain."""
    kept = F.filter(notes, lambda n: n["code"].isNotNull() & (n["code"] != "")
                    & n["text"].isNotNull() & (n["text"] != ""))
    pairs = F.transform(kept, lambda n: F.struct(n["code"].alias("ref"), n["text"].alias("text")))
    return F.when(F.size(pairs) > 0, pairs).cast(FOOTNOTES_TYPE)
