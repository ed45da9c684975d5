"""Text normalization and tokenization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove accents and extra whitespace.

    Spark has no Unicode normalization, so that step runs in an Arrow UDF. Group by the name first
    to reduce the number of rows the UDF processes.
    """

    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = F.regexp_replace(decompose(name), r"\p{M}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"\s+", " "))


def has_content(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return text.rlike(r"\S")


def words(*texts: Column | str) -> Column:
    """Split the texts into case-folded tokens. Uppercasing also folds letters such as ß."""
    case_folded = F.lower(F.upper(F.lower(F.concat_ws(" ", *texts))))
    return F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]++|\p{So}"), 0)
