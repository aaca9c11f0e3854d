"""String predicates. Comparisons are always exact: no trimming, case folding or Unicode normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

CREDIT_NOTE_PREFIX = "C"

# Matches strings containing only Unicode White_Space and the information separators U+001C to U+001F.
_BLANK_PATTERN = r"\A[\p{IsWhite_Space}\x1c-\x1f]*+\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. The result is never null."""
    return text.isNull() | text.rlike(_BLANK_PATTERN)


def is_credit_note(invoice_no: Column) -> Column:
    """Check whether the invoice number starts with an uppercase C. Return false for null input."""
    return coalesce(invoice_no.startswith(CREDIT_NOTE_PREFIX), lit(False))
