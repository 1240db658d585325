"""Column expressions for normalizing and classifying flow labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BENIGN = "BENIGN"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The en dash and its mojibake variants from decoding a Windows export as UTF-8 or Latin-1.
_DASHES = "\u2013\ufffd\x96"


def clean_label(label_col: str = "label") -> Column:
    """Trim whitespace from the label and normalize dash variants to hyphens."""
    cleaned = F.translate(
        F.btrim(label_col, F.lit(WHITE_SPACE)), _DASHES, "-" * len(_DASHES)
    )
    return F.when(F.col(label_col) == BENIGN, BENIGN).otherwise(cleaned)


def is_attack(label_col: str = "label") -> Column:
    """Return 0 for a benign label and 1 otherwise, since unknown or null labels cannot be assumed benign."""
    is_benign = (F.col(label_col) == BENIGN) | (
        F.btrim(label_col, F.lit(WHITE_SPACE)) == BENIGN
    )
    return F.when(is_benign, 0).otherwise(1)
