"""Column expressions on index and barcode sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reverse_complement(seq) -> Column:
    """Reverse complement of a DNA sequence.

    Upper-case A, C, G and T are complemented; every other character (N,
    lower case, '-', digits) is kept as is, at its reversed position.  Null
    stays null and the empty string stays empty.  Applying it twice gives
    the input back.
    """
    return F.reverse(F.translate(_col(seq), "ACGT", "TGCA"))


def index_label(index, index2) -> Column:
    """Combined label 'i7-i5'; the first index alone when the second is null or empty."""
    i1, i2 = _col(index), _col(index2)
    return F.when(i2.isNull() | (i2 == ""), i1).otherwise(F.concat(i1, F.lit("-"), i2))


def dual_barcode(index, index2) -> Column:
    """Barcode text 'i7+i5', or the first index alone for single-index reads."""
    i1, i2 = _col(index), _col(index2)
    return F.when(i2.isNull() | (i2 == ""), i1).otherwise(F.concat(i1, F.lit("+"), i2))


def barcode_i1_rc(barcode) -> Column:
    """Barcode with its first index reverse complemented: rc(i1)+'+'+i2, or rc(barcode) if single."""
    b = _col(barcode)
    pos = F.instr(b, "+")
    first = F.substring_index(b, "+", 1)
    second = F.substring(b, pos + 1, F.length(b))
    return F.when(pos > 0, F.concat(reverse_complement(first), F.lit("+"), second)).otherwise(reverse_complement(b))


def barcode_i2_rc(barcode) -> Column:
    """Barcode with its second index reverse complemented: i1+'+'+rc(i2), or '' if single."""
    b = _col(barcode)
    pos = F.instr(b, "+")
    first = F.substring_index(b, "+", 1)
    second = F.substring(b, pos + 1, F.length(b))
    return F.when(pos > 0, F.concat(first, F.lit("+"), reverse_complement(second))).otherwise(F.lit(""))


def hamming_sql(a: str, b: str, what: str = "index") -> str:
    """SQL text of the Hamming distance of two equal-length strings.

    Counts positions where the characters differ, case-sensitively.  Strings
    of unequal length raise an error, since their distance is undefined.
    Both arguments are SQL expressions; null counts as the empty string.
    """
    x = f"coalesce({a}, '')"
    y = f"coalesce({b}, '')"
    return (
        f"if(length({x}) <> length({y}), "
        f"raise_error(concat('{what} sequences of unequal length: ', {x}, ' vs ', {y})), "
        f"size(filter(sequence(1, greatest(length({x}), 1)), p -> substr({x}, p, 1) <> substr({y}, p, 1))))"
    )


def hamming(a, b) -> Column:
    """Hamming distance column of two string columns given by name."""
    return F.expr(hamming_sql(a, b))
