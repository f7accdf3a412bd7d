"""Order-independent sums and means of 64-bit integers, plus float formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column


def widen_to_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to a decimal so that sums have 38 digits of precision."""
    return as_column(value).cast("decimal(28,0)")


def narrow_to_bigint(total: ColumnOrName) -> Column:
    """Cast a widened integer to ``bigint``, raising on overflow even with ANSI mode disabled."""
    total = as_column(total)
    overflow_error = F.raise_error(
        F.concat(F.lit("total does not fit in 64 bits: "), total.cast("string"))
    )
    return F.when(total.isNotNull(), F.coalesce(total.try_cast("long"), overflow_error))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum integers exactly. Only the final total has to fit in 64 bits, not the partial sums."""
    return narrow_to_bigint(F.sum(widen_to_decimal(value)))


def safe_divide(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` as a double, or null when the count is zero."""
    return F.try_divide(as_column(total).cast("double"), as_column(count))


def exact_mean(value: ColumnOrName) -> Column:
    """Compute the mean of integers from their exact sum."""
    return safe_divide(F.sum(widen_to_decimal(value)), F.count(value))


def format_float(value: ColumnOrName) -> Column:
    """Format ``value`` as the shortest decimal that round-trips as a 32-bit float: ``45``, ``22.5``.

    Whole numbers omit the decimal point, and scientific notation is never used.
    """
    number = as_column(value).cast("float")
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    expanded = F.transform(
        _format_shortest_scientific(F.abs(number)), _expand_scientific_notation
    )[0]
    return (
        F.when(text.contains("E"), F.concat(sign, expanded))
        .when(text.endswith(".0"), F.substring_index(text, ".", 1))
        .otherwise(text)
    )


def _format_shortest_scientific(number: Column) -> Column:
    """Return a one-element array with the shortest ``d.dddEx`` string that round-trips to ``number``.

    Before Java 19, the JVM's scientific notation can include redundant digits. It is used unless a
    shorter form exists. Float spacing is twice as wide above a power of two as below it, so the
    shortest decimal may come from rounding a value slightly above the number.
    """
    jvm_text = number.cast("string")
    template = " ".join(f"%1$.{precision}E %2$.{precision}E" for precision in range(8))
    candidates = F.split(F.format_string(template, number, number * (1 + 2**-26)), " ")
    shorter_candidates = F.filter(
        candidates,
        lambda text: (text.cast("float") == number)
        & (F.instr(text, "E") < F.instr(jvm_text, "E")),
    )
    return F.slice(F.array_append(shorter_candidates, jvm_text), 1, 1)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "E", 1), F.lit("."), F.lit(""))
    exponent = F.substring_index(scientific, "E", -1).cast("int")
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent < 0, fraction).otherwise(F.rpad(digits, exponent + 1, "0"))
