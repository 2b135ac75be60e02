"""Column expressions for parsing, summing and comparing monetary amounts.

Most of these take column names and build SQL strings: a query plan contains dozens of them, and sending one string to
the JVM is much faster than building a tree of `Column` calls.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from spendlens.functions.text import WHITE_SPACE, identifier
from spendlens.schema import MONEY_TYPE, MONEY_SUM_TYPE

# Matches a money cell through its first number, capturing the digits and commas plus any fractional part.
FIRST_NUMBER_PATTERN = r"\A[^0-9,]*+(?=,*+\.?[0-9])([0-9,]++(?:\.[0-9]++)?+)"
# Matches negative amounts: a leading minus sign, or parentheses around the whole cell.
_NEGATIVE_PATTERN = rf"(?s)\A{WHITE_SPACE}*+(?:-|\(.*\){WHITE_SPACE}*+\z)"
# One digit less precision than the money type, so that summing a record's categories cannot overflow.
_AMOUNT_TYPE = "decimal(17,2)"


def parse_amount(text: Column) -> Column:
    """Parse an amount such as '£1,234.50' or '(£12.00)' to two decimal places; null if there is no valid number."""
    digits = replace(
        get(regexp_extract_all(text, lit(FIRST_NUMBER_PATTERN)), 0), lit(",")
    )
    sign = when(text.rlike(_NEGATIVE_PATTERN), "-").otherwise("")
    return concat(sign, digits).try_cast(_AMOUNT_TYPE).cast(MONEY_TYPE)


def sum_non_null(columns: Sequence[str]) -> Column:
    """Sum amounts across a row, ignoring nulls. The result is null only if there are no non-null values."""
    if not columns:
        return expr(f"cast(null as {MONEY_TYPE})")
    quoted_names = [identifier(column) for column in columns]
    sum_sql = " + ".join(f"coalesce({name}, 0)" for name in quoted_names)
    return expr(
        f"if(coalesce({', '.join(quoted_names)}) is null, null, cast({sum_sql} as {MONEY_TYPE}))"
    )


def total_of(column: str) -> Column:
    """Aggregate a column to its exact sum, keeping the column name. Return 0 if it has no non-null values."""
    return expr(
        f"cast(coalesce(sum({identifier(column)}), 0) as {MONEY_SUM_TYPE}) as {identifier(column)}"
    )


def percentage(part: str, whole: str) -> Column:
    """Return `part` as a percentage of `whole` in double precision; null unless `whole` is positive."""
    part, whole = identifier(part), identifier(whole)
    return expr(f"if({whole} > 0, double({part}) / double({whole}) * 100, null)")


def format_fixed_point(column: str, decimals: int) -> Column:
    """Format a double with a fixed number of decimal places and no thousands separator.

    `format_number` rounds the exact binary value half to even. `round`, `bround` and `format_string` start from
    the shortest decimal representation instead, so they format 0.35, stored as 0.34999..., as 0.4. `format_number` is
    only exact to about 16 digits, so larger numbers are first split into a multiple of 2^32 and a remainder.
    """
    quoted_name = identifier(column)

    def format_sql(value: str) -> str:
        return f"replace(format_number({value}, {decimals}), ',')"

    remainder_sql = (
        f"cast({format_sql(f'{quoted_name} % {2**32}')} as decimal(20, {decimals}))"
    )
    large_number_sql = f"string(cast(bigint({quoted_name} / {2**32}) as decimal(19, 0)) * {2**32} + {remainder_sql})"
    return expr(
        f"if(abs({quoted_name}) between 1e12 and 1e28, {large_number_sql}, {format_sql(quoted_name)})"
    )
