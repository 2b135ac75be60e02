"""Parse raw text into cleaned records. Cleaning is row-wise, and invalid values never raise an error or drop a row."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, transform, when
from pyspark.sql.types import NumericType

from spendlens.functions.evaluation import with_column_evaluated_once
from spendlens.functions.money import FIRST_NUMBER_PATTERN, parse_amount
from spendlens.functions.text import (
    WHITE_SPACE,
    column_key,
    identifier,
    trim_white_space,
)
from spendlens.functions.urls import extract_year_from_path, extract_year_from_url
from spendlens.operators.features import (
    NON_NEGATED_LONDON_PATTERN,
    LONDON_WORD_PATTERN,
    LONDON_PATTERN,
    with_derived_remaining,
    with_indicators,
    with_totals,
)
from spendlens.schema import (
    CAPPED_CATEGORIES,
    FILE_FIELDS,
    HEADER_ALIASES,
    LINEAGE_FIELDS,
    MEMBER_YEAR_KEYS,
    MONEY_TYPE,
    MONEY_FIELDS,
    budget_of,
    remaining_of,
    spend_of,
)

# Nearly all money values match this format, which always parses correctly and needs no further checks.
_STANDARD_AMOUNT_PATTERN = r"\A£?[0-9][0-9,]{0,13}+(?:\.[0-9]++)?\z"


def with_constituency_fallback(df: DataFrame) -> DataFrame:
    """Fill a null `constituency` from `previous_constituency`, if both columns exist."""
    if {"constituency", "previous_constituency"} <= set(df.columns):
        return df.withColumn(
            "constituency", coalesce("constituency", "previous_constituency")
        )
    return df


def standardize_fields(
    raw: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES
) -> DataFrame:
    """Rename columns to their standard field names and coalesce aliases from left to right, before any parsing.

    Unrecognised columns are kept under their normalised header name.
    """
    sources_by_field = defaultdict(dict)
    for index, (name, sql_type) in enumerate(raw.dtypes):
        key = column_key(name) or f"unnamed_{index}"
        sources_by_field[aliases.get(key, key)][f"column_{index}"] = sql_type

    def coalesce_sql(columns: Mapping[str, str]) -> str:
        has_mixed_types = len(set(columns.values())) > 1
        return f"coalesce({', '.join(f'string({column})' if has_mixed_types else column for column in columns)})"

    positional = raw.toDF(*(f"column_{index}" for index in range(len(raw.columns))))
    standardized = positional.selectExpr(
        *(
            f"{coalesce_sql(columns)} as {identifier(field)}"
            for field, columns in sources_by_field.items()
        )
    )
    return with_constituency_fallback(standardized)


def add_missing_text_fields(
    df: DataFrame, required_fields: Sequence[str] = (*FILE_FIELDS, *LINEAGE_FIELDS)
) -> DataFrame:
    """Add any missing `required_fields` as null string columns."""
    existing_columns = set(df.columns)
    missing_exprs = [
        f"string(null) as {field}"
        for field in required_fields
        if field not in existing_columns
    ]
    return df.selectExpr("*", *missing_exprs) if missing_exprs else df


def _year_candidates(df: DataFrame) -> dict[str, Column]:
    """Return the financial year expression for each source, in order of precedence."""
    existing_columns = set(df.columns)

    def string_or_null(name: str) -> Column:
        return expr(f"string({name if name in existing_columns else 'null'})")

    return {
        "column": string_or_null("financial_year"),
        "url": extract_year_from_url(string_or_null("source_url")),
        "file": extract_year_from_path(string_or_null("source_file")),
    }


def with_year_source(df: DataFrame) -> DataFrame:
    """Add `year_source`, the source that `with_identity` will take the year from."""
    sources = (
        when(year.isNotNull(), source) for source, year in _year_candidates(df).items()
    )
    return df.withColumn("year_source", coalesce(*sources))


def with_record_id(records: DataFrame) -> DataFrame:
    """Add the human-readable key `<year>::<name>`. Duplicate records share the same key."""
    existing_columns = records.columns
    name, year = (
        f"coalesce({key if key in existing_columns else 'null'}, 'unknown')"
        for key in MEMBER_YEAR_KEYS
    )
    return records.withColumn("record_id", expr(f"concat({year}, '::', {name})"))


def with_identity(df: DataFrame) -> DataFrame:
    """Trim `mp_name` and `constituency`, resolve the financial year and add `record_id`."""
    trimmed = {
        name: trim_white_space(col(name).cast("string"))
        for name in ("mp_name", "constituency")
    }
    year = coalesce(*_year_candidates(df).values())
    return with_record_id(
        add_missing_text_fields(df, list(trimmed)).withColumns(
            {**trimmed, "financial_year": year}
        )
    )


def parse_amounts(df: DataFrame) -> DataFrame:
    """Parse the money columns that are present into decimals. Numeric columns are cast, with NaN becoming null.

    A capped category with budget and spend columns also gets a remaining budget column, null if it was not published.
    """
    types = {field.name: field.dataType for field in df.schema}
    numeric_fields = [
        name for name in MONEY_FIELDS if isinstance(types.get(name), NumericType)
    ]
    text_fields = [
        name for name in MONEY_FIELDS if name in types and name not in numeric_fields
    ]
    # Parse all fields in one transform: a parser per field would generate a method too large for the JVM to compile.
    parsed = transform(
        expr(f"cast(array({', '.join(text_fields)}) as array<string>)"), parse_amount
    )
    amounts = {
        name: expr(f"_parsed[{index}]") for index, name in enumerate(text_fields)
    }
    amounts |= {name: col(name).try_cast(MONEY_TYPE) for name in numeric_fields}
    for category in CAPPED_CATEGORIES:
        if (
            budget_of(category) in types
            and spend_of(category) in types
            and remaining_of(category) not in types
        ):
            amounts[remaining_of(category)] = lit(None).cast(MONEY_TYPE)
    return df.withColumn("_parsed", parsed).withColumns(amounts).drop("_parsed")


def clean_fields(
    df: DataFrame,
    *,
    derive_remaining: bool = False,
    london_pattern: str = LONDON_PATTERN,
    reasons: Sequence[str] = ("office_budget_reason",),
) -> DataFrame:
    """Clean standardised text fields: parse amounts, then add identity columns, totals and entitlement indicators.

    `derive_remaining` fills missing remaining budgets with budget minus spend; by default they stay as published.
    A record is classified as London if `london_pattern` matches in any of the `reasons` columns.
    """
    records = with_identity(parse_amounts(df))
    if derive_remaining:
        records = with_derived_remaining(records).drop("derived_count")
    return with_indicators(with_totals(records), london_pattern, reasons)


def unpivot_money_fields(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null money value, with `id_columns`, `field_name`, `raw_text` and the parsed `amount`."""
    cells = add_missing_text_fields(df, MONEY_FIELDS).unpivot(
        list(id_columns), list(MONEY_FIELDS), "field_name", "raw_text"
    )
    return cells.filter("raw_text is not null").withColumn(
        "amount", parse_amount(col("raw_text"))
    )


def _classify_amount_issue(text: Column, amount: Column) -> Column:
    """Return the type of suspected error in parsing `amount` from `text`, or null if there is none."""
    is_null_marker = text.rlike(
        rf"(?i)\A{WHITE_SPACE}*+(?:n/a|uncapped)?{WHITE_SPACE}*+\z"
    )
    sign_before_digits = text.rlike("\\A[^0-9]*?[-(\N{MINUS SIGN}]")
    digit_after_number = text.rlike(f"{FIRST_NUMBER_PATTERN}[^0-9]*+[0-9]")
    return (
        when(amount.isNull(), when(~is_null_marker, "unreadable"))
        .when(sign_before_digits & (amount > 0), "sign_lost")
        .when(digit_after_number, "extra_number")
    )


def find_suspect_amounts(cells: DataFrame) -> DataFrame:
    """Return the rows from `unpivot_money_fields` that failed to parse or may be misparsed, with a `problem` column."""
    return with_column_evaluated_once(
        cells, "problem", _classify_amount_issue(col("raw_text"), col("amount"))
    ).filter("problem is not null")


def with_suspect_amounts(df: DataFrame) -> DataFrame:
    """Add `doubtful_amounts`, an array of (`field_name`, `raw_text`, `problem`) structs sorted by field name."""
    cell_structs = ", ".join(
        f"struct('{field}' as field_name, {field} as raw_text)"
        for field in sorted(MONEY_FIELDS)
    )
    nonstandard_cells = F.filter(
        expr(f"array({cell_structs})"),
        lambda cell: ~cell.raw_text.rlike(_STANDARD_AMOUNT_PATTERN),
    )
    classified_cells = transform(
        nonstandard_cells,
        lambda cell: cell.withField(
            "problem",
            _classify_amount_issue(cell.raw_text, parse_amount(cell.raw_text)),
        ),
    )
    suspect_cells = F.filter(classified_cells, lambda cell: cell.problem.isNotNull())
    return add_missing_text_fields(df, MONEY_FIELDS).withColumn(
        "doubtful_amounts", suspect_cells
    )


def find_suspect_london_status(df: DataFrame) -> DataFrame:
    """Return rows that the substring match on 'london' probably assigns to the wrong peer group, with a `doubt` column.

    False positives: every mention is negated ('Not a London seat') or is part of a longer word ('Londonderry').
    False negatives: the only valid mention is outside `office_budget_reason`, in a column that is not searched.
    """
    reason_columns = [
        name
        for name in df.columns
        if re.fullmatch(r".*_budget_reason|reason_for_budget_set_\d+", name)
    ]
    has_strict_match = concat_ws(";", *reason_columns).rlike(NON_NEGATED_LONDON_PATTERN)
    mismatch_reason = (
        when(~col("is_london_group"), "only_in_later_reason")
        .when(col("office_budget_reason").rlike(LONDON_WORD_PATTERN), "only_denied")
        .otherwise("only_within_a_word")
    )
    classified = with_indicators(
        df.drop(*MONEY_FIELDS), reasons=["office_budget_reason"]
    )
    return classified.filter(col("is_london_group") != has_strict_match).withColumn(
        "doubt", mismatch_reason
    )
