"""Generate short briefings on High priority records for auditors to read before reviewing them.

The content comes from models fitted on the ledger: the expected spend for the record's budget, and the category
that deviates most from its peers. The text is rendered from sentence templates and can optionally be rewritten by
a caller-supplied language model.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    pandas_udf,
    regexp_extract_all,
    size,
    trim,
    when,
)

from spendlens.models.expected_spend import with_expected_spend
from spendlens.operators.flags import filter_by_priority, with_explanations
from spendlens.operators.peers import PEER_KEYS, join_peer_groups, moment_aggregates
from spendlens.schema import SPEND_FIELDS

SENTENCE_TEMPLATES = (
    "The {year} record of {member}{seat} raised {flags} flags.",
    "It shows spend of {spend} against budgets of {budget}.",
    "Records with the same budgets and circumstances usually spend about {expected}.",
    "It differs most from its peers in {category}, at {amount} against their average of {peer_mean}.",
)
DISCLAIMER = "These patterns are prompts for review, not findings, and may have an ordinary explanation."
# Word stems that would allege wrongdoing.
_ALLEGATION_PATTERN = "fraud|abus|misus|misconduct|corrupt|dishonest|illegal|unlawful|improper|theft|stole|guilt|suspic"
_NUMBER_PATTERN = r"[0-9]+(?:[,._][0-9]+)*"

# Called once per task to load a model. Returns a function that maps a batch of drafts to one rewrite per draft.
WriterFactory = Callable[[], Callable[[Sequence[str]], Sequence[str]]]


def _format_pounds_sql(amount: str) -> str:
    return f"concat(if({amount} < 0, '-£', '£'), format_number(abs({amount}), 0))"


def _with_largest_deviation(records: DataFrame, peers: DataFrame) -> DataFrame:
    """Add `departure`: the spend category with the largest absolute peer z-score, or null if none deviates."""

    def deviation_struct(field: str) -> Column:
        abs_zscore = f"try_divide(abs({field} - {field}_mean), {field}_stddev)"
        details = f"'{field.replace('_', ' ')}' as label, double({field}) as amount, {field}_mean as peer_mean"
        return expr(
            f"if({abs_zscore} > 0, struct({abs_zscore} as size, {details}), null)"
        )

    moments = peers.groupBy(*PEER_KEYS).agg(*moment_aggregates(SPEND_FIELDS))
    largest = greatest(*map(deviation_struct, SPEND_FIELDS))
    return join_peer_groups(records, moments).select(
        *records.columns, largest.alias("departure")
    )


def _render_draft() -> Column:
    """Render the briefing from the sentence templates, omitting any sentence with a null placeholder value."""
    placeholder_sql = {
        "year": "coalesce(nullif(financial_year, ''), 'undated')",
        "member": "coalesce(nullif(mp_name, ''), 'an unnamed member')",
        "seat": "if(constituency != '', concat(' (', constituency, ')'), '')",
        "flags": "string(risk_flag_count)",
        "spend": _format_pounds_sql("total_spend"),
        "budget": _format_pounds_sql("total_budget"),
        "expected": _format_pounds_sql("expected_spend"),
        "category": "departure.label",
        "amount": _format_pounds_sql("departure.amount"),
        "peer_mean": _format_pounds_sql("departure.peer_mean"),
    }

    def render_template(template: str) -> Column:
        parts = re.split(r"\{(\w+)\}", template)
        return concat(
            *(
                expr(placeholder_sql[part]) if i % 2 else lit(part)
                for i, part in enumerate(parts)
            )
        )

    return concat_ws(
        " ", *map(render_template, SENTENCE_TEMPLATES), "risk_explanations"
    )


def _rewrite_with_model(drafts: DataFrame, writer_factory: WriterFactory) -> DataFrame:
    """Replace each `briefing` with the model's rewrite, unless it is empty, alleges wrongdoing or adds new numbers."""

    @pandas_udf("string")
    def rewrite_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        writer = writer_factory()
        for batch in batches:
            yield pd.Series(writer(batch.tolist()), dtype=object)

    def extract_numbers(column: str) -> Column:
        return regexp_extract_all(column, lit(_NUMBER_PATTERN), 0)

    wording = col("wording")
    is_faithful = (trim(wording) != "") & (
        size(array_except(extract_numbers("wording"), extract_numbers("briefing"))) == 0
    )
    is_accepted = is_faithful & ~wording.rlike(rf"(?i)\b({_ALLEGATION_PATTERN})")
    rewritten = drafts.withColumn(
        "wording", rewrite_udf.asNondeterministic()("briefing")
    )
    validated = rewritten.withColumn(
        "worded_by", when(is_accepted, "model").otherwise(col("worded_by"))
    )
    return validated.withColumn(
        "briefing", expr("if(worded_by = 'model', wording, briefing)")
    ).drop("wording")


def generate_briefings(
    flagged: DataFrame, writer_factory: WriterFactory | None = None
) -> DataFrame:
    """Generate a `briefing` for each High priority record, with `worded_by` set to 'model' or 'template'.

    Every briefing ends with a disclaimer that flags are not findings.
    """
    high_priority = _with_largest_deviation(
        with_expected_spend(filter_by_priority(flagged, "High"), fit_on=flagged),
        flagged,
    )
    drafts = with_explanations(high_priority).select(
        "row_id",
        "mp_name",
        "financial_year",
        "peer_group",
        "risk_flag_count",
        _render_draft().alias("briefing"),
    )
    drafts = drafts.withColumn("worded_by", lit("template"))
    briefings = (
        _rewrite_with_model(drafts, writer_factory) if writer_factory else drafts
    )
    return briefings.withColumn("briefing", concat_ws(" ", "briefing", lit(DISCLAIMER)))
