"""Spend record schema: categories, column names, money types and header aliases."""

CAPPED_CATEGORIES = ("office", "staffing", "winding_up", "accommodation", "startup")
UNCAPPED_CATEGORIES = ("travel", "other_costs")
CATEGORIES = CAPPED_CATEGORIES + UNCAPPED_CATEGORIES

# Decimals keep sums and rank ties exact to the penny, regardless of aggregation order.
MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"


def budget_of(category: str) -> str:
    return f"{category}_budget"


def spend_of(category: str) -> str:
    return f"{category}_spend"


def remaining_of(category: str) -> str:
    return f"remaining_{category}_budget"


def utilisation_of(category: str) -> str:
    return f"{category}_utilisation_pct"


BUDGET_FIELDS = tuple(map(budget_of, CATEGORIES))
SPEND_FIELDS = tuple(map(spend_of, CATEGORIES))
REMAINING_FIELDS = tuple(map(remaining_of, CAPPED_CATEGORIES))
MONEY_FIELDS = (
    *(
        name_fn(category)
        for category in CAPPED_CATEGORIES
        for name_fn in (budget_of, spend_of, remaining_of)
    ),
    *(
        name_fn(category)
        for category in UNCAPPED_CATEGORIES
        for name_fn in (budget_of, spend_of)
    ),
    "other_parliamentary_costs_spend",
    "overall_total_spend",
)
IDENTITY_FIELDS = (
    "mp_id",
    "mp_name",
    "constituency",
    "previous_constituency",
    "financial_year",
)
LINEAGE_FIELDS = ("source_url", "source_file")

# Fields read from a source file, and ledger fields that a correction overwrites.
FILE_FIELDS = (*IDENTITY_FIELDS, "office_budget_reason", *MONEY_FIELDS)
LEDGER_FIELDS = (
    *IDENTITY_FIELDS,
    *MONEY_FIELDS,
    "office_budget_reason",
    "staffing_budget_reason",
    *LINEAGE_FIELDS,
)

# The expected grain is one record per member per year. Duplicates occur and are reported, never dropped.
MEMBER_YEAR_KEYS = ("mp_name", "financial_year")

TOTAL_FIELDS = (
    "total_spend",
    "total_budget",
    "total_remaining_budget",
    "uncapped_spend_total",
)
INDICATOR_FIELDS = ("has_accommodation_budget", "has_startup_budget", "is_london_group")
UTILISATION_FIELDS = (
    *map(utilisation_of, CAPPED_CATEGORIES),
    "overall_utilisation_pct",
)
RATIO_FIELDS = (
    *UTILISATION_FIELDS,
    "travel_spend_share_pct",
    "uncapped_spend_share_pct",
)
# Standard columns of a cleaned table. Any other column in a source file is treated as an extra field.
CLEANED_FIELDS = (
    *("record_id", *IDENTITY_FIELDS, *MONEY_FIELDS, "office_budget_reason"),
    *(*TOTAL_FIELDS, *INDICATOR_FIELDS, *LINEAGE_FIELDS),
)

# Maps normalised source headers to canonical field names.
# Headers that already normalise to a field name need no entry.
HEADER_ALIASES = {
    "mp_s_name": "mp_name",
    "pid": "mp_id",
    "constituency_since_5_july_2024": "constituency",
    "office_maximum_budget_available": "office_budget",
    "reason_for_budget_set": "office_budget_reason",
    "subtotal_of_office_running_costs": "office_spend",
    "staffing_maximum_budget_available": "staffing_budget",
    "wind_up_maximum_budget_available": "winding_up_budget",
    "wind_up_spend": "winding_up_spend",
    "remaining_wind_up_budget": "remaining_winding_up_budget",
    "accommodation_maximum_budget_available": "accommodation_budget",
    "start_up_maximum_budget_available": "startup_budget",
    "start_up_spend": "startup_spend",
    "remaining_start_up_budget": "remaining_startup_budget",
    "travel_and_subsistence_maximum_budget_available": "travel_budget",
    "travel_and_subsistence_uncapped": "travel_spend",
    "travel_and_subsistence_spend": "travel_spend",
    "other_costs_maximum_budget_available": "other_costs_budget",
    "other_costs_uncapped": "other_costs_spend",
    "subtotal_of_other_parliamentary_costs": "other_parliamentary_costs_spend",
    "overall_total_spend_for_this_financial_year": "overall_total_spend",
}
