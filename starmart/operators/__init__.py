"""DataFrame operators: validation, cleaning, deduplication, upsert, star
builders, quality reports and KPIs. Each takes and returns DataFrames and
leaves writing to the plans."""

from starmart.operators.clean import clean
from starmart.operators.dedup import latest_by_key
from starmart.operators.dimensions import dim_date_from_dates, project_dimension, purchase_dates
from starmart.operators.facts import active_items, build_fact, delivered, dropped_items, orders_without_facts
from starmart.operators.upsert import keyed_upsert
from starmart.operators.validate import RULES, RuleSet, accepted, rejected, validate, validation_counts

__all__ = [
    "RULES",
    "RuleSet",
    "accepted",
    "active_items",
    "build_fact",
    "clean",
    "delivered",
    "dim_date_from_dates",
    "dropped_items",
    "keyed_upsert",
    "latest_by_key",
    "orders_without_facts",
    "project_dimension",
    "purchase_dates",
    "rejected",
    "validate",
    "validation_counts",
]
