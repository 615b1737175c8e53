"""Heuristic repairs for malformed dates and prices, and for mistyped years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_sale_date
from tallyhouse.functions.money import parse_price
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.sales import clean_sales
from tallyhouse.quality.deliveries import get_file_receipts
from tallyhouse.schemas import FEED_ORDER, SALE_KEY

# Rules for common date and price formatting errors, as (name, pattern, replacement).
# A comma followed by more than two digits is not repaired, as it could be a thousands separator.
DATE_REPAIR_RULES = (
    ("iso_order", r"([0-9]{4})-([0-9]{2})-([0-9]{2})", "$2/$3/$1"),
    ("time_of_day", r"([0-9/]+) [0-9]{1,2}(?::[0-9]{2}){1,2}", "$1"),
    ("two_digit_year", r"([0-9]+/[0-9]+)/([0-9]{2})", "$1/20$2"),
    ("day_first", r"([0-9]+)/([0-9]+)/([0-9]{4})", "$2/$1/$3"),
)
PRICE_REPAIR_RULES = (
    ("currency_sign", r"\$(-?[0-9.]+)", "$1"),
    ("decimal_comma", r"(-?[0-9]+),([0-9]{1,2})", "$1.$2"),
)
_REPAIRABLE_COLUMNS = (
    ("date_text", parse_sale_date, DATE_REPAIR_RULES),
    ("unitcost", parse_price, PRICE_REPAIR_RULES),
)


def _apply_repair_rules(
    text: Column, rules: tuple[tuple[str, str, str], ...]
) -> Column:
    """Return a struct of the first fully matching rule's name (`slip`) and `suggested` text."""
    candidates = []
    for name, pattern, replacement in rules:
        anchored = rf"\A{pattern}\z"
        suggested = F.regexp_replace(text, anchored, replacement).alias("suggested")
        candidates.append(
            F.when(text.rlike(anchored), F.struct(F.lit(name).alias("slip"), suggested))
        )
    return F.coalesce(*candidates)


def repaired_texts() -> dict[str, Column]:
    """Return `date_text` and `unitcost` with at most one repair rule applied to invalid values."""
    repaired = {}
    for name, parse, rules in _REPAIRABLE_COLUMNS:
        text = F.col(name)
        suggested = F.when(
            parse(text).isNull(), _apply_repair_rules(text, rules).suggested
        )
        repaired[name] = F.coalesce(suggested, text)
    return repaired


def suggested_repairs(feed: DataFrame) -> DataFrame:
    """List the invalid dates and prices that a single rule can repair, with the suggested value."""
    suggestions = []
    for name, parse, rules in _REPAIRABLE_COLUMNS:
        suggestions.append(
            feed.filter(parse(F.col(name)).isNull())
            .select(
                *FEED_ORDER,
                F.lit(name).alias("column_name"),
                F.col(name).alias("sent"),
                F.inline(F.array(_apply_repair_rules(F.col(name), rules))),
            )
            .filter(parse(F.col("suggested")).isNotNull())
        )
    return DataFrame.union(*suggestions)


def find_mistyped_years(
    feed: DataFrame,
    register: DataFrame,
    threshold_years: int = 2,
    max_late_years: int = 5,
) -> DataFrame:
    """Classify sales dated after their file was received, or over `threshold_years` before.

    These dates are valid, so the sales are loaded, but possibly into the wrong year. `finding` is:

    - late, up to `max_late_years` before receipt, where a late arrival is more likely than a typo;
    - mistyped_year, if changing one digit of the year, or subtracting a year, puts the sale in the
      twelve months before receipt. `likely_date` is set only in this case;
    - unexplained otherwise.
    """
    txn_date = F.col("txn_date")
    received_on = F.col("received_on")

    def is_within(years: int) -> Column:
        return txn_date.between(F.add_months(received_on, -12 * years), received_on)

    month_offset = 12 * (F.year(received_on) - F.year(txn_date))
    same_year_date = F.add_months(txn_date, month_offset)
    prior_year_date = F.add_months(txn_date, month_offset - 12)
    likely_date = F.when(same_year_date <= received_on, same_year_date).otherwise(
        prior_year_date
    )
    reported_year = F.year(txn_date)
    likely_year = F.year(likely_date)
    edit_distance = F.levenshtein(
        reported_year.cast("string"), likely_year.cast("string")
    )
    is_typo = (edit_distance == 1) | (reported_year == likely_year + 1)
    finding = F.when(is_within(max_late_years), "late").when(is_typo, "mistyped_year")
    return (
        lookup(
            clean_sales(feed),
            get_file_receipts(register),
            ["file_name"],
            spread=["txn_id"],
            usage=feed,
        )
        .filter(~is_within(threshold_years))
        .select(*SALE_KEY, "sender", "txn_date", "received_on", "amount")
        .withColumn("finding", finding.otherwise("unexplained"))
        .withColumn(
            "likely_date", F.when(F.col("finding") == "mistyped_year", likely_date)
        )
    )
