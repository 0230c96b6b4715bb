"""Column expressions that clean raw values; all run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marketing channel used when the raw value is missing or blank.
UNKNOWN_MARKETING_CHANNEL = "direct_unknown"

# Raw sales-channel spellings, after trim/lower-case/'-'->'_', grouped by canonical channel.
ONLINE_SALES_CHANNELS = ("online", "web", "ecommerce")
STORE_SALES_CHANNELS = ("store", "boutique", "retail")

# Mail domains that deliver to the same mailbox as another domain: alias -> canonical.
EMAIL_DOMAIN_ALIASES = {
    "googlemail.com": "gmail.com",
    "me.com": "icloud.com",
    "outlook.com": "hotmail.com",
    "yahoo.es": "yahoo.com",
    "mailbox-mobile.example": "mailbox.example",
    "postal-eu.example": "postal.example",
}

# Billing plans and the months one charge covers.
PLAN_MONTHS = {"monthly": 1, "quarterly": 3, "annual": 12}


def marketing_channel(raw: Column) -> Column:
    """NULL or blank -> 'direct_unknown'; else trimmed, lower-cased, '-' and ' ' -> '_'."""
    cleaned = F.lower(F.trim(raw))
    return (
        F.when(raw.isNull() | (cleaned == ""), F.lit(UNKNOWN_MARKETING_CHANNEL))
        .otherwise(F.translate(cleaned, "- ", "__"))
    )


def sales_channel(raw: Column) -> Column:
    """Collapse raw shop channel spellings into 'online', 'store' or 'unknown'."""
    cleaned = F.translate(F.lower(F.trim(raw)), "-", "_")
    return (
        F.when(cleaned.isin(*ONLINE_SALES_CHANNELS), F.lit("online"))
        .when(cleaned.isin(*STORE_SALES_CHANNELS), F.lit("store"))
        .otherwise(F.lit("unknown"))
    )


def clean_email(raw: Column) -> Column:
    """Trimmed, lower-cased email."""
    return F.lower(F.trim(raw))


def email_identity_key(raw: Column) -> Column:
    """Key under which spellings of one mailbox coincide.

    Local part: text before the first '@', cut at the first '+', dots removed.
    Domain: text after the first '@' up to the next '@', mapped through the aliases.
    """
    email = clean_email(raw)
    local = F.replace(F.split_part(F.split_part(email, F.lit("@"), F.lit(1)), F.lit("+"), F.lit(1)),
                      F.lit("."), F.lit(""))
    domain = F.split_part(email, F.lit("@"), F.lit(2))
    aliases = F.create_map(*[F.lit(x) for kv in EMAIL_DOMAIN_ALIASES.items() for x in kv])
    canonical = F.coalesce(F.try_element_at(aliases, domain), domain)
    return F.when(email.isNull(), F.lit(None).cast("string")).otherwise(F.concat(local, F.lit("@"), canonical))


def month_start(col: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col), "month")


def month_index(col: Column) -> Column:
    """Months since year 0: differences count calendar-month boundaries."""
    d = F.to_date(col)
    return F.year(d) * 12 + F.month(d) - 1


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one date's month to another's."""
    return (month_index(later) - month_index(earlier)).cast("int")


def plan_months(plan: Column) -> Column:
    """Months one charge of the plan covers, NULL for an unknown plan."""
    expr = None
    for name, months in PLAN_MONTHS.items():
        expr = (F.when(plan == name, F.lit(months)) if expr is None else expr.when(plan == name, F.lit(months)))
    return expr.otherwise(F.lit(None)).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
