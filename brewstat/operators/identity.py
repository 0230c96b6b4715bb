"""Entity resolution: sign-up records -> persons, keyed by the earliest record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstat.operators.ranking import rank_within
from brewstat.operators.staging import STAGE_CUSTOMERS_SQL

IDENTITY_COLUMNS = (
    "customer_id", "customer_key", "email_key", "identity_group_size", "identity_rank", "first_signup_date",
    "is_duplicate_record", "match_rule", "acquisition_channel", "has_unknown_acquisition_channel",
)


def resolve_identity(staged_customers: DataFrame) -> DataFrame:
    """Group records by email key; each record with a NULL email is a person alone.

    Person totals and the rank inside a person are skew-safe (:func:`rank_within`), so a placeholder email shared by a
    large share of records never lands in one task. Returns the identity columns
    plus the record's ``signup_date``, ``home_store_id`` and ``email_clean``.
    """
    # Email keys always contain '@', so the fallback key of an email-less record cannot collide.
    person = F.coalesce(F.col("email_key"), F.concat(F.lit("#"), F.col("customer_id")))
    df = rank_within(
        staged_customers.withColumn("_person", person), ["_person"], ["signup_date", "customer_id"], "identity_rank",
        size="identity_group_size",
        lowest={"_first": F.struct("signup_date", "customer_id"), "first_signup_date": F.col("signup_date")})
    return df.select(
        "customer_id", F.col("_first.customer_id").alias("customer_key"), "email_key",
        F.col("identity_group_size").cast("bigint").alias("identity_group_size"),
        F.col("identity_rank").cast("int").alias("identity_rank"),
        "first_signup_date",
        (F.col("identity_rank") > 1).alias("is_duplicate_record"),
        F.when(F.col("identity_group_size") == 1, "no_match")
        .when(F.col("email_clean") != F.col("email_key"), "normalized_match")
        .otherwise("exact_match").alias("match_rule"),
        "acquisition_channel", "has_unknown_acquisition_channel",
        "signup_date", "home_store_id", "email_clean",
    )


def person_lookup(identity: DataFrame) -> DataFrame:
    """customer_id -> (customer_key, record's acquisition_channel)."""
    return identity.select("customer_id", "customer_key", "acquisition_channel")


RESOLVE_IDENTITY_SQL = """
WITH c AS (""" + STAGE_CUSTOMERS_SQL + """),
p AS (SELECT *, coalesce(email_key, '#' || customer_id) AS person FROM c),
r AS (
  SELECT *, arg_min(customer_id, (signup_date, customer_id)) OVER (PARTITION BY person) AS customer_key,
         count(*) OVER (PARTITION BY person) AS identity_group_size,
         row_number() OVER (PARTITION BY person ORDER BY signup_date, customer_id) AS identity_rank,
         min(signup_date) OVER (PARTITION BY person) AS first_signup_date
  FROM p)
SELECT customer_id, customer_key, email_key, CAST(identity_group_size AS BIGINT) AS identity_group_size,
       CAST(identity_rank AS INTEGER) AS identity_rank, first_signup_date, identity_rank > 1 AS is_duplicate_record,
       CASE WHEN identity_group_size = 1 THEN 'no_match'
            WHEN email_clean <> email_key THEN 'normalized_match' ELSE 'exact_match' END AS match_rule,
       acquisition_channel, has_unknown_acquisition_channel
FROM r
"""
