"""Which accounts of all channels belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.functions import fold
from omniwh.operators.components import connected_components
from omniwh.operators.numbering import number_rows
from omniwh.schemas import TOTAL

# How sure a link is: people rarely share a mailbox, but households share a phone.
EMAIL_CONFIDENCE, PHONE_CONFIDENCE = 0.95, 0.80


def account_contacts(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct (account, kind, value) of every e-mail and phone, in comparable form."""
    both = accounts.select("channel", "customer_id", "email", "phone").unionByName(
        contacts.select("channel", "customer_id", "email", "phone"))
    digits = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    return both.select(_account(), F.explode(F.create_map(
        F.lit("email"), fold("email"), F.lit("phone"), digits)).alias("kind", "value")) \
        .where(F.col("value").isNotNull()).distinct()


def _account():
    """One text per account that sorts like (channel, customer_id)."""
    return F.concat_ws("\u0000", "channel", "customer_id").alias("account")


def link_customer_identities(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every account with the number of its person and how sure the link is.

    Accounts with a common e-mail or phone are one person, also through others.
    Each contact value links its accounts to the first of them, so a value that
    very many accounts share adds one link per account, not one per pair.
    confidence is 1 for an account on its own.
    """
    people = accounts.select("channel", "customer_id", _account()).distinct()
    held = account_contacts(accounts, contacts).join(people.select("account"), "account", "left_semi")
    hubs = held.groupBy("kind", "value").agg(F.min("account").alias("hub"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    links = held.join(hubs, ["kind", "value"])
    persons = connected_components(links, "account", "hub").withColumnRenamed("id", "account")
    sure = links.groupBy("account").agg(F.max(
        F.when(F.col("kind") == "email", EMAIL_CONFIDENCE).otherwise(PHONE_CONFIDENCE)).alias("sure"))
    rows = (people.join(persons, "account", "left").join(sure, "account", "left")
                  .withColumn("first", F.coalesce("component", "account")))
    numbers = number_rows(rows.where("first = account").select("first"), ["first"], "master_customer_id")
    return rows.join(numbers, "first").select(
        "channel", "customer_id", "master_customer_id",
        F.coalesce("sure", F.lit(1.0)).cast("decimal(18,6)").alias("confidence"))


def customer_profiles(people: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Accounts, orders, revenue and main channel of every person of :func:`link_customer_identities`.

    Orders shrink to one row per account before they meet the people. The main channel is the
    one with the highest revenue, the first by name among equals.
    """
    bought = fact_orders.where(F.col("customer_id").isNotNull()).groupBy("channel", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total_gross").alias("revenue"),
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"))
    channels = people.join(bought, ["channel", "customer_id"], "left").groupBy("master_customer_id", "channel").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.min("first_order_ts").alias("first_order_ts"), F.max("last_order_ts").alias("last_order_ts"))
    ordered = F.col("orders").isNotNull()
    return channels.groupBy("master_customer_id").agg(
        F.sum("accounts").alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
        F.count_if(ordered).cast("int").alias("channels"),
        F.min("first_order_ts").alias("first_order_ts"), F.max("last_order_ts").alias("last_order_ts"),
        F.min(F.when(ordered, F.struct((-F.coalesce("revenue", F.lit(0))).alias("less"), "channel")))["channel"].alias("main_channel"))
