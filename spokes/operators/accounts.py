"""Rider accounts that belong together because they share an e-mail, a phone or a handset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_keys(users_valid: DataFrame, raw_rentals: DataFrame) -> DataFrame:
    """Distinct (user_id, key): the cleaned contacts of each account and the handsets it rented with.

    Kiosk terminals serve anybody and link nobody.
    """
    accounts = users_valid.where("user_id IS NOT NULL")
    contacts = accounts.select("user_id", F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")), F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value")))).alias("key"))
    handsets = raw_rentals.where("trim(device_info) <> '' AND NOT startswith(device_info, 'KT-')").select("user_id", F.struct(F.lit("device").alias("kind"), F.col("device_info").alias("value")).alias("key")).distinct()
    known = handsets.join(accounts.select("user_id"), "user_id", "left_semi")
    return contacts.where("key.value IS NOT NULL").union(known).distinct()


def linked_accounts(keys: DataFrame) -> DataFrame:
    """(user_id, group_id, accounts) of every account that shares a key with another, directly or through others.

    Every account takes the smallest id that it sees through its keys, then the one which that
    account has taken, until nothing changes; the second step shortens long chains. Keys of a
    single account are left out first.
    """
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    edges = keys.join(shared, "key").select("user_id", "key").checkpoint()
    labels = edges.select("user_id", F.col("user_id").alias("group_id")).distinct()
    while True:
        least = edges.join(labels, "user_id").groupBy("key").agg(F.min("group_id").alias("group_id"))
        seen = edges.join(least, "key").groupBy("user_id").agg(F.min("group_id").alias("seen"))
        taken = labels.select(F.col("user_id").alias("seen"), F.col("group_id").alias("further"))
        moved = labels.join(seen, "user_id").join(taken, "seen").select("user_id", F.least("seen", "further").alias("now"), "group_id").checkpoint()
        labels = moved.select("user_id", F.col("now").alias("group_id"))
        if moved.where("now <> group_id").isEmpty():
            break
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return labels.join(sizes, "group_id").select("user_id", "group_id", "accounts")
