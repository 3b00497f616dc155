"""What became of charges: how far they are settled, refunded too far, and which lines belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfeed.functions.columns import first_of_month
from ledgerfeed.operators.selection import distinct_lines
from ledgerfeed.session import discard, materialize
from ledgerfeed.sources.schemas import MONEY

PAYMENT = "PAYMENT"
REFUND = "REFUND"


def charge_condition(*others: str) -> Column:
    """Debits, but for the ``others``: types of debit that are no charges."""
    return F.col("credit_type").isNull() & F.col("debit_type").isNotNull() & ~F.col("debit_type").isin(*others)


def settled_amounts(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per debit with credits, what those paid, refunded and settled otherwise, and the latest refund.

    Columns: line_id, paid, refunded, other, and ``refund`` (posted_at, line_id, manager_id).  An offset
    settles minus its amount, so a positive one takes a settlement back.
    """
    credits = lines.where("credit_type is not null").select(
        F.col("line_id").alias("credit_id"), "credit_type", F.struct("posted_at", "line_id", "manager_id").alias("_credit")
    )
    linked = offsets.select("credit_id", F.col("debit_id").alias("line_id"), "amount").join(
        credits.dropDuplicates(["credit_id"]), "credit_id"
    )
    kind = F.col("credit_type")

    def total(condition: Column) -> Column:
        return F.coalesce(-F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(MONEY)

    return linked.groupBy("line_id").agg(
        total(kind == PAYMENT).alias("paid"),
        total(kind == REFUND).alias("refunded"),
        total(~kind.isin(PAYMENT, REFUND)).alias("other"),
        F.max(F.when(kind == REFUND, F.col("_credit"))).alias("refund"),
    )


def outstanding_charges(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per month and type of charge, the sums charged, paid, written off, still owed and overpaid.

    Refunds settle nothing: they only tell what was given back.
    Always charged = paid + written_off + owed - overpaid.
    """
    charges = distinct_lines(
        lines.where(charge_condition("PAYOUT", "CASHUP_DEFICIT")).select("line_id", "debit_type", "posted_at", "amount")
    )
    none = F.lit(0).cast(MONEY)
    settled = charges.join(settled_amounts(lines, offsets), "line_id", "left").select(
        first_of_month("posted_at").cast("date").alias("month"), "debit_type", "amount",
        F.coalesce("paid", none).alias("paid"), F.coalesce("other", none).alias("other"),
    )
    balance = F.col("amount") - F.col("paid") - F.col("other")
    return settled.groupBy("month", "debit_type").agg(
        F.sum("amount").cast(MONEY).alias("charged"),
        F.sum("paid").cast(MONEY).alias("paid"),
        F.sum("other").cast(MONEY).alias("written_off"),
        F.sum(F.greatest(balance, none)).cast(MONEY).alias("owed"),
        F.sum(F.greatest(-balance, none)).cast(MONEY).alias("overpaid"),
    )


def excess_refunds(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Charges of which more was refunded than ever paid, with the time and staff account of the latest refund."""
    charges = distinct_lines(lines.where(charge_condition("PAYOUT")).select("line_id", "debit_type"))
    suspect = settled_amounts(lines, offsets).where("refunded > 0 and refunded > paid")
    return charges.join(suspect, "line_id").select(
        "line_id", "debit_type", "paid", "refunded",
        (F.col("refunded") - F.col("paid")).cast(MONEY).alias("excess"),
        F.col("refund.posted_at").alias("refunded_at"), F.col("refund.manager_id").alias("manager_id"),
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """``line_id`` and ``group`` for each line of ``links`` (a, b); lines linked through any number of others share a group.

    In each round every line moves to the one of least hash among itself and its neighbours, and links
    between lines that met are dropped.  Hashes have nothing to do with the order of ids, so also long
    chains shrink by a constant share each round, and with them the tables that are shuffled.
    """
    order = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("id"))
    rest = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    rounds = []
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(order("b")).alias("_least")).select("a", F.least(order("a"), "_least")["id"].alias("to"))
        moves = materialize(least, "moves")
        rounds.append(moves)
        moved = rest.join(moves, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(moves, "a")
        met = moved.where("x != to").select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).distinct()
        following = materialize(met, "links")
        discard(rest)
        rest = following
    groups = links.select(F.col("a").alias("line_id"), F.col("a").alias("group")).limit(0)
    for moves in reversed(rounds):  # where a line moved to may itself have moved in later rounds
        later = groups.select(F.col("line_id").alias("to"), "group")
        groups = moves.join(later, "to", "left").select(F.col("a").alias("line_id"), F.coalesce("group", "to").alias("group"))
    return groups


def settlement_cases(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Cases of lines that offsets link, directly or through others, with their number of lines and balance.

    A case is named by its lowest line id.  An offset that names a missing line links nothing; a line
    without links is a case of its own.
    """
    own = materialize(distinct_lines(lines.select("line_id", "amount", "posted_at")), "case-lines")
    known = own.select("line_id")
    links = offsets.select(F.col("credit_id").alias("a"), F.col("debit_id").alias("b"))
    for end in ("a", "b"):
        links = links.join(known.withColumnRenamed("line_id", end), end, "left_semi")
    grouped = own.join(linked_groups(links), "line_id", "left").withColumn("group", F.coalesce("group", "line_id"))
    return grouped.groupBy("group").agg(
        F.min("line_id").alias("case_id"),
        F.count("*").alias("lines"),
        F.sum("amount").cast(MONEY).alias("balance"),
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
    ).drop("group")
