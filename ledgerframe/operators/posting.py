"""Posting payments in order with overdraft rejection.

A payment is a debit leg on the sender followed by a credit leg on the
receiver.  It is rejected when the sender's balance just before it is below
the amount, and a rejected payment moves nothing.  Rejections therefore
change later balances, on other accounts too, so neither one running sum
nor independent per-account state gives the serial answer.

``settle`` narrows it down.  Running sums first accept every debit that its
account's opening balance covers even if no credit ever comes; only the legs of
accounts with some other debit go on.  Each of those accounts is scanned with a
lower and an upper bound of its balance: a debit that the lower bound covers is accepted, one that
exceeds the upper bound is rejected, and any other widens the bounds and stays
open.  Decided payments are folded into the balances and leave the ledger, which
tightens the bounds of the next round.  The earliest open payment always has
exact bounds, so every ledger settles, and the result is the serial one.

The legs are cut into balanced slices of (account, time), each of a bounded number
of rows.  An account with many legs spans several slices; the bounds at each slice's start follow from the
slices before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.ordered import number_rows, prior_sum_of_slices, range_slices
from ledgerframe.session import cut_lineage, scratch_path, write_once

BALANCE = T.DecimalType(23, 2)
INSUFFICIENT = "Insufficient balance"
NEGATIVE = "Negative balance not allowed"
INVALID = "Invalid"


#: The order in which legs are posted.
ORDER = ["ts", "id", "leg"]
#: Legs that one Python task scans at most, give or take the sampling of slice bounds.
SLICE_ROWS = 200_000


@dataclass
class Decided:
    """Result of ``decide``, and what it took."""

    refused: DataFrame  # id
    rounds: int = 0  # passes over the open legs
    scanned: int = 0  # legs of contested accounts, the only ones scanned outside Spark SQL
    slices: int = 0


@dataclass
class Settlement:
    """Result of ``settle``: one row per request and one per leg."""

    decisions: DataFrame  # id, accepted, reason
    legs: DataFrame  # leg columns + accepted, and where asked for before (balance before the leg), after
    work: Decided | None = None


def leg_struct(account: Column, leg: int, delta: Column, check: bool | Column, opening: Column,
               self_pair: Column) -> Column:
    return F.struct(
        account.alias("account_id"), F.lit(leg).alias("leg"), delta.alias("delta"),
        (check if isinstance(check, Column) else F.lit(check)).alias("is_check"),
        opening.alias("opening"), self_pair.alias("self_pair"),
    )


def with_openings(requests: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<col>_known`` and ``<col>_open`` (opening balance) for each
    account-id column of ``requests``."""
    acc = accounts.select("id", "balance").dropDuplicates(["id"])
    out = requests
    for c in columns:
        out = out.join(
            acc.select(F.col("id").alias(c), F.lit(True).alias(f"{c}_known"), F.col("balance").alias(f"{c}_open")),
            c, "left",
        ).fillna(False, subset=[f"{c}_known"])
    return out


def usable_account(c: str) -> Column:
    """The account id column names a known account with a usable opening balance."""
    return (F.col(c).isNotNull() & F.col(f"{c}_known") & F.col(f"{c}_open").isNotNull()
            & (F.col(f"{c}_open") >= 0))


def payment_legs(valid: DataFrame, ts: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Debit leg (checked) then credit leg for each valid payment, with the columns ``keep``."""
    same = F.col("from_account_id") == F.col("to_account_id")
    legs = F.array(
        leg_struct(F.col("from_account_id"), 0, -F.col("amount"), True, F.col("from_account_id_open"), same),
        leg_struct(F.col("to_account_id"), 1, F.col("amount"), False, F.col("to_account_id_open"), same),
    )
    return valid.select("id", F.col(ts).alias("ts"), "amount", *keep, F.explode(legs).alias("l")).select(
        "id", "ts", "amount", *keep, "l.*")


#: A leg on its way to a decision.  ``least`` is the balance that a checked leg
#: needs, ``shift`` what decided payments moved since the open leg before it.  The
#: row without an id closes a slice whose last account goes on in the next one.
_OPEN_LEG = ("slice int, account_id long, ts timestamp_ntz, id long, leg int, delta long, least long, opening long, "
             "shift long, accepted boolean, span struct<low: long, high: long, down: long, up: long>")
#: Above any balance in cents, with room to add to it.
_NO_LIMIT = 1 << 61


def scan_slice(legs: pa.Table, starts: dict[int, tuple[int, int, int]]) -> pa.Table:
    """Decide the legs of one slice as far as the balance bounds allow.

    ``starts`` has (account, low, high) for slices that begin inside an account.
    Returns the decided checked legs, and the legs still needed: open checked
    ones, the credits before them, and the closing row with its balance bounds.
    """
    legs = legs.combine_chunks().sort_by([(c, "ascending") for c in ("account_id", "ts", "id", "leg")])
    begun = starts.get(legs["slice"][0].as_py())
    columns = (legs[c].to_pylist() for c in ("account_id", "id", "delta", "least", "opening", "shift", "accepted"))
    kept: list[tuple] = []  # (row, shift, accepted, span)
    credits: list[tuple] = []  # open credits that no open check follows yet
    current = None
    for row, (account, request, delta, least, opening, shift, known) in enumerate(zip(*columns)):
        if account != current:
            current, credits, folded, down, up = account, [], 0, 0, 0
            low, high = begun[1:] if begun and begun[0] == account else (opening, opening)
        if known is None and least is not None:
            known = True if low + shift >= least else False if high + shift < least else None
            if known is not None:
                kept.append((row, 0, known, None))
        moved = shift + (delta if known else 0)
        if known is not None or request is None:
            low, high, folded, down, up = max(low + moved, 0), high + moved, folded + moved, down + moved, up + moved
            if request is None:
                kept += [*credits, (row, folded, None, {"low": low, "high": high, "down": down, "up": up})]
            continue
        low, high, down, up = max(low + shift, 0), high + shift, down + shift, up + shift
        credits.append((row, folded + shift, None, None))
        folded = 0
        if least is None:
            high, up = high + delta, up + delta
        else:
            low, high, down = max(min(low, least + delta), 0), max(high + delta, least - 1), down + delta
            kept += credits
            credits = []
    rows, shifts, accepted, spans = zip(*kept) if kept else ((), (), (), ())
    out = legs.take(pa.array(rows, pa.int64()))
    for name, values in (("shift", shifts), ("accepted", accepted), ("span", spans)):
        at = out.schema.get_field_index(name)
        out = out.set_column(at, name, pa.array(values, out.schema.field(at).type))
    return out


def _carry_over(ends: list, starts: dict[int, tuple[int, int, int]], following: dict[int, int]) -> None:
    """Tighten the bounds at slice starts from the closing rows before them."""
    for end in sorted(ends, key=lambda e: e["slice"]):
        account, (low, high, down, up) = end["account_id"], end["span"]
        begun = starts.get(end["slice"])
        if begun and begun[0] == account:  # one account fills the slice
            low, high = max(low, begun[1] + down), min(high, begun[2] + up)
        after = following[end["slice"]]
        starts[after] = (account, max(starts[after][1], low), min(starts[after][2], high))


def _sure_debits(sliced: DataFrame) -> DataFrame:
    """The legs that can move money or fail, in cents, with ``accepted`` set where
    the opening balance covers a checked leg and all checked ones before it."""
    # a request that stays on one account moves nothing; only its check counts
    delta = F.when(F.col("self_pair"), 0).otherwise(F.col("delta") * 100).cast("long")
    needed = F.when(F.col("self_pair") & (F.col("leg") == 1), 0).otherwise(F.greatest(-F.col("delta"), F.lit(0)))
    least = F.col("least") if "least" in sliced.columns else needed
    moving = sliced.where("is_check OR NOT self_pair").select(
        "_slice", "account_id", "ts", "id", "leg", delta.alias("delta"),
        F.when(F.col("is_check"), least * 100).cast("long").alias("least"), (F.col("opening") * 100).cast("long").alias("opening"))
    checked = F.when(F.col("least").isNotNull(), F.col("delta")).otherwise(0)
    spent = prior_sum_of_slices(moving, "account_id", ORDER, checked, "_spent", keep_slice=True)
    sure = (F.col("least") <= 0) | (F.col("opening") + F.col("_spent") >= F.col("least"))
    return spent.withColumn("accepted", F.when(sure, True)).drop("_spent")


def decide(spark: SparkSession, sliced: DataFrame, slice_rows: int = SLICE_ROWS) -> Decided:
    """The requests that a serial pass in (ts, id, leg) order would refuse.

    ``sliced`` holds legs as for ``settle``, in ``range_slices`` of account and
    order.  A column ``least`` may give the balance that a checked leg needs,
    where that is not just its own amount.

    A round passes once over the legs still open, and writes what it decided to
    the shared checkpoint folder.  Only one closing row per slice comes to
    Spark's driver.
    """
    marked = _sure_debits(sliced)
    short = marked.where("least IS NOT NULL AND accepted IS NULL").select("account_id").distinct()
    contested = cut_lineage(marked.groupBy("account_id", "_slice").count().join(short, "account_id"))
    rows = contested.agg(F.sum("count")).first()[0]
    if not rows:
        return Decided(spark.createDataFrame([], "id long"))
    sure = marked.where("accepted").select("id", "accepted")
    held = marked.drop("accepted").join(contested, ["account_id", "_slice"], "left_semi").drop("_slice").join(sure, "id", "left")
    least_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = range_slices(held, ["account_id", *ORDER], max(least_slices, -(-rows // slice_rows)))
    edges = held.groupBy("_slice").agg(
        F.min("account_id").alias("first"), F.max("account_id").alias("last"),
        F.max_by("opening", "account_id").alias("opening")).orderBy("_slice").collect()
    following = {a["_slice"]: b["_slice"] for a, b in zip(edges, edges[1:]) if a["last"] == b["first"]}
    starts = {b["_slice"]: (b["first"], 0, _NO_LIMIT) for b in edges if b["_slice"] in following.values()}
    closing = [(e["_slice"], e["last"], None, None, None, 0, None, e["opening"], 0, None, None)
               for e in edges if e["_slice"] in following]
    waiting = held.select(
        F.col("_slice").alias("slice"), "account_id", "ts", "id", "leg", "delta", "least", "opening",
        F.lit(0).cast("long").alias("shift"), "accepted",
        F.lit(None).cast("struct<low: long, high: long, down: long, up: long>").alias("span"),
    ).unionByName(spark.createDataFrame(closing, _OPEN_LEG))
    work = scratch_path(spark, "settlement")
    rounds = 0
    while True:
        rounds += 1
        waiting.groupBy("slice").applyInArrow(lambda part: scan_slice(part, starts), _OPEN_LEG) \
            .write.parquet(f"{work}/{rounds}")
        found = spark.read.schema(_OPEN_LEG).parquet(f"{work}/{rounds}")
        still_open = found.where("accepted IS NULL")
        if still_open.where("id IS NOT NULL AND least IS NOT NULL").isEmpty():
            break
        _carry_over(still_open.where("id IS NULL").select("slice", "account_id", "span").collect(), starts, following)
        decided = found.where("accepted IS NOT NULL").select("id", "accepted")
        waiting = still_open.drop("accepted").join(decided, "id", "left").select(*found.columns)
    refused = spark.read.schema(_OPEN_LEG).parquet(f"{work}/*").where("NOT accepted").select("id")
    return Decided(refused, rounds, rows, len(edges))


def with_balances(sliced: DataFrame, order: list[str]) -> DataFrame:
    """Legs with ``accepted``, in ``range_slices`` of account and ``order``, with the
    account's balance ``before`` and ``after`` each of them."""
    moved = F.when(F.col("accepted"), F.col("delta")).otherwise(F.lit(Decimal(0)))
    before = (F.col("opening") + F.col("_prior")).cast(BALANCE)
    return (
        prior_sum_of_slices(sliced, "account_id", order, moved, "_prior")
        .withColumn("before", before)
        .withColumn("after", F.when(F.col("accepted"), (F.col("before") + F.col("delta")).cast(BALANCE))
                    .otherwise(F.col("before")))
        .drop("_prior"))


def with_verdicts(sliced: DataFrame, refused: DataFrame) -> DataFrame:
    """Legs in ``range_slices`` of account and ``ORDER`` with ``accepted``: whether their
    request is not among the ids of ``refused``.

    Only the places of the legs are shuffled by id.  Those of refused legs come back as
    marks beside the legs, in the partitions that running balances need anyway.
    """
    marks = sliced.select("_slice", "account_id", *ORDER).join(refused, "id", "left_semi")
    both = sliced.withColumn("_mark", F.lit(False)).unionByName(marks.withColumn("_mark", F.lit(True)), allowMissingColumns=True)
    same_place = Window.partitionBy("_slice", "account_id").orderBy(*ORDER).rangeBetween(Window.currentRow, Window.currentRow)
    return both.withColumn("accepted", ~F.max("_mark").over(same_place)).where("NOT _mark").drop("_mark")


def without_balances(sliced: DataFrame, refused: DataFrame) -> DataFrame:
    """Legs with ``accepted``, for sums that need no running balance: only the columns
    that a caller uses are shuffled, and no leg is written again."""
    marks = refused.select("id").distinct().withColumn("_refused", F.lit(True))
    return sliced.join(marks, "id", "left").withColumn("accepted", F.col("_refused").isNull()).drop("_refused")


def settle(spark: SparkSession, legs: DataFrame, reason: str, slice_rows: int = SLICE_ROWS, balances: bool = True) -> Settlement:
    """Serial-equivalent decisions for ``legs``.

    ``legs`` has id, ts, amount, account_id, leg, delta, is_check, self_pair,
    opening.  Legs are applied in (ts, id, leg) order.  Each request has one
    checked leg; it is rejected with ``reason`` when that leg would leave its
    account below zero.  ``self_pair`` marks the two legs of a request that
    stays on one account.  ``slice_rows`` bounds what one Python task scans.
    Without ``balances`` the legs lack ``before`` and ``after``.
    """
    sliced = range_slices(legs, ["account_id", *ORDER])
    decided = decide(spark, sliced, slice_rows)
    final = with_balances(with_verdicts(sliced, decided.refused), ORDER) if balances else without_balances(sliced, decided.refused)
    decisions = final.where("is_check").select(
        "id", "accepted", F.when(~F.col("accepted"), F.lit(reason)).cast("string").alias("reason"))
    return Settlement(decisions, final, decided)


def invalid_decisions(invalid: DataFrame) -> DataFrame:
    return invalid.select("id", F.lit(False).alias("accepted"), F.lit(INVALID).alias("reason"))


def check_payments(requests: DataFrame, accounts: DataFrame, ts: str = "date") -> DataFrame:
    """``requests`` with their accounts' opening balances and ``_valid``.

    A request is invalid when its time or amount is missing, its amount is
    negative, or either account is missing, unknown, or opens with a null or
    negative balance.
    """
    cols = ["from_account_id", "to_account_id"]
    ok = (F.col(ts).isNotNull() & F.col("amount").isNotNull() & (F.col("amount") >= 0)
          & usable_account("from_account_id") & usable_account("to_account_id"))
    return with_openings(requests.select("id", ts, "amount", *cols), accounts, cols).withColumn(
        "_valid", F.coalesce(ok, F.lit(False)))


def screen_payment_requests(spark: SparkSession, requests: DataFrame, accounts: DataFrame,
                            ts: str = "date", balances: bool = True) -> Settlement:
    """Decide payments in (ts, id) order against opening balances.

    ``requests`` must hold one row per id; see ``check_payments`` for those that
    are invalid, and ``settle`` for ``balances``.
    """
    r = write_once(check_payments(requests, accounts, ts), "checked")
    s = settle(spark, payment_legs(r.filter("_valid"), ts), INSUFFICIENT, balances=balances)
    return Settlement(s.decisions.unionByName(invalid_decisions(r.filter(~F.col("_valid")))), s.legs, s.work)


def posted_balances(accounts: DataFrame, legs: DataFrame) -> DataFrame:
    """Accounts with their balance after every accepted leg: (id, balance)."""
    moved = (
        legs.filter("accepted").groupBy("account_id").agg(F.sum("delta").alias("_moved"))
        .withColumnRenamed("account_id", "id")
    )
    return accounts.select("id", "balance").join(moved, "id", "left").select(
        "id", (F.col("balance") + F.coalesce(F.col("_moved"), F.lit(Decimal(0)))).cast(BALANCE).alias("balance"))


def monthly_statements(legs: DataFrame) -> DataFrame:
    """Per account and month with accepted legs: the balance before the first, money
    received and sent, and the balance after the last.

    Balances run over an account's months, not over its legs.
    """
    money = lambda side: F.sum(F.greatest(side, F.lit(0))).cast("decimal(22,2)")
    months = legs.where("accepted").groupBy("account_id", F.trunc("ts", "month").alias("month")).agg(
        F.max("opening").alias("_first"), money(F.col("delta")).alias("received"), money(-F.col("delta")).alias("sent"))
    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.col("received") - F.col("sent")
    return months.withColumn("opening", (F.col("_first") + F.coalesce(F.sum(moved).over(earlier), F.lit(Decimal(0)))).cast(BALANCE)).select(
        "account_id", "month", "opening", "received", "sent", (F.col("opening") + moved).cast(BALANCE).alias("closing"))


def history_rows(legs: DataFrame, start: int = 1, changed_only: bool = True, order: list[str] = ORDER) -> DataFrame:
    """One history row per accepted leg, numbered from ``start`` in posting
    ``order`` (ts, request id, leg).  With ``changed_only`` (the default) a leg
    that leaves the balance as it was (a zero amount) logs nothing;
    otherwise every accepted leg logs its balance."""
    logged = F.col("accepted") & (F.col("delta") != 0) if changed_only else F.col("accepted")
    kept = dict.fromkeys(["account_id", "after", "ts", *order])
    numbered = number_rows(legs.filter(logged).select(*kept), order, "_pos", start)
    return numbered.select(
        F.col("_pos").alias("id"), "account_id", F.col("after").alias("balance"), F.col("ts").alias("timestamp"))


def flows(accounts: DataFrame, legs: DataFrame, history: DataFrame) -> DataFrame:
    """Per account: opening, sent, received, closing, last logged balance
    and whether they agree."""
    zero = F.lit(Decimal(0))
    acc = legs.filter("accepted").groupBy("account_id").agg(
        F.sum(F.when(F.col("delta") < 0, -F.col("delta"))).alias("_sent"),
        F.sum(F.when(F.col("delta") > 0, F.col("delta"))).alias("_received"))
    last = history.groupBy("account_id").agg(F.max_by("balance", "id").alias("last_logged"))
    out = (
        accounts.select(F.col("id").alias("account_id"), F.col("balance").alias("opening"))
        .join(acc, "account_id", "left").join(last, "account_id", "left")
        .withColumn("sent", F.coalesce("_sent", zero).cast(T.DecimalType(22, 2)))
        .withColumn("received", F.coalesce("_received", zero).cast(T.DecimalType(22, 2)))
        .withColumn("closing", (F.col("opening") - F.col("sent") + F.col("received")).cast(BALANCE))
    )
    return out.select(
        "account_id", "opening", "sent", "received", "closing", F.col("last_logged").cast(BALANCE).alias("last_logged"),
        (F.col("last_logged").isNull() | (F.col("last_logged") == F.col("closing"))).alias("matches"))


# ---------------------------------------------------------------- the same result in DuckDB SQL
#
# The serial definition itself: a recursive query that carries every
# account's balance in a map and decides one request per step, in (date,
# id) order.  It states what screening must return; it is not how the job
# runs.

def _serial_steps(order: str) -> str:
    """The recursive steps, requests taken in (``order``, id) order."""
    return """
WITH RECURSIVE
req AS (
  SELECT id, arg_min(date, received_at) AS date, arg_min(amount, received_at) AS amount,
         arg_min(from_account_id, received_at) AS f, arg_min(to_account_id, received_at) AS t,
         min(received_at) AS received_at
  FROM payment_requests GROUP BY id),
chk AS (
  SELECT r.*, (r.date IS NOT NULL AND r.amount IS NOT NULL AND r.amount >= 0 AND r.f IS NOT NULL AND r.t IS NOT NULL
               AND fa.balance IS NOT NULL AND fa.balance >= 0 AND ta.balance IS NOT NULL AND ta.balance >= 0) AS ok
  FROM req r LEFT JOIN accounts fa ON fa.id = r.f LEFT JOIN accounts ta ON ta.id = r.t),
ord AS (SELECT id, date, amount::DECIMAL(23,2) AS amount, f, t, row_number() OVER (ORDER BY {order}, id) AS rn
        FROM chk WHERE ok),
steps(rn, bal, id, accepted, date, amount, f, t, f_after, t_after) AS (
  SELECT 0::BIGINT, (SELECT MAP(list(id), list(balance::DECIMAL(23,2))) FROM accounts
                     WHERE balance IS NOT NULL AND balance >= 0), NULL::BIGINT, NULL::BOOLEAN,
         NULL::TIMESTAMP, NULL::DECIMAL(23,2), NULL::BIGINT, NULL::BIGINT, NULL::DECIMAL(23,2), NULL::DECIMAL(23,2)
  UNION ALL
  SELECT o.rn,
         CASE WHEN s.bal[o.f] >= o.amount
              THEN map_concat(map_concat(s.bal, MAP([o.f], [(s.bal[o.f] - o.amount)::DECIMAL(23,2)])),
                              MAP([o.t], [((CASE WHEN o.t = o.f THEN s.bal[o.f] - o.amount ELSE s.bal[o.t] END)
                                           + o.amount)::DECIMAL(23,2)]))
              ELSE s.bal END,
         o.id, s.bal[o.f] >= o.amount, o.date, o.amount, o.f, o.t,
         (s.bal[o.f] - o.amount)::DECIMAL(23,2),
         ((CASE WHEN o.t = o.f THEN s.bal[o.f] - o.amount ELSE s.bal[o.t] END) + o.amount)::DECIMAL(23,2)
  FROM steps s JOIN ord o ON o.rn = s.rn + 1)
""".replace("{order}", order)


_SERIAL_STEPS = _serial_steps("date")

SCREEN_PAYMENTS_SQL = _SERIAL_STEPS + """
SELECT id, accepted, CASE WHEN accepted THEN NULL ELSE 'Insufficient balance' END AS reason FROM steps WHERE rn > 0
UNION ALL
SELECT id, false, 'Invalid' FROM chk WHERE NOT ok
"""

POST_PAYMENTS_SQL = _SERIAL_STEPS + """,
last AS (SELECT bal FROM steps ORDER BY rn DESC LIMIT 1)
SELECT a.id, (CASE WHEN a.balance IS NULL THEN NULL WHEN map_contains(l.bal, a.id) THEN l.bal[a.id]
                   ELSE a.balance END)::DECIMAL(23,2) AS balance
FROM accounts a, last l
"""

BALANCE_HISTORY_SQL = _SERIAL_STEPS + """,
logged AS (SELECT rn, 0 AS leg, f AS account_id, f_after AS balance, date FROM steps
           WHERE rn > 0 AND accepted AND amount <> 0
           UNION ALL
           SELECT rn, 1, t, t_after, date FROM steps WHERE rn > 0 AND accepted AND amount <> 0)
SELECT (row_number() OVER (ORDER BY rn, leg))::BIGINT AS id, account_id, balance, date AS timestamp FROM logged
"""

STREAM_POST_PAYMENTS_SQL = _serial_steps("received_at") + """
SELECT id, accepted, CASE WHEN accepted THEN NULL ELSE 'Insufficient balance' END AS reason FROM steps WHERE rn > 0
UNION ALL
SELECT id, false, 'Invalid' FROM chk WHERE NOT ok
"""
