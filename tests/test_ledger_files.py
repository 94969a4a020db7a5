"""File layout, evidence files, new keys, closing a bank."""

from __future__ import annotations

import os
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators import changes as C
from ledgerframe.operators.evidence import evidence_path, read_evidence
from ledgerframe.plans import ledger_changes as LC
from ledgerframe.plans.ledger_load import flag_rows, ledger_tables, load_bank_tables, write_clustered_tables
from ledgerframe.plans.ledger_posting import run_post_payments
from ledgerframe.sources import LedgerTables
from ledgerframe.sources.writers import layout_report, write_clustered
from tests.compare import sorts_for_joins
from tests.conftest import data_root, duck_for


def test_layout_report_covers_every_clean_row(spark, odd_dir):
    report = write_clustered_tables(spark, odd_dir).collect()
    kept = {r.table: r.rows_kept for r in load_bank_tables(spark, odd_dir).collect()}
    assert all(r.ordered for r in report)
    assert {t: sum(r.rows for r in report if r.table == t) for t in ("transfers", "accounts", "users", "user_accounts")} == {
        t: kept[t] for t in ("transfers", "accounts", "users", "user_accounts")}
    assert all(str(r.first_date.year) == r.partition == str(r.last_date.year) for r in report if r.table == "transfers")


def test_layout_report_finds_files_out_of_order(spark, tmp_path):
    users = spark.range(1000).withColumn("name", F.lit("x"))
    write_clustered(users, "users", str(tmp_path / "good"))
    assert layout_report(spark, "users", str(tmp_path / "good")).collect() == [("all", 1000, 0, 999, True)]
    users.orderBy(F.desc("id")).coalesce(1).write.parquet(str(tmp_path / "falling"))
    # each file ascends, but all cover the same range
    users.repartition(3, F.col("id") % 3).sortWithinPartitions("id").write.parquet(str(tmp_path / "overlapping"))
    for name in ("falling", "overlapping"):
        assert not layout_report(spark, "users", str(tmp_path / name)).first().ordered


def test_evidence_is_known_by_its_path(spark, tmp_path):
    names = ["a b/c.pdf", "é.png", "_hidden", ".dot", "n/n/t", "100%+1", "x" * 700, "none", ""]
    rows = [(k, k if k % 2 else None, name, name[:9]) for k, name in enumerate(names)]
    df = spark.createDataFrame(rows, "id long, link long, name string, type string")
    for k, (path,) in enumerate(df.select(evidence_path(F.col("link"), F.col("id"), F.col("type"), F.col("name"))).collect()):
        file = tmp_path / path
        file.parent.mkdir(parents=True)
        file.write_bytes(bytes([k]) * k)
        assert quote_plus(names[k])[:200] in path
    got = read_evidence(spark, str(tmp_path)).collect()
    assert sorted((r.id, r.transaction_id, r.file_name, r.file_type, bytes(r.file)) for r in got) == [
        (*row, bytes([row[0]]) * row[0]) for row in rows]


def test_evidence_is_listed_by_tasks(spark, tmp_path):
    # made-up content; a file keeps its bytes whatever its name says of them
    for name in ("s1/none/1/tgz/na.gz", "s2/7/2/tpdf/nb", "s2/.part/3/tpdf/nc", "s2/_temporary/4/tpdf/nd"):
        file = tmp_path / name
        file.parent.mkdir(parents=True)
        file.write_bytes(b"made up")
    got = read_evidence(spark, f"file:{tmp_path}")
    assert got.inputFiles() == []  # nothing is listed before tasks run
    assert sorted(tuple(r) for r in got.collect()) == [(1, None, "a.gz", "gz", b"made up"), (2, 7, "b", "pdf", b"made up")]


def test_swapped_ids_keep_every_reference(spark):
    tables = {
        "users": spark.createDataFrame([(1, "b"), (2, "a"), (3, "a")], "id long, username string"),
        "user_accounts": spark.createDataFrame([(1, 10), (2, 20), (2, 21), (9, 90), (None, 0)], "user_id long, account_id long")}
    for t in ("fund_requests", "password_resets", "account_openings"):
        tables[t] = spark.createDataFrame([(1,)], "user_id long")
    numbers = C.natural_numbers(tables["users"], "username")
    assert sorted(numbers.collect()) == [(1, 3), (2, 1), (3, 2)]
    out, lost = C.renumber(tables, {"users": numbers})
    assert sorted(out["users"].collect()) == [(1, "a"), (2, "a"), (3, "b")]
    assert {(r.user_id, r.account_id) for r in out["user_accounts"].collect()} == {(3, 10), (1, 20), (1, 21), (None, 90), (None, 0)}
    assert lost.collect() == [("user_accounts", "user_id", 9, 1)]
    with pytest.raises(ValueError, match="one to one"):
        C.renumber(tables, {"users": numbers.withColumn("new", F.lit(1))})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_renumbered_ledger_joins_as_before(spark, folder, tmp_path):
    path, out = os.path.join(data_root(), folder), str(tmp_path / "out")
    report = LC.renumber_ledger(spark, path, out).collect()
    con = duck_for(path)
    for table, column, parent, order in [("user_accounts", "user_id", "users", "username"), ("accounts", "bank_id", "banks", "name"),
                                         ("attachments", "transaction_id", "transfers", "date"), ("account_openings", "bank_id", "banks", "name")]:
        want = con.execute(f"""WITH n AS (SELECT id, row_number() OVER (ORDER BY min({order}) NULLS LAST, id) AS new FROM {parent}
                               WHERE id IS NOT NULL GROUP BY id)
                               SELECT n.new, count(*) FROM {table} t JOIN n ON t.{column} = n.id GROUP BY 1""").fetchall()
        assert {(r.value, r.rows) for r in report if (r.table, r.column) == (table, column)} == set(want)
        assert spark.read.parquet(f"{out}/{table}.parquet").count() == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closing_records_match_what_was_removed(spark, folder, tmp_path):
    path, out = os.path.join(data_root(), folder), str(tmp_path / "out")
    got = {r.account_id: tuple(r)[1:] for r in LC.close_bank(spark, path, out).collect()}
    con = duck_for(path)
    want = con.execute("""
        WITH a AS (SELECT DISTINCT id FROM accounts WHERE bank_id = 1),
        touching AS (SELECT a.id AS account, t.id FROM transfers t JOIN a ON a.id IN (t.from_account_id, t.to_account_id))
        SELECT a.id, (SELECT count(*) FROM user_accounts u WHERE u.account_id = a.id),
               (SELECT count(*) FROM touching t WHERE t.account = a.id),
               (SELECT count(*) FROM attachments f WHERE f.transaction_id IN (SELECT t.id FROM touching t WHERE t.account = a.id))
        FROM a""").fetchall()
    assert {k: v[1:4] for k, v in got.items()} == {r[0]: r[1:] for r in want}
    posted = {r.id: r.balance for r in run_post_payments(spark, path).collect()}
    assert all(v[0] == posted[k] for k, v in got.items())
    assert spark.read.parquet(f"{out}/accounts.parquet").where("bank_id = 1").isEmpty()
    left = spark.read.parquet(f"{out}/balance_history.parquet")
    assert left.where(F.col("account_id").isin(*got)).isEmpty() and not left.isEmpty()


def test_broken_rules_are_found_without_sorting_whole_rows(spark):
    # made-up users, two with one name
    users = spark.createDataFrame([(k, "A", "B", 30, name, "made up") for k, name in enumerate(("a", "a", "b"))],
                                  "id long, first_name string, last_name string, age int, username string, password string")
    flagged = flag_rows({"users": users}, "users")
    assert not sorts_for_joins(flagged)
    assert {r.id: r["_rules"] for r in flagged.collect()} == {0: ["unique:username"], 1: ["unique:username"], 2: []}


def test_broken_rules_shuffle_whole_rows_once(spark, sf001_dir, capsys):
    flagged = flag_rows(ledger_tables(LedgerTables(spark, sf001_dir)), "transfers")
    flagged.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" in plan


def test_cascades_do_not_sort_the_tables(spark, sf001_dir):
    tables = ledger_tables(LedgerTables(spark, sf001_dir))
    c = C.delete_accounts(tables, [2])
    assert not any(sorts_for_joins(df) for part in (c.remaining, c.removed) for df in part.values())
