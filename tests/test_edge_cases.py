"""Hand-made inputs with the corner cases of each operator."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from martflow.operators import games, joins, quality, retail, words
from martflow.sources import delimited
from martflow.sources.keyvalue import read_lines, write_key_value

ORDER_SCHEMA = ("row_id bigint, order_id string, order_date string, ship_date string, customer_id string, "
                "customer_name string, state string, product_id string, category string, sales string, "
                "quantity string, profit string")


def lines_df(spark, texts):
    return spark.createDataFrame([(f"f{i % 2}.txt", i, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no int, line string")


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA).repartition(3)


def test_raw_and_clean_word_counts(spark):
    df = lines_df(spark, ["Red red, RED!", "", "\te-mail -- été  "])
    raw = dict(words.word_count(df, normalize=False).collect())
    assert raw == {"Red": 1, "red,": 1, "RED!": 1, "e-mail": 1, "--": 1, "été": 1}
    clean = dict(words.word_count(df).collect())
    assert clean == {"red": 3, "email": 1, "t": 1}
    assert dict(words.word_count(df, min_count=2).collect()) == {"red": 3}


def test_token_positions_skip_indentation(spark):
    df = lines_df(spark, ["  a b", "", "c d\x0be"])
    got = sorted((r.line_no, r.pos, r.word) for r in words.tokenize_text(df).collect())
    # A no-break space is an ordinary character; vertical tab separates tokens.
    assert got == [(0, 0, "a"), (0, 1, "b"), (2, 0, "c d"), (2, 1, "e")]
    norm = sorted((r.pos, r.word) for r in words.normalize_tokens(words.tokenize_text(lines_df(spark, ["x -- y"]))).collect())
    assert norm == [(0, "x"), (2, "y")]


def test_profit_validation_and_two_ids_one_name(spark):
    rows = [(1, "o1", "1/2/21", "1/3/21", "a", "Ann", "S", "p1", "C", "10", "1", "5"),
            (2, "o1", "1/2/21", "1/3/21", "b", "Ann", "S", "p1", "C", " 2.5 ", "2", "n/a"),
            (3, "o2", "1/2/21", "1/3/21", "b", "Ann", "S", "p2", "C", "1,204.50", "x", "-7.25"),
            (4, "o2", "1/2/21", "1/3/21", "c", None, "S", "p2", "C", "#N/A", "3", "+1.")]
    df = orders_df(spark, rows)
    assert dict(retail.profit_by_customer(df).collect()) == {"a": 5.0, "b": -7.25}
    assert dict(retail.sales_by_customer_name(df).collect()) == {"Ann": 12.5}
    assert [r.customer_name for r in retail.distinct_customers(df).collect()] == ["Ann"]
    rejects = sorted((r.row_id, r.column_name) for r in quality.rejected_rows(df).collect())
    assert rejects == [(2, "profit"), (3, "quantity"), (3, "sales"), (4, "profit"), (4, "sales")]


def test_basket_stats_count_products_once(spark):
    rows = [(i, "o1", "1/2/21", "1/3/21", "a", "Ann", "S", p, "C", "1", q, "0")
            for i, (p, q) in enumerate([("p1", "2"), ("p1", "3"), ("p2", "1"), ("p3", "bad")])]
    got = retail.order_basket_stats(orders_df(spark, rows)).collect()
    assert [(r.order_id, r.distinct_products, r.total_quantity) for r in got] == [("o1", 2, 6)]


def test_grouping_sets_equal_their_parts(spark, small_dir):
    from martflow.sources.tables import read_table

    ol = read_table(spark, small_dir, "order_lines")
    sets = retail.sales_grouping_sets(ol)
    state = sets.where("grain = 'DateState'").select("order_date", "state", "total_sales")
    assert state.exceptAll(retail.sales_by_date_state(ol)).count() == 0
    assert retail.sales_by_date_state(ol).exceptAll(state).count() == 0
    order = sets.where("grain = 'Order'").select("order_id", "distinct_products", "total_quantity")
    valid_sales = ol.where("sales is not null and trim(sales) rlike '^[+-]?[0-9]+(\\\\.[0-9]+)?$'")
    assert order.exceptAll(retail.order_basket_stats(valid_sales)).count() == 0


def test_joins_key_choice_and_many_to_many(spark):
    customers = spark.createDataFrame([(1, "Customer#1"), (2, "Customer#2")], "customer_key bigint, name string")
    orders = spark.createDataFrame([(1, 2, Decimal("3.00"), " c1 "), (5, 9, Decimal("1.00"), "lost")],
                                   "order_key bigint, customer_key bigint, total_price decimal(12,2), comment string")
    assert joins.join_on_first_field(customers, orders).collect()[0] == ("Customer#1", " c1 ")
    assert joins.join_customer_orders(customers, orders).collect()[0] == ("Customer#2", " c1 ")
    two = customers.unionByName(spark.createDataFrame([(1, "Customer#1b")], "customer_key bigint, name string"))
    many = spark.createDataFrame([(i, 1, Decimal("1.00"), f"x{i}") for i in range(3)] + [(7, 42, Decimal("1"), "u")],
                                 "order_key bigint, customer_key bigint, total_price decimal(12,2), comment string")
    assert joins.join_customer_orders(two, many).count() == 6
    assert dict(joins.join_total_by_customer(two, many).collect()) == {"Customer#1": 3.0, "Customer#1b": 3.0}


def test_player_stats_and_periods(spark):
    sessions = spark.createDataFrame([(1, "p", 1, 10.0, 2), (2, "p", 2, 20.0, 5), (2, "p", 2, 20.0, 5),
                                      (3, "q", None, None, None)],
                                     "session_id bigint, player_id string, n_purchases int, session_minutes double, n_games int")
    got = {r.player_id: tuple(r)[1:] for r in games.player_session_stats(sessions).collect()}
    assert got == {"p": (3, 15.0, 3.5), "q": (0, None, None)}
    ev = spark.createDataFrame([("e1", "pre", 2), ("e1", "post", 3), ("e1", "post", None), ("e2", "PRE", 9),
                                ("e2", " pendant", 1), ("e2", None, 4)],
                               "event_id string, period string, n_purchases int")
    got = {r.event_id: tuple(r)[1:] for r in games.event_purchases_by_period(ev).collect()}
    assert got == {"e1": (2, 0, 3), "e2": (0, 0, 0)}


def test_win_rate_mean_is_unweighted(spark):
    cs = spark.createDataFrame([("Korvo", "S1", 0.25, 4), ("Korvo", "S1", 0.75, 40), ("Korvo ", "S1", None, None)],
                               "character_name string, season string, win_rate double, n_matches int")
    got = {(r.character_name, r.season): r.avg_win_rate for r in games.win_rate_by_character_season(cs).collect()}
    assert got == {("Korvo", "S1"): 0.5, ("Korvo ", "S1"): None}


def test_sink_writes_tabs_and_refuses_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([("k1", Decimal("-1.5")), ("k2", Decimal("12"))], "k string, v decimal(18,4)")
    prefix = os.path.join(scratch_dir, "out-")
    folder = write_key_value(df, "k", "v", prefix, epoch=1700000000, order_by=["k"])
    assert folder.endswith("out-1700000000")
    assert [r.line for r in read_lines(spark, folder).collect()] == ["k1\t-1.5000", "k2\t12.0000"]
    with pytest.raises(FileExistsError):
        write_key_value(df, "k", "v", prefix, epoch=1700000000)
    keys_only = write_key_value(df, "k", None, prefix, epoch=1700000001)
    assert sorted(r.line for r in read_lines(spark, keys_only).collect()) == ["k1", "k2"]


def test_readers_keep_spaces_quotes_and_headers(spark, scratch_dir):
    # Made-up export files for the test: two files, each with its own header line.
    header = ",".join(["row_id"] + [f"f{i}" for i in range(1, 21)])
    fields = ["1", "o", "1/1/21", "1/2/21", "m", "c", "Ann O'Neil ", "s", "x", "y", "st", "1", "r", "p", "cat",
              "sub", '"Desk, ""big"""', "1", "1", "0", "0"]
    os.makedirs(os.path.join(scratch_dir, "csv"))
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(scratch_dir, "csv", name), "w") as f:
            f.write(header + "\n" + ",".join(fields) + "\n")
    got = delimited.scan_csv(spark, os.path.join(scratch_dir, "csv")).collect()
    assert len(got) == 2 and got[0].customer_name == "Ann O'Neil " and got[0].product_name == 'Desk, "big"'
    shifted = delimited.scan_csv(spark, os.path.join(scratch_dir, "csv"), quote="").collect()
    assert shifted[0].product_name == '"Desk'
    os.makedirs(os.path.join(scratch_dir, "tbl"))
    with open(os.path.join(scratch_dir, "tbl", "c.tbl"), "w") as f:
        f.write("7|Customer#000000007|  addr |3|11-222|-1.50|RETAIL| spaced comment |\n")
        f.write("8|Customer#000000008|a|4|11-223|2.00|BUILDING||\n")
    rows = delimited.scan_tbl(spark, os.path.join(scratch_dir, "tbl")).orderBy("customer_key").collect()
    assert rows[0].comment == " spaced comment " and rows[0].address == "  addr " and rows[1].comment == ""
    assert rows[0].balance == Decimal("-1.50")


def test_datamart_reader_fails_on_malformed_line(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "dm"))
    with open(os.path.join(scratch_dir, "dm", "x.csv"), "w") as f:
        f.write('1,"Korvo, the ",S1,0.5\n2,korvo,S1,\n3,short,S2\n')
    with pytest.raises(Exception):
        delimited.scan_datamart_csv(spark, os.path.join(scratch_dir, "dm")).collect()


@pytest.mark.parametrize("line", ["3,short,S2", "", "4,x,S3,high"])
def test_datamart_reader_checks_lines_whatever_is_read(spark, scratch_dir, line):
    with open(os.path.join(scratch_dir, "x.csv"), "w") as f:
        f.write(f"1,korvo,S1,0.5\n{line}\n2,korvo,S1,\n")
    rows = delimited.scan_datamart_csv(spark, scratch_dir)
    for read in (rows.count, rows.select("season").collect, rows.collect, rows.groupBy("season").count().collect):
        with pytest.raises(Exception, match="malformed"):
            read()


def test_pipe_reader_count_fails_on_a_short_line(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "c.tbl"), "w") as f:
        f.write("7|Customer#7|a|3|p|-1.50|RETAIL|c|\n9|Customer#9|a|3|\n")
    with pytest.raises(Exception, match="malformed"):
        delimited.scan_tbl(spark, scratch_dir).count()


def test_strict_readers_can_drop_instead_of_failing(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "dm"))
    with open(os.path.join(scratch_dir, "dm", "x.csv"), "w") as f:
        f.write('1,"Korvo, the ",S1,0.5\n2,korvo,S1,\n3,short,S2\n4,x,S3,high\n')
    got = sorted(tuple(r) for r in delimited.scan_datamart_csv(spark, os.path.join(scratch_dir, "dm"), "drop").collect())
    assert got == [(1, "Korvo, the ", "S1", 0.5), (2, "korvo", "S1", None)]
    os.makedirs(os.path.join(scratch_dir, "tbl"))
    with open(os.path.join(scratch_dir, "tbl", "c.tbl"), "w") as f:
        f.write("7|Customer#7|a|3|p|-1.50|RETAIL|c|\n8|Customer#8|a|x|p|2.00|RETAIL|c|\n9|Customer#9|a|3|\n")
    with pytest.raises(Exception):
        delimited.scan_tbl(spark, os.path.join(scratch_dir, "tbl")).collect()
    kept = delimited.scan_tbl(spark, os.path.join(scratch_dir, "tbl"), on_error="drop").collect()
    assert [r.customer_key for r in kept] == [7]


def test_date_layout_parameter(spark):
    rows = [(1, "o1", "2021-10-01", "2021-10-01", "a", "A", "S", "p", "C", "1", "1", "1"),
            (2, "o2", "10/1/21", "10/1/21", "a", "A", "S", "p", "C", "1", "1", "1")]
    got = quality.normalize_dates(orders_df(spark, rows), "order_date", layout="yyyy-MM-dd").collect()
    assert [(r.row_id, r.iso_text) for r in got] == [(1, "2021-10-01")]


def test_latin1_export_reads_intact_with_its_encoding(spark, scratch_dir):
    # Made-up export line for the test, encoded as Latin-1.
    header = ",".join(["row_id"] + [f"f{i}" for i in range(1, 21)])
    fields = ["1", "o", "1/1/21", "1/2/21", "m", "c", "Zoë Müller", "s", "x", "y", "st", "1", "r", "p", "cat",
              "sub", "n", "1", "1", "0", "0"]
    os.makedirs(os.path.join(scratch_dir, "latin"))
    with open(os.path.join(scratch_dir, "latin", "a.csv"), "w", encoding="latin-1") as f:
        f.write(header + "\n" + ",".join(fields) + "\n")
    got = delimited.scan_csv(spark, os.path.join(scratch_dir, "latin"), encoding="ISO-8859-1").collect()
    assert got[0].customer_name == "Zoë Müller"
    garbled = delimited.scan_csv(spark, os.path.join(scratch_dir, "latin")).collect()
    assert garbled[0].customer_name != "Zoë Müller"


def test_csv_reader_keeps_drops_or_fails_malformed_lines(spark, scratch_dir):
    # Made-up export for the test: one good line, one with a text row id, one short line.
    header = ",".join(["row_id"] + [f"f{i}" for i in range(1, 21)])
    good = ",".join(["1"] + ["x"] * 20)
    bad_id = ",".join(["one"] + ["x"] * 20)
    short = "3,x,x"
    os.makedirs(os.path.join(scratch_dir, "csv"))
    with open(os.path.join(scratch_dir, "csv", "a.csv"), "w") as f:
        f.write("\n".join([header, good, bad_id, short]) + "\n")
    folder = os.path.join(scratch_dir, "csv")
    kept = delimited.scan_csv(spark, folder).collect()
    assert len(kept) == 3 and kept[1].row_id is None and kept[2].ship_date is None
    assert [r.row_id for r in delimited.scan_csv(spark, folder, on_error="drop").collect()] == [1]
    for mode, rows in (("keep", 3), ("drop", 1)):
        read = delimited.scan_csv(spark, folder, on_error=mode)
        assert read.count() == len(read.select("order_id").collect()) == len(read.select("profit").collect()) == len(read.collect()) == rows
    for action in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("order_id").collect()):
        with pytest.raises(Exception, match="malformed order line"):
            action(delimited.scan_csv(spark, folder, on_error="fail"))


def test_large_valid_numbers_count_or_fail_but_never_vanish(spark):
    schema = "row_id long, customer_id string, order_id string, product_id string, quantity string, profit string"
    rows = [(1, "c", "o", "p", " 3000000000 ", "1.5"), (2, "c", "o", "q", "2", "n/a")]
    lines = spark.createDataFrame(rows, schema)
    assert retail.order_basket_stats(lines).collect() == [("o", 2, 3000000002)]
    assert quality.filter_valid_numbers(lines).collect() == [(1, "c", Decimal("1.5000"))]
    too_large = spark.createDataFrame([(3, "c", "o", "p", "1", "123456789012345.5")], schema)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        quality.filter_valid_numbers(too_large).collect()


def test_master_and_purchase_files_fail_on_a_bad_field_even_when_counted(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "a.tbl").write_text('1|7|O|10.50|2022-03-04|HIGH|c1|0| says "hi" |\n2|7|O|x|2022-03-04|LOW|c1|0||\n')
    read = {"folder": str(tmp_path / "orders"), "fields": delimited.TBL_ORDER_FIELDS}
    assert delimited.scan_tbl(spark, on_error="drop", **read).collect() == [
        (1, 7, "O", Decimal("10.50"), dt.date(2022, 3, 4), "HIGH", "c1", 0, ' says "hi" ')]
    with pytest.raises(Exception, match="malformed pipe line"):
        delimited.scan_tbl(spark, **read).count()
    (tmp_path / "purchases").mkdir()
    (tmp_path / "purchases" / "a.csv").write_text('2022-03-04,"a,b"," Gold ",1.5\n2022-03-04,p,"",\n2022-13-04,p,x,1\n')
    read = {"folder": str(tmp_path / "purchases"), "columns": delimited.PURCHASE_SCHEMA}
    day = dt.date(2022, 3, 4)
    assert delimited.scan_datamart_csv(spark, on_error="drop", **read).collect() == [
        (day, "a,b", " Gold ", Decimal("1.5000")), (day, "p", "", None)]
    with pytest.raises(Exception, match="malformed datamart line"):
        delimited.scan_datamart_csv(spark, **read).count()


def test_datamart_reports_from_files(spark, tiny_dir, scratch_dir):
    jobs = [("player_sessions", delimited.PLAYER_SESSION_SCHEMA, games.player_session_stats),
            ("event_purchases", delimited.EVENT_PURCHASE_SCHEMA, games.event_purchases_by_period)]
    for name, columns, report in jobs:
        table = spark.read.parquet(f"{tiny_dir}/{name}.parquet").select(*columns.names)
        folder = os.path.join(scratch_dir, name)
        table.write.csv(folder, nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        read = delimited.scan_datamart_csv(spark, folder, columns=columns)
        assert read.schema == columns
        assert read.exceptAll(table).count() == table.exceptAll(read).count() == 0
        assert report(read).count() == report(table).count() > 0


def test_order_lines_without_a_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "plain")
    spark.createDataFrame([("1" + "," * 20,), ("2" + "," * 20,)], "value string").coalesce(1).write.text(folder)
    assert [r.row_id for r in delimited.scan_csv(spark, folder, header=False).collect()] == [1, 2]
    assert [r.row_id for r in delimited.scan_csv(spark, folder).collect()] == [2]
