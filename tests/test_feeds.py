import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from postmart import schemas
from postmart.functions.dates import parse_feed_date
from postmart.plans.tables import TableStore
from postmart.sources import documents, drops, feeds, ingest, registry
from postmart.streaming import files as landing_files
from tests.conftest import rows

TS = dt.datetime

# Made-up feed lines and documents for the tests (names, e-mails and amounts are invented).
GOOD = ["TC0", "Pier & Gulls Zoë", "PA7", "3", "6.8999999999999995", "CHweb", "Zoë", "Ng", "zoe@example.test",
        "Perth", "2023-01-31"]


def line(file_name, line_no, **changes):
    values = dict(zip(schemas.CSV_FIELDS, GOOD))
    values.update(changes)
    return (file_name, line_no, *[values[c] for c in schemas.CSV_FIELDS])


def csv_lines(spark, data):
    return spark.createDataFrame(data, schemas.CSV_FEED_LINES)


def listing(spark, names):
    return spark.createDataFrame(
        [(f"{'csv' if n.endswith('.csv') else 'xml'}/{n}", n, n.rsplit(".", 1)[-1], 10, TS(2023, 2, 1, 1, i))
         for i, n in enumerate(names)], schemas.FEED_LISTING)


def test_csv_rules_and_whole_file_rejection(spark):
    data = [
        line("DailySales_20230131_1003.csv", 2),
        line("DailySales_20230131_1003.csv", 3, quantity="-2", created_date="2023-01-31 23:59:59"),
        line("DailySales_20230131_1004.csv", 2),
        line("DailySales_20230131_1004.csv", 3, quantity="three"),
    ]
    for i, (field, bad) in enumerate([("quantity", "2.5"), ("quantity", "1O"), ("quantity", ""),
                                      ("total_amount", "N/A"), ("total_amount", "12,40"), ("total_amount", ""),
                                      ("created_date", "2023-02-30")]):
        data.append(line(f"DailySales_2023020{i}_1003.csv", 2, **{field: bad}))
    lines = csv_lines(spark, data)
    names = sorted({d[0] for d in data}) + ["DailySales_20230201_1004.csv", ".keep"]
    lst = listing(spark, names)
    verdicts = {r.file_name: r for r in feeds.isolate_bad_files(lst, lines, spark.createDataFrame(
        [], schemas.XML_FEED_FILES)).collect()}
    assert verdicts["DailySales_20230131_1003.csv"].accepted
    assert not verdicts["DailySales_20230131_1004.csv"].accepted
    assert verdicts["DailySales_20230131_1004.csv"].bad_records == 1
    assert verdicts["DailySales_20230201_1004.csv"].record_count == 0    # header only
    assert verdicts["DailySales_20230201_1004.csv"].accepted
    assert ".keep" not in verdicts
    assert sum(1 for v in verdicts.values() if not v.accepted) == 8
    landed = feeds.landed_feed_sales(lst, lines, spark.createDataFrame([], schemas.XML_FEED_FILES), "csv")
    got = rows(landed.select("imported_file", "record_no", "reseller_id", "qty", "total_amount", "bought_date"))
    assert got == [("DailySales_20230131_1003.csv", 2, 1003, 3, Decimal("6.90"), dt.date(2023, 1, 31)),
                   ("DailySales_20230131_1003.csv", 3, 1003, -2, Decimal("6.90"), dt.date(2023, 1, 31))]


XML_TWO = """<?xml version="1.0" encoding="utf-8"?>
<transactions>
    <transaction date="20230131" reseller-id="1001">
        <transactionId>TX0</transactionId>
        <productName>Pasta &amp; Rice Spaghetti Perth </productName>
        <productID>PA9</productID>
        <qty>3</qty>
        <totalAmount>6.8999999999999995</totalAmount>
        <salesChannel>CHweb</salesChannel>
        <customer><firstname>Zoë</firstname><lastname>Ng</lastname><email /></customer>
        <dateCreated>20230131 10:11:12</dateCreated>
        <seriesCity>Perth</seriesCity>
    </transaction>
    <transaction date="20230131" reseller-id="1001">
        <transactionId>TX1</transactionId>
        <productName>Kraft Pier</productName>
        <productID></productID>
        <qty>1</qty>
        <totalAmount>2.5</totalAmount>
        <salesChannel>web</salesChannel>
        <dateCreated>20230130</dateCreated>
        <seriesCity>Perth</seriesCity>
    </transaction>
</transactions>"""


def xml_docs(spark):
    one = XML_TWO.split("    <transaction date", 2)
    single = one[0] + "    <transaction date" + one[1].rstrip() + "\n</transactions>"
    return spark.createDataFrame([
        ("rawDailySales_20233101_1001.xml", XML_TWO),
        ("rawDailySales_20230102_1001.xml", single),
        ("rawDailySales_20230202_1001.xml", '<?xml version="1.0" encoding="utf-8"?>\n<transactions></transactions>'),
        ("rawDailySales_20230302_1001.xml", XML_TWO[:600]),
        ("rawDailySales_20230402_1001.xml", XML_TWO.replace("<qty>1</qty>", "<qty>two</qty>")),
    ], schemas.XML_FEED_FILES)


def test_xml_records_zero_one_two_and_broken(spark):
    checked = {r.file_name: r for r in feeds.check_xml_documents(xml_docs(spark)).drop("records").collect()}
    assert checked["rawDailySales_20233101_1001.xml"].record_count == 2
    assert checked["rawDailySales_20230102_1001.xml"].record_count == 1
    assert checked["rawDailySales_20230202_1001.xml"].record_count == 0
    assert checked["rawDailySales_20230202_1001.xml"].accepted
    assert checked["rawDailySales_20230302_1001.xml"].record_count is None
    assert not checked["rawDailySales_20230302_1001.xml"].accepted
    assert checked["rawDailySales_20230402_1001.xml"].bad_records == 1
    docs = feeds.check_xml_documents(xml_docs(spark)).where("accepted")
    recs = {(r.imported_file, r.record_no): r for r in feeds.xml_records(docs).collect()}
    first = recs[("rawDailySales_20233101_1001.xml", 1)]
    assert first.product_name == "Pasta & Rice Spaghetti Perth " and first.customer_email is None
    assert first.customer_first_name == "Zoë" and first.total_amount == Decimal("6.90")
    assert first.bought_date == dt.date(2023, 1, 31) and first.reseller_id == 1001
    second = recs[("rawDailySales_20233101_1001.xml", 2)]
    assert second.product_id is None and second.customer_first_name is None
    assert len(recs) == 3


def test_json_documents_round_trip(spark):
    docs = feeds.check_xml_documents(xml_docs(spark)).where("accepted")
    out = documents.xml_documents_as_json(docs)
    data = {(r.imported_file, r.record_no): json.loads(r.data) for r in out.collect()}
    first = data[("rawDailySales_20233101_1001.xml", 1)]
    assert first["@reseller-id"] == "1001" and first["customer"] == {"firstname": "Zoë", "lastname": "Ng",
                                                                      "email": None}
    second = data[("rawDailySales_20233101_1001.xml", 2)]
    assert "customer" not in second and second["productID"] is None and "totalAmount" in second
    path = tempfile.mkdtemp(prefix="postmart-json-") + "/docs"
    documents.xml_to_json_lines(out, path)
    landed = documents.land_json_documents(spark, path, "2024-07-02 04:00:00")
    assert rows(landed.select("imported_file", "record_no", "data")) == rows(out)
    flat = documents.flatten_reseller_documents(landed)
    direct = feeds.xml_records(docs).withColumn("loaded_timestamp", F.lit("2024-07-02 04:00:00")
                                                .cast("timestamp_ntz")).select(*feeds.FEED_SALE_COLUMNS)
    assert rows(flat) == rows(direct)


def test_drop_folder_readers(spark):
    root = tempfile.mkdtemp(prefix="postmart-drop-")
    os.makedirs(f"{root}/csv")
    with open(f"{root}/csv/DailySales_20230131_1003.csv", "w", encoding="utf-8") as fh:
        fh.write(schemas.CSV_HEADER + "\n")
        fh.write('TC0,"Pier, ""Gulls""",,3,6.9,CHweb,Zoë,Ng,,Perth ,2023-01-31\r\n')
        fh.write("TC1,Kraft,PA1,1,2.5,web,A,B,a@b.test,Perth,2023-01-31 10:00:00\n")
    with open(f"{root}/csv/DailySales_20230201_1003.csv", "w", encoding="utf-8") as fh:
        fh.write(schemas.CSV_HEADER + "\n")
    open(f"{root}/csv/.keep", "w").close()
    open(f"{root}/csv/DailySales_20230202_1003.csv.partial", "w").write("junk")
    got = rows(drops.read_reseller_csv(spark, f"{root}/csv"))
    assert got == [
        ("DailySales_20230131_1003.csv", 2, "TC0", 'Pier, "Gulls"', "", "3", "6.9", "CHweb", "Zoë", "Ng", "",
         "Perth ", "2023-01-31"),
        ("DailySales_20230131_1003.csv", 3, "TC1", "Kraft", "PA1", "1", "2.5", "web", "A", "B", "a@b.test", "Perth",
         "2023-01-31 10:00:00")]
    names = {r.file_name for r in drops.list_drop(spark, f"{root}/csv").collect()}
    # Spark's file listing skips hidden files such as the '.keep' placeholder.
    assert names == {"DailySales_20230131_1003.csv", "DailySales_20230201_1003.csv",
                     "DailySales_20230202_1003.csv.partial"}
    os.makedirs(f"{root}/xml")
    with open(f"{root}/xml/rawDailySales_20233101_1001.xml", "w", encoding="utf-8") as fh:
        fh.write(XML_TWO)
    xml = drops.read_reseller_xml(spark, f"{root}/xml")
    assert feeds.xml_records(feeds.check_xml_documents(xml)).count() == 2


def test_registry_pending_and_update(spark):
    reg = spark.createDataFrame([
        ("a.xml", "xml", TS(2023, 1, 1), True, True),
        ("b..xml", "xml", TS(2023, 1, 1), True, True),
        ("c.xml", "xml", TS(2023, 1, 1), False, False),
    ], schemas.FILE_REGISTRY)
    lst = listing(spark, ["a.xml", "b.xml", "c.xml", "d.xml"])
    assert sorted(r.file_name for r in registry.pending_files(lst, reg, "xml").collect()) == ["b.xml", "c.xml",
                                                                                               "d.xml"]
    outcomes = spark.createDataFrame([("b.xml", "xml", 2, True), ("c.xml", "xml", 0, True), ("d.xml", "xml", None,
                                                                                             False)],
                                     "file_name string, extension string, record_count bigint, accepted boolean")
    new = {r.filename: r for r in registry.update_file_registry(
        reg, registry.file_outcomes(outcomes, "2024-07-02 04:00:00")).collect()}
    assert new["b..xml"].load_date == TS(2023, 1, 1)                     # kept unchanged
    assert new["b.xml"].validated and new["b.xml"].load_date == TS(2024, 7, 2, 4)
    assert not new["c.xml"].processed                                    # empty document is retried
    assert not new["d.xml"].validated and len(new) == 5


def test_csv_import_rerun_after_crash_lands_nothing_twice(spark):
    data = [line("DailySales_20230131_1003.csv", 2), line("DailySales_20230131_1003.csv", 3),
            line("DailySales_20230201_1003.csv", 2), line("DailySales_20230202_1003.csv", 2, quantity="x")]
    lines = csv_lines(spark, data)
    lst = listing(spark, ["DailySales_20230131_1003.csv", "DailySales_20230201_1003.csv",
                          "DailySales_20230202_1003.csv"])
    reg = spark.createDataFrame([("old.csv", "csv", TS(2023, 1, 2), True, True)], schemas.FILE_REGISTRY)
    at = "2024-07-02 04:00:00"
    clean = ingest.import_csv(TableStore(spark, tempfile.mkdtemp(prefix="postmart-clean-")), lst, lines, reg, at)
    expected = rows(clean.landed)
    assert len(expected) == 3
    store = TableStore(spark, tempfile.mkdtemp(prefix="postmart-crash-"))
    first = F.lit("DailySales_20230131_1003.csv")
    crashed = feeds.accepted_csv_sales(lines.where(F.col("file_name") == first),
                                       lst.where(F.col("file_name") == first), F.lit(at).cast("timestamp_ntz"))
    ingest.append_landed(store, ingest.LANDED_CSV, crashed)
    rerun = ingest.import_csv(store, lst, lines, reg, at)
    assert rows(rerun.landed) == expected
    assert {r.filename: r.validated for r in rerun.registry.collect()} == {
        "old.csv": True, "DailySales_20230131_1003.csv": True, "DailySales_20230201_1003.csv": True,
        "DailySales_20230202_1003.csv": False}
    again = ingest.import_csv(store, lst, lines, rerun.registry, at)
    assert rows(again.landed) == expected


def test_rejection_reasons(spark):
    data = [line("DailySales_20230131_1003.csv", 2),
            line("DailySales_20230131_1004.csv", 2, quantity="three"),
            line("DailySales_20230131_1004.csv", 3, quantity="2.5", created_date="2023-02-30"),
            line("DailySales_20230201_1004.csv", 2, total_amount="N/A")]
    lines = csv_lines(spark, data)
    names = ["DailySales_20230131_1003.csv", "DailySales_20230131_1004.csv", "DailySales_20230201_1004.csv",
             "rawDailySales_20233101_1001.xml", "rawDailySales_20230302_1001.xml", "rawDailySales_20230402_1001.xml",
             "rawDailySales_20230502_1001.xml"]
    got = {r.file_name: tuple(r)[2:] for r in feeds.rejection_reasons(listing(spark, names), lines,
                                                                        xml_docs(spark)).collect()}
    assert got == {
        "DailySales_20230131_1004.csv": (2, 2, 0, 1, False),
        "DailySales_20230201_1004.csv": (1, 0, 1, 0, False),
        "rawDailySales_20230302_1001.xml": (None, None, None, None, True),     # cut short
        "rawDailySales_20230402_1001.xml": (2, 1, 0, 0, False),
        "rawDailySales_20230502_1001.xml": (None, None, None, None, True),     # listed, no document
    }


def test_pending_drop_files_from_folder(spark):
    root = tempfile.mkdtemp(prefix="postmart-pending-")
    for name in ("rawDailySales_20230101_1001.xml", "rawDailySales_20230201_1001.xml", "notes.txt"):
        with open(f"{root}/{name}", "w", encoding="utf-8") as fh:
            fh.write("<transactions></transactions>")
    reg = spark.createDataFrame([("rawDailySales_20230101_1001.xml", "xml", TS(2023, 1, 2), True, True)],
                                schemas.FILE_REGISTRY)
    got = sorted(r.file_name for r in registry.pending_drop_files(spark, root, reg, "xml").collect())
    assert got == ["rawDailySales_20230201_1001.xml"]


def test_xml_files_may_end_in_blanks_and_comments(spark):
    good = ('<transactions><transaction date="20230102" reseller-id="1001"><transactionId>TX1</transactionId><qty>1</qty>'
            '<totalAmount>2.5</totalAmount><dateCreated>20230102</dateCreated></transaction></transactions>')
    files = {"plain": good, "newline": good + "\r\n", "comment": good + "\n<!-- end - of file -->\n", "empty": "<transactions/>\n",
             "spaced": good[:-1] + " >", "cut": good[:-20], "text": good + "\nmore", "second": good + good}
    got = feeds.parse_xml_documents(spark.createDataFrame(list(files.items()), "file_name string, content string"))
    assert {r.file_name for r in got.where("well_formed").collect()} == {"plain", "newline", "comment", "empty", "spaced"}


def test_odd_csv_lines_never_stop_the_reader(spark):
    head = ",".join(f"h{k}" for k in range(11))
    row = "TC1,name,PA1,2,3.5,CHweb,a,b,c@d.example,City,2023-01-02"
    content = "\r\n".join([head, row, row[3:], "short,line", row + ",more", row.replace("name", '"two\nlines, ""q"""')])
    lines = drops.csv_text_to_lines(spark.createDataFrame([("f.csv", content)], "file_name string, content string"))
    got = {r.line_no: (r.transaction_id, r.product_name, r.created_date) for r in lines.collect()}
    assert got == {2: ("TC1", "name", "2023-01-02"), 3: ("", "name", "2023-01-02"), 4: (None,) * 3, 5: (None,) * 3,
                   6: ("TC1", 'two\nlines, "q"', "2023-01-02")}


def test_values_with_a_trailing_newline_or_a_60th_second_are_bad(spark):
    df = spark.createDataFrame([("5\n", "2023-01-01 23:59:60"), ("5", "2023-01-01 23:59:59")], "q string, d string")
    got = df.select(feeds.parse_quantity(F.col("q")).isNull(), parse_feed_date("d").isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_csv_rerun_after_a_crash_and_another_import_lands_no_file_twice(spark):
    """The registry may be newer than the rows that the stopped run left."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="postmart-rerun-"))
    sale = spark.createDataFrame([("a.csv", dt.datetime(2024, 7, 1, 2))], "imported_file string, loaded_timestamp timestamp_ntz")
    ingest.append_landed(store, ingest.LANDED_CSV, sale)
    names = spark.createDataFrame([("a.csv",), ("b.csv",)], "file_name string")
    assert rows(ingest.files_already_landed(store, ingest.LANDED_CSV, names)) == [("a.csv",)]


def test_an_import_reads_landed_rows_of_unfinished_runs_only(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="postmart-runs-"))
    names = ["DailySales_20230131_1003.csv", "DailySales_20230201_1003.csv"]
    lines = csv_lines(spark, [line(name, 2) for name in names])
    none = spark.createDataFrame([], schemas.FILE_REGISTRY)
    first = ingest.import_csv(store, listing(spark, names[:1]), lines, none, "2024-07-01 04:00:00")
    assert ingest.unfinished_runs(store, ingest.LANDED_CSV) == []
    # The next run lands its file and stops; by the time of the rerun, that file is out of the folder for a while.
    stopped = first.landed.withColumns({"imported_file": F.lit(names[1]), "loaded_timestamp": F.lit(TS(2024, 7, 2, 4)).cast("timestamp_ntz")})
    ingest.append_landed(store, ingest.LANDED_CSV, stopped, "2024-07-02 04:00:00")
    landed = ingest.files_already_landed(store, ingest.LANDED_CSV, spark.createDataFrame([(n,) for n in names], "file_name string"))
    assert rows(landed) == [(names[1],)]
    away = ingest.import_csv(store, listing(spark, names[:1]), lines, first.registry, "2024-07-03 04:00:00")
    assert ingest.unfinished_runs(store, ingest.LANDED_CSV) == [TS(2024, 7, 2, 4)]
    back = ingest.import_csv(store, listing(spark, names), lines, away.registry, "2024-07-04 04:00:00")
    assert back.landed.count() == 0 and ingest.unfinished_runs(store, ingest.LANDED_CSV) == []
    assert back.registry.where("validated").count() == 2


def test_a_micro_batch_reads_its_csv_files_once(spark, tmp_path):
    """Two files made up for the test, one of them with a bad quantity."""
    line = "TC0,Pier,PA1,{},2.5,CHweb,Zoe,Ng,z@x.test,Perth,2023-01-01\n"
    made = spark.createDataFrame([(f"DailySales_20230101_{agent}.csv", schemas.CSV_HEADER + "\n" + line.format(qty))
                                  for agent, qty in ((1003, "2"), (1004, "many"))], "file_name string, content string")
    reads = spark.sparkContext.accumulator(0)

    def counted(content):
        reads.add(1)
        return content

    landing_files.land_csv_batch(made.withColumn("content", F.udf(counted)("content")), 0, str(tmp_path))
    assert reads.value == 2
    assert [r.reseller_id for r in landing_files.read_landed_files(spark, str(tmp_path)).collect()] == [1003]
    assert [r.file_name for r in landing_files.read_quarantine(spark, str(tmp_path)).collect()] == ["DailySales_20230101_1004.csv"]
