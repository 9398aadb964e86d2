"""Landing files read by a fixed schema keep malformed records with their source file."""

from decimal import Decimal

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from brightlake.sources.files import ingest_files

SCHEMA = StructType([StructField("refund_id", StringType()), StructField("order_id", LongType()),
                     StructField("amount", DecimalType(12, 2)), StructField("reason", StringType())])


def test_csv_and_json_lines_keep_bad_records(spark, tmp_path):
    # made-up provider reports: one good and one broken record in each format
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "psp-a-000.csv").write_text(
        'refund_id,order_id,amount,reason\nr1,11,10.50,"damaged, ""really"""\nr2,12,9.99 EUR,late\n')
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "psp-b-000.jsonl").write_text(
        '{"refund_id": "r3", "order_id": 13, "amount": 3.5, "reason": "x"}\n{"refund_id": "r4", "order_id": 1\n')
    csv = {r.refund_id: r for r in ingest_files(spark, str(tmp_path / "a"), "csv", SCHEMA, "b1").collect()}
    assert csv["r1"].amount == Decimal("10.50") and csv["r1"].reason == 'damaged, "really"'
    assert csv["r1"].corrupt_record is None and csv["r1"].source_file.endswith("psp-a-000.csv")
    assert csv["r2"].corrupt_record == "r2,12,9.99 EUR,late" and csv["r2"].batch_id == "b1"
    js = ingest_files(spark, str(tmp_path / "b"), "json", SCHEMA, "b2").collect()
    good = [r for r in js if r.corrupt_record is None]
    bad = [r for r in js if r.corrupt_record is not None]
    assert [r.refund_id for r in good] == ["r3"] and good[0].amount == Decimal("3.50")
    assert len(bad) == 1 and bad[0].corrupt_record.startswith('{"refund_id": "r4"') and bad[0].refund_id is None
