from brightlake.operators.ordered import BUCKET, previous_value


def test_a_null_before_a_row_is_its_previous_value(spark):
    rows = [("k", 0, 1, 10), ("k", 0, 2, None), ("k", 1, 3, 30), ("k", 1, 4, None), ("k", 1, 5, 50)]
    df = spark.createDataFrame(rows, f"key string, `{BUCKET}` long, at long, value long")
    got = {r.at: r.before for r in previous_value(df, "key", ["at"], "value", "before").collect()}
    assert got[1] is None and got[2] == 10 and got[4] == 30 and got[5] is None
