from collections import Counter

from pyspark.sql import functions as F

from lodgeflow.operators.availability import key_join


def test_key_join_keeps_join_meaning_for_hot_and_plain_keys(spark):
    # A large group on the shared untagged key, a group on the malformed-tag key and plain keys.
    rows = (
        [("noDCXid", "NoSeqNbFound", i) for i in range(500)]
        + [("not0_1_3", "NoSeqNbFound", i) for i in range(50)]
        + [("D1", "1-1", i) for i in range(5)]
        + [("D2", "1-1", i) for i in range(5)]
        + [("D3", "NoSeqNbFound", i) for i in range(3)]
    )
    df = spark.createDataFrame(rows, "dcx_id string, seq_nb string, n int")
    keys = spark.createDataFrame([("noDCXid", "NoSeqNbFound"), ("D1", "1-1")], "dcx_id string, seq_nb string")

    semi = Counter(r.dcx_id for r in key_join(df, keys, "left_semi").collect())
    assert semi == {"noDCXid": 500, "D1": 5}
    anti = Counter(r.dcx_id for r in key_join(df, keys, "left_anti").collect())
    assert anti == {"not0_1_3": 50, "D2": 5, "D3": 3}
    flagged = key_join(df, keys.withColumn("hit", F.lit(True)), "left")
    assert flagged.count() == len(rows)
    assert flagged.where("hit").count() == 505
