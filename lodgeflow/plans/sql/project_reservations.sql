SELECT * FROM t5
