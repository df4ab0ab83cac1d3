SELECT * FROM t3
