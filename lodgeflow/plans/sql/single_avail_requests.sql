SELECT * FROM t1
