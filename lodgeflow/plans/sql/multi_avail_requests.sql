SELECT * FROM t2
