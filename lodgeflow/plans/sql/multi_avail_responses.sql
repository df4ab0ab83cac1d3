SELECT * FROM t4
