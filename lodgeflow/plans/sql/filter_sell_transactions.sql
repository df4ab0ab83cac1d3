SELECT * FROM sells
