WITH ${discovery}
SELECT * FROM curve
