{{feeds}}
SELECT * FROM live
