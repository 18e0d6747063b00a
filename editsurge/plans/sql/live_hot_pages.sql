{{feeds}}
SELECT * FROM lhot
