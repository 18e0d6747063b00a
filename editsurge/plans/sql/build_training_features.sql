{{features}}
SELECT * FROM training
