{{cv}}
SELECT * FROM cm
