{{cv}}
SELECT * FROM bm
