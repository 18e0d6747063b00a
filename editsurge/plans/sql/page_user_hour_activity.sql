WITH {{ctes}}
SELECT * FROM puh
