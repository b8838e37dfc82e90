-- Both layouts as one table, matched by column name.
SELECT * FROM aiuti UNION ALL BY NAME SELECT * FROM aiuti_old
