-- The export reads back as the table.
SELECT * FROM aiuti
