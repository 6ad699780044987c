-- The ingested rows, plus the projection of catalogued series that have none.
WITH ingested AS $ingested_rows
SELECT *
FROM $projected_rows
WHERE series IN (SELECT series FROM series_catalogue)
    AND series NOT IN (SELECT series FROM ingested)
UNION ALL BY NAME
SELECT * FROM ingested
