-- Every later copy of a non-empty XML file.
SELECT path, first(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_path,
       octet_length(content) AS size_bytes,
       split_part(path, '/', -1) = split_part(original_path, '/', -1) AS same_name
FROM xml_files
WHERE ends_with(path, '.xml') AND octet_length(content) > 0
QUALIFY path <> original_path
