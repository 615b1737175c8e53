SELECT file_name,
       CAST(len(names) AS INT) AS n_columns,
       coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(names, n)], ','), '')
           AS missing_columns,
       CAST(len(names) - len(found) AS INT) AS n_extra,
       readable,
       readable AND found <> expected AS reordered,
       (SELECT count(*) FROM csv_data_lines d WHERE d.file_name = h.file_name) AS data_lines
FROM csv_headers h
