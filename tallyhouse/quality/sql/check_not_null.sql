SELECT *
FROM (
    SELECT file_name, line_no,
           unnest([
               if(txn_id IS NULL, 'txn_id', NULL),
               if(date_text IS NULL, 'date_text', NULL),
               if(cust IS NULL, 'cust', NULL),
               if(prod IS NULL, 'prod', NULL),
               if(qty IS NULL, 'qty', NULL),
               if(coalesce(unitcost, '') IN ('', 'NA'), 'unitcost', NULL),
               if(country IS NULL, 'country', NULL),
               if(rep_id IS NULL, 'rep_id', NULL)
           ]) AS column_name
    FROM txn_feed
)
WHERE column_name IS NOT NULL
