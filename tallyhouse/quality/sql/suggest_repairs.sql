WITH invalid AS (
    SELECT file_name, line_no, 'date_text' AS column_name, date_text AS sent
    FROM feed WHERE txn_date IS NULL
    UNION ALL
    SELECT file_name, line_no, 'unitcost', unitcost FROM feed WHERE price IS NULL
),
slips (column_name, slip, pattern, meant) AS (
    VALUES ('date_text', 'iso_order', '^(\d{4})-(\d\d)-(\d\d)$', '\2/\3/\1'),
           ('date_text', 'time_of_day', '^([\d/]+) \d\d?(:\d\d){1,2}$', '\1'),
           ('date_text', 'two_digit_year', '^(\d+/\d+)/(\d\d)$', '\1/20\2'),
           ('date_text', 'day_first', '^(\d+)/(\d+)/(\d{4})$', '\2/\1/\3'),
           ('unitcost', 'currency_sign', '^\$(-?[\d.]+)$', '\1'),
           ('unitcost', 'decimal_comma', '^(-?\d+),(\d\d?)$', '\1.\2')
)
SELECT file_name, line_no, column_name, sent, slip,
       regexp_replace(sent, pattern, meant) AS suggested
FROM invalid JOIN slips USING (column_name)
WHERE if(column_name = 'unitcost',
         regexp_full_match(suggested, '-?\d{1,10}(\.\d{1,4})?'),
         regexp_full_match(suggested, '\d\d?/\d\d?/[1-9]\d{3}')
             AND try_strptime(suggested, '%m/%d/%Y') IS NOT NULL)
