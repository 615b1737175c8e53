SELECT file_name, txn_id, sender, txn_date, received_on, amount,
       CASE WHEN txn_date BETWEEN received_on - INTERVAL 5 YEAR AND received_on THEN 'late'
            WHEN hamming(CAST(year AS VARCHAR), strftime(nearest, '%Y')) = 1
              OR year = year(nearest) + 1 THEN 'mistyped_year'
            ELSE 'unexplained'
       END AS finding,
       if(finding = 'mistyped_year', nearest, NULL) AS likely_date
FROM (
    SELECT *,
           CAST(list_max([
               day
               FOR day IN [txn_date + to_years(year(received_on) - year - back) FOR back IN [0, 1]]
               IF day <= received_on
           ]) AS DATE) AS nearest
    FROM sales
    JOIN (SELECT *, CAST(received_at AS DATE) AS received_on FROM txn_files) USING (file_name)
)
WHERE txn_date NOT BETWEEN received_on - INTERVAL 2 YEAR AND received_on
