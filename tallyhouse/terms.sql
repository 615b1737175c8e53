-- Terms shared by the SQL definitions of the queries.
WITH
valid_dates AS (
    SELECT date_text, CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) AS txn_date
    FROM (
        SELECT date_text FROM txn_feed
        UNION SELECT date_text FROM txn_corrections
    )
    WHERE regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}')
),
valid_prices AS (
    SELECT unitcost, TRY_CAST(unitcost AS DECIMAL(14, 4)) AS price
    FROM (
        SELECT unitcost FROM txn_feed
        UNION SELECT unitcost FROM txn_corrections
    )
    WHERE regexp_full_match(unitcost, '-?[0-9]{1,10}(\.[0-9]{1,4})?')
),
feed AS (
    SELECT *,
           CAST(year(txn_date) AS INT) AS year,
           CAST(month(txn_date) AS INT) AS month,
           'Q' || quarter(txn_date) AS quarter,
           CAST(qty * CAST(price AS DECIMAL(25, 4)) AS DECIMAL(25, 4)) AS amount,
           txn_id IS NOT NULL AND txn_date IS NOT NULL AND cust IS NOT NULL AND prod IS NOT NULL
               AND qty IS NOT NULL AND price IS NOT NULL AND country IS NOT NULL
               AND rep_id IS NOT NULL AS is_sound
    FROM txn_feed
    LEFT JOIN valid_dates USING (date_text)
    LEFT JOIN valid_prices USING (unitcost)
),
sales AS (
    SELECT * FROM feed
    WHERE is_sound
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, txn_id)
),
rejected_rows AS (
    SELECT file_name, line_no, txn_id,
           CASE WHEN is_sound THEN 'duplicate_key'
                WHEN txn_date IS NULL THEN 'bad_date'
                WHEN txn_id IS NULL OR cust IS NULL OR prod IS NULL OR qty IS NULL
                  OR country IS NULL OR rep_id IS NULL
                  OR coalesce(unitcost, '') IN ('', 'NA') THEN 'missing_value'
                ELSE 'bad_price'
           END AS reason
    FROM feed ANTI JOIN sales USING (file_name, line_no)
),
homes AS (
    SELECT cust, country AS country_name, file_name AS first_file, line_no AS first_line
    FROM txn_feed
    WHERE cust IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust ORDER BY file_name, line_no) = 1
),
reported_sales AS (
    SELECT sales.*, country_name
    FROM sales JOIN homes USING (cust)
    WHERE year BETWEEN 2020 AND 2023
),
products AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS product_id, product_name, unit_cost
    FROM (
        SELECT prod AS product_name, CAST(coalesce(price, 0) AS DECIMAL(14, 4)) AS unit_cost,
               file_name, line_no
        FROM feed
        WHERE prod IS NOT NULL AND (price IS NOT NULL OR coalesce(unitcost, '') IN ('', 'NA'))
        QUALIFY row_number() OVER (PARTITION BY prod, unit_cost ORDER BY file_name, line_no) = 1
    )
),
countries AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS country_id, country AS country_name
    FROM (
        SELECT * FROM txn_feed
        WHERE country IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY file_name, line_no) = 1
    )
),
regions AS (
    SELECT country AS country_name, region_name AS region FROM country_regions
),
customers AS (
    SELECT row_number() OVER (ORDER BY country_name, first_file, first_line) AS customer_id, *
    FROM homes
),
valid_hire_dates AS (
    SELECT rep_hire_date,
           CAST(try_strptime(rep_hire_date, ['%b %d %Y', '%B %d %Y']) AS DATE) AS hire_date
    FROM (SELECT rep_hire_date FROM rep_feed UNION SELECT rep_hire_date FROM rep_updates)
    WHERE regexp_full_match(rep_hire_date, '[A-Za-z]+ [0-9]{1,2} [1-9][0-9]{3}')
),
reps AS (
    SELECT *, concat(rep_fn, ' ', rep_ln) AS rep_name
    FROM rep_feed LEFT JOIN valid_hire_dates USING (rep_hire_date)
),
product_facts AS (
    SELECT prod AS product_name, price AS unit_cost, country_name, year, month,
           CAST(round(sum(amount), 2) AS DECIMAL(38, 2)) AS total_revenue,
           CAST(sum(qty) AS BIGINT) AS total_units_sold
    FROM reported_sales
    GROUP BY ALL
),
-- DuckDB divides decimals as doubles, so the mean is worked out in whole numbers.
rep_facts AS (
    SELECT rep_id, rep_name, quarter, year,
           count(*) AS n_sales,
           CAST(round(sum(amount), 2) AS DECIMAL(38, 2)) AS total_revenue,
           CAST(sign(sum(amount))
                * ((CAST(abs(sum(amount)) * 10000 AS HUGEINT) + 50 * count(*)) // (100 * count(*)))
                AS DECIMAL(35, 0)) * 0.01 AS avg_amount_per_sale
    FROM reported_sales JOIN reps USING (rep_id)
    GROUP BY ALL
),
year_range AS (
    SELECT min(year) AS start_year, max(year) AS end_year FROM product_facts
),
top_products AS (
    SELECT CAST(row_number() OVER (ORDER BY sum(total_revenue) DESC, product_name) AS INT)
               AS rank_no,
           product_name,
           sum(total_revenue) AS total_revenue,
           CAST(sum(total_units_sold) AS BIGINT) AS total_units
    FROM product_facts
    GROUP BY product_name
    QUALIFY rank_no <= 5
),
quarterly_revenue AS (
    SELECT row_number() OVER (ORDER BY product_name, quarter) AS row_no, *
    FROM (
        SELECT product_name, year, 'Q' || ((month + 2) // 3) AS quarter,
               sum(total_revenue) AS total_revenue
        FROM product_facts
        WHERE year = (SELECT end_year FROM year_range)
        GROUP BY ALL
    )
),
country_revenue AS (
    SELECT row_number() OVER (ORDER BY product_name, total_revenue DESC, country_name) AS row_no, *
    FROM (
        SELECT product_name, country_name, sum(total_revenue) AS total_revenue
        FROM product_facts
        WHERE year IN (SELECT unnest([start_year, end_year]) FROM year_range)
        GROUP BY ALL
    )
),
usable_corrections AS (
    SELECT DISTINCT *, CAST(qty * CAST(price AS DECIMAL(25, 4)) AS DECIMAL(25, 4)) AS amount
    FROM txn_corrections
    LEFT JOIN valid_dates USING (date_text)
    LEFT JOIN valid_prices USING (unitcost)
    WHERE file_name IS NOT NULL AND txn_id IS NOT NULL
      AND (kind = 'void'
           OR kind = 'put' AND txn_date IS NOT NULL AND price IS NOT NULL AND cust IS NOT NULL
              AND prod IS NOT NULL AND qty IS NOT NULL AND country IS NOT NULL
              AND rep_id IS NOT NULL)
),
deciding_corrections AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, txn_id) AS n_corrections
    FROM usable_corrections
    QUALIFY row_number() OVER (
        PARTITION BY file_name, txn_id ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
corrected_sales AS (
    SELECT file_name, txn_id, txn_date, cust, prod, qty, price, country, rep_id, amount,
           'feed' AS origin
    FROM sales ANTI JOIN deciding_corrections USING (file_name, txn_id)
    UNION ALL
    SELECT file_name, txn_id, c.txn_date, c.cust, c.prod, c.qty, c.price, c.country, c.rep_id,
           c.amount, if(s.line_no IS NULL, 'added', 'replaced')
    FROM deciding_corrections c LEFT JOIN sales s USING (file_name, txn_id)
    WHERE kind = 'put'
),
-- A customer whom only corrections name is at home where the lowest-numbered of them says.
corrected_reported_sales AS (
    SELECT corrected_sales.*, coalesce(country_name, put_country) AS country_name,
           CAST(year(txn_date) AS INT) AS year
    FROM corrected_sales
    LEFT JOIN homes USING (cust)
    LEFT JOIN (
        SELECT cust, arg_min(country, correction_id) AS put_country
        FROM deciding_corrections WHERE kind = 'put' GROUP BY cust
    ) USING (cust)
    WHERE year BETWEEN 2020 AND 2023
),
corrected_product_facts AS (
    SELECT prod AS product_name, price AS unit_cost, country_name, year,
           CAST(month(txn_date) AS INT) AS month,
           CAST(round(sum(amount), 2) AS DECIMAL(38, 2)) AS total_revenue,
           CAST(sum(qty) AS BIGINT) AS total_units_sold
    FROM corrected_reported_sales
    GROUP BY ALL
),
corrected_rep_facts AS (
    SELECT rep_id, 'Q' || quarter(txn_date) AS quarter, year,
           CAST(round(sum(amount), 2) AS DECIMAL(38, 2)) AS total_revenue,
           CAST(sign(sum(amount))
                * ((CAST(abs(sum(amount)) * 10000 AS HUGEINT) + 50 * count(*)) // (100 * count(*)))
                AS DECIMAL(35, 0)) * 0.01 AS avg_amount_per_sale
    FROM corrected_reported_sales JOIN reps USING (rep_id)
    GROUP BY ALL
),
daily_rep_updates AS (
    SELECT * FROM rep_updates
    WHERE rep_id IS NOT NULL AND effective_on IS NOT NULL AND kind IN ('put', 'leave')
    QUALIFY row_number() OVER (PARTITION BY rep_id, effective_on ORDER BY update_id DESC) = 1
),
sales_with_terms AS (
    SELECT s.*, u.kind AS update_kind,
           CASE WHEN u.kind IS NULL THEN r.rep_tr WHEN u.kind = 'put' THEN u.rep_tr END AS rep_tr,
           CASE WHEN u.kind IS NULL THEN r.rep_cm WHEN u.kind = 'put' THEN u.rep_cm END AS rep_cm
    FROM sales s
    ASOF LEFT JOIN daily_rep_updates u ON s.rep_id = u.rep_id AND s.txn_date >= u.effective_on
    LEFT JOIN rep_feed r ON s.rep_id = r.rep_id
),
csv_lines AS (
    SELECT file_name, raw_line,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_position,
           CASE WHEN raw_line <> ''
                 AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
           THEN [
               if(field[1] = '"', replace(field[2:-3], '""', '"'), field[1:-2])
               FOR field IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM txn_csv_lines
),
csv_headers AS (
    SELECT file_name,
           coalesce(fields, []) AS names,
           ['txnID', 'date', 'cust', 'prod', 'qty', 'unitcost', 'country', 'repID'] AS expected,
           [name FOR name IN names IF list_contains(expected, name)] AS found,
           list_sort(found) = list_sort(expected) AS readable
    FROM csv_lines
    WHERE line_position = 1
),
csv_data_lines AS (
    SELECT file_name, line_position, raw_line,
           TRY_CAST(cells[1] AS BIGINT) AS txn_id, cells[2] AS date_text, cells[3] AS cust,
           cells[4] AS prod, TRY_CAST(cells[5] AS INT) AS qty, cells[6] AS unitcost,
           cells[7] AS country, TRY_CAST(cells[8] AS BIGINT) AS rep_id,
           CASE WHEN NOT readable THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
                WHEN NOT regexp_full_match(cells[1], '[+-]?[0-9]+')
                  OR NOT regexp_full_match(cells[5], '[+-]?[0-9]+')
                  OR NOT regexp_full_match(cells[8], '[+-]?[0-9]+')
                  OR (cells[1] IS NULL) <> (txn_id IS NULL)
                  OR (cells[5] IS NULL) <> (qty IS NULL)
                  OR (cells[8] IS NULL) <> (rep_id IS NULL) THEN 'bad_number'
           END AS reason
    FROM (
        SELECT *,
               [nullif(nullif(fields[list_position(names, name)], ''), 'NA') FOR name IN expected]
                   AS cells
        FROM csv_lines JOIN csv_headers USING (file_name)
        WHERE line_position > 1 AND raw_line <> ''
    )
)
