-- CSV lines with '' turned into NULL in every text column.
SELECT nullif(file_name, '') AS file_name, line_no, nullif(transaction_id, '') AS transaction_id,
       nullif(product_name, '') AS product_name, nullif(product_id, '') AS product_id,
       nullif(quantity, '') AS quantity, nullif(total_amount, '') AS total_amount,
       nullif(sales_channel, '') AS sales_channel, nullif(customer_first_name, '') AS customer_first_name,
       nullif(customer_last_name, '') AS customer_last_name, nullif(customer_email, '') AS customer_email,
       nullif(series_city, '') AS series_city, nullif(created_date, '') AS created_date
FROM csv_feed_lines
