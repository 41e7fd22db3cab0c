-- CSV files in which every e-mail is empty or NULL.
SELECT file_name, count(*) AS lines FROM csv_feed_lines GROUP BY 1 HAVING count(nullif(customer_email, '')) = 0
